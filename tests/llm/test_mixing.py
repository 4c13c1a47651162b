from collections import Counter

import pytest

from creaseline.llm.mixing import cyclic_weights, mix_sources, compute_sampling_rates
from tests.llm.made_up import assert_columns_untouched, documents, with_clashing_columns
from tests.support.rows import collect_column


def collect_by_source(df, column_name):
    return {row.source: row[column_name] for row in df.collect()}


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = documents(
        spark, *((1, "", source) for source in (None, *"éaBa", "s10", "s2"))
    )
    expected = {"B": 1, "a": 2, "s10": 3, "s2": 1, "é": 2, None: 3}
    assert collect_by_source(cyclic_weights(docs_df), "weight") == expected


def test_weight_cycle_continues_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(2000).selectExpr(
        "cast(nullif(id % 1000, 0) as string) as source"
    )
    sorted_sources = [*sorted(map(str, range(1, 1000))), None]
    expected = {source: 1 + i % 7 for i, source in enumerate(sorted_sources)}
    assert collect_by_source(cyclic_weights(docs_df, range(1, 8)), "weight") == expected


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 870, "b": 120, "c": 10, None: 0}
    docs_df = documents(
        spark, *((1, "w " * size or None, source) for source, size in sizes.items())
    )
    rates_df = compute_sampling_rates(docs_df, cyclic_weights(docs_df))
    # b initially gets 286 of 1000, and exceeds its cap only after c's excess is redistributed.
    assert collect_by_source(rates_df, "target") == pytest.approx(
        {"a": 610, "b": 360, "c": 30, None: 0}
    )
    assert collect_by_source(rates_df, "rate") == pytest.approx(
        {"a": 610 / 870, "b": 3, "c": 3, None: 0}
    )


def test_excludes_sources_with_missing_or_invalid_weights(spark):
    docs_df = documents(spark, *((1, "w " * 10, source) for source in "abcde"))
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", None),
        ("c", -1.0),
        ("d", float("nan")),
        ("z", 5.0),
    ]
    rates_df = compute_sampling_rates(
        docs_df, spark.createDataFrame(weights, "source string, weight double")
    )
    assert collect_by_source(rates_df, "rate") == {
        "a": 3,
        "b": 0,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_copy_count_is_rate_with_seeded_stochastic_rounding(spark):
    rows = [(i, "text", ["thin", None, "even"][i % 3]) for i in range(6000)]
    docs_df = with_clashing_columns(
        documents(spark, *rows, *[(None, None, "even")] * 2)
    )
    rates = [("thin", 0.25), (None, 2.5), ("even", 2.0)]
    rates = spark.createDataFrame(rates, "source string, rate double")
    mixed_df = mix_sources(docs_df, rates)
    assert_columns_untouched(mixed_df, docs_df)

    copy_counts = Counter(collect_column(mixed_df, "doc_id"))
    downsampled, upsampled, doubled = (
        [copy_counts[i] for i in range(start, 6000, 3)] for start in range(3)
    )
    assert (set(downsampled), set(upsampled), set(doubled), copy_counts[None]) == (
        {0, 1},
        {2, 3},
        {2},
        4,
    )
    assert (sum(downsampled), sum(upsampled)) == pytest.approx((500, 5000), abs=70)
    assert (
        Counter(collect_column(mix_sources(docs_df.repartition(3), rates), "doc_id"))
        == copy_counts
    )
    assert (
        Counter(collect_column(mix_sources(docs_df, rates, seed=7), "doc_id"))
        != copy_counts
    )
