"""Scalability tests for skew handling and query plan efficiency."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from creaseline.operators.ordered import BLOCK, with_running_sums, with_blocks
from creaseline.operators.relational import skew_safe_join
from creaseline.queries import cards, matches, pages, play
from tests.support.rows import collect_column


@pytest.fixture
def skewed(spark):
    """Data with a third of its rows on key 0, and many ties and uneven gaps in the sort columns."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, 1 + id div 100) key",
        "id % 2 * 0.5d level",
        "id * id * id tick",
        "id",
    )


@pytest.fixture
def tiny_partitions(spark):
    """Lower the broadcast and AQE thresholds so Spark treats the test data as large and skewed."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_only_hot_key_is_split_into_small_blocks(skewed):
    blocks = (
        with_blocks(skewed, ["key"], ["level", "tick"])
        .groupBy("key", BLOCK)
        .count()
        .collect()
    )
    assert {row.key for row in blocks if row[BLOCK]} == {0}
    assert max(row["count"] for row in blocks) < 60_000 / 12


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_continue_across_block_boundaries(skewed, keys):
    sums_df = with_running_sums(skewed, keys, ["level", "tick"], so_far=F.col("id"))
    hot_group_df = sums_df.filter("key = 0") if keys else sums_df
    rows = hot_group_df.orderBy("level", "tick").collect()
    assert [row.so_far for row in rows] == list(accumulate(row.id for row in rows))


def test_running_sums_handle_empty_input(skewed):
    assert (
        collect_column(
            with_running_sums(skewed.limit(0), ["key"], ["tick"], n=F.lit(1)), "n"
        )
        == []
    )


@pytest.mark.usefixtures("tiny_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_to_aggregate_splits_skewed_partition(skewed, how, capsys):
    joined_df = skew_safe_join(skewed, skewed.groupBy("key").count(), ["key"], how)
    assert len(joined_df.collect()) == (0 if how == "anti" else 60_000)
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "report",
    [
        matches.team_match_features,
        play.delivery_metrics,
        play.inplay_features,
        cards.team_innings_features,
        pages.extract_overs,
        pages.extract_batting,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, tiny_season, report, capsys
):
    plan = get_query_plan(report(spark, tiny_season), capsys)
    for forbidden in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert forbidden not in plan


def test_delivery_metrics_plan_scans_balls_once(spark, tiny_season, capsys):
    """Oversized innings are materialized by a separate scan before this plan runs."""
    assert (
        get_query_plan(play.delivery_metrics(spark, tiny_season), capsys).count(
            "balls.parquet"
        )
        == 1
    )


def test_top_scorers_limit_is_applied_before_shuffle(spark, tiny_season, capsys):
    plan = get_query_plan(cards.top_scorers(spark, tiny_season), capsys)
    assert "row_number(), 3, Partial" in plan
    assert "IsNotNull(grade)" in plan
    assert "sixes" not in plan
