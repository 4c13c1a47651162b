from itertools import groupby, permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.llm.sharding import Shards
from creaseline.llm.transport import min_cost_flow, uniform_cost_flow
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.rows import assert_same_rows, collect_rows


def places(shards):
    rows = shards.read().orderBy("shard", "slot").collect()
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return {row.doc_id: (row.shard, row.slot) for row in rows}


@pytest.fixture(scope="module")
def uneven(spark, tmp_path_factory):
    """Write three skewed shards of 50, 20 and 10 documents, at 100 bytes per document."""
    shard = F.when(F.col("doc_id") <= 50, 0).when(F.col("doc_id") <= 70, 1).otherwise(2)
    folder = tmp_path_factory.mktemp("shards") / "old layout"
    return Shards.write(documents(spark, *["é" * 42] * 80), shard, str(folder))


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supply = rng.multinomial(6, [1 / 3] * 3)
    capacity = rng.multinomial(7, [1 / 4] * 4)
    cost = rng.integers(0, 9, (3, 4))
    flow = min_cost_flow(supply, capacity, cost)
    assert (
        flow.min() >= 0
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacity).all()
    )
    assignments = np.array(list(permutations(np.repeat(range(4), capacity), 6)))
    assert (flow * cost).sum() == cost[np.repeat(range(3), supply), assignments].sum(
        1
    ).min()


@pytest.mark.parametrize("n_receivers", [3, 5, 9])
def test_uniform_cost_flow_matches_general_solver_cost(n_receivers):
    rng = np.random.default_rng(n_receivers)
    supply = rng.multinomial(90, rng.dirichlet([1] * 5))
    capacity = rng.multinomial(95, rng.dirichlet([1] * n_receivers))
    sparse = uniform_cost_flow(supply, capacity)
    cost = 1 - np.eye(5, n_receivers)
    flow = np.array(
        [[row.get(receiver, 0) for receiver in range(n_receivers)] for row in sparse]
    )
    assert (flow.sum(1) == supply).all() and (flow.sum(0) <= capacity).all()
    assert (flow * cost).sum() == (min_cost_flow(supply, capacity, cost) * cost).sum()


def test_uniform_cost_flow_stays_sparse_for_100k_shards():
    supply = np.random.default_rng(0).integers(10**9, size=100_000).tolist()
    flows = uniform_cost_flow(supply, [sum(supply) // 125_000 + 1] * 125_000)
    assert [sum(row.values()) for row in flows] == supply and sum(
        map(len, flows)
    ) < 225_000


def test_duplicate_texts_stay_colocated_unless_they_exceed_shard_capacity(
    spark, tmp_path
):
    texts = (
        [f"{i % 400:03}" for i in range(1200)]
        + ["x" * 50_000] * 20
        + ["y" * 50_000] * 130
    )
    shard = F.when(F.col("text").startswith("y"), 1).otherwise(0)
    old = Shards.write(documents(spark, *texts), shard, f"{tmp_path}/old")
    capacities = [1_010_000, 4_000_000, 5000, 3_000_000]
    new = old.reshard(old.plan(capacities), f"{tmp_path}/new")
    shard_counts = (
        new.read()
        .groupBy(F.left("text", F.lit(3)))
        .agg(F.count_distinct("shard"))
        .collect()
    )
    assert [text for text, n_shards in shard_counts if n_shards > 1] == ["yyy"]
    assert new.sizes()[0::2] == pytest.approx(capacities[0::2], abs=57)


def test_adding_a_shard_moves_only_surplus_and_reuses_other_files(
    spark, uneven, tmp_path
):
    blocks = uneven.plan(uneven.equal_capacities(4))
    moves = [(block.source, block.target, block.size) for block in blocks]
    assert moves == [(0, 0, 2000), (0, 2, 1000), (0, 3, 2000)]

    resharded = uneven.reshard(blocks, str(tmp_path))
    assert (
        resharded.sizes() == [2000] * 4
        and Shards.open(spark, str(tmp_path)).files == resharded.files
    )
    assert set(uneven.files) & set(resharded.files) == set(uneven.files[1:])
    before = places(uneven)
    after = places(Shards.open(spark, str(tmp_path)))
    assert (
        len(after) == 80
        and sum(before[doc_id] != after[doc_id] for doc_id in before) == 30
    )


def test_reshard_with_fewer_shards_slack_custom_costs_and_insufficient_capacity(
    uneven, tmp_path
):
    assert uneven.reshard(uneven.plan([4000, 4000]), f"{tmp_path}/two").sizes() == [
        4000,
        4000,
    ]
    assert uneven.plan([5000, 5000, 5000]) == []
    assert uneven.reshard([], f"{tmp_path}/same").files == uneven.files
    assert not list(Path(tmp_path, "same", "data").rglob("*.parquet"))

    # Transfers from shard 0 to shard 3 are expensive, so freeing capacity on shard 1 is cheaper.
    cost = np.array([[0, 1, 9, 9], [1, 0, 9, 1], [9, 9, 0, 9]])
    blocks = uneven.plan([4000, 2000, 1000, 1000], cost)
    assert {(b.source, b.target) for b in blocks if b.source != b.target} == {
        (0, 1),
        (1, 3),
    }
    with pytest.raises(ValueError, match="cannot hold"):
        uneven.plan([100])


def test_reshard_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "twice", "a")
    ] * 2
    docs = with_clashing_columns(documents(spark, *rows))
    old = Shards.write(docs, F.col("doc_id") % 3 - 1, f"{tmp_path}/old")
    new = old.reshard(old.plan(old.equal_capacities(5)), f"{tmp_path}/new")
    expected = [
        {**row, "size": len((row["text"] or "").encode()) + 16}
        for row in collect_rows(docs)
    ]
    assert_same_rows(new.read().drop("shard", "slot", "bundle"), expected)
    assert places(new)


def test_reshard_handles_empty_corpus(spark, tmp_path):
    old = Shards.write(documents(spark), F.lit(0), f"{tmp_path}/old")
    old.reshard(old.plan(old.equal_capacities(3)), f"{tmp_path}/new")
    df = Shards.open(spark, f"{tmp_path}/new").read()
    assert df.columns[-3:] == ["size", "shard", "slot"] and df.collect() == []
