"""Running totals over groups of any size.

A window sends a whole group to one task. Here a large group is cut into consecutive blocks of its
order. Windows run within the blocks, and each block then adds the totals of the blocks before it.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from creaseline.functions.basic import alias_columns
from creaseline.runtime import SEED, repartition_by_row_count, stage

# The columns that blocking adds: a hash of the group's key, whether the group is cut, and the
# row's block. Blocks rise along the order of a cut group and are 0 in every other.
GROUP, CUT, BLOCK = "_group", "_cut", "_block"

ROWS_PER_BLOCK = 1_000_000
MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 32
_RANGE_BUCKET_BITS = 14


def group_key(keys: Sequence[str]) -> list[str]:
    """The columns that identify a group. With the hash first, sorts seldom compare the texts."""
    return [GROUP, *keys, CUT]


def block_key(keys: Sequence[str]) -> list[str]:
    """The columns that identify a block."""
    return [*group_key(keys), BLOCK]


def with_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Cut only those groups into blocks that are larger than one task's share of the rows.

    The order columns must be numeric and not null. Cut points come from a probe of about 32 rows
    per block. They decide where the work is done, never what comes out. `n_rows` spares a count.
    """
    hashed = rows.withColumn(GROUP, F.xxhash64(F.lit(0), *keys))
    places = hashed.select(GROUP, *order)
    cuts = _compute_block_boundaries(
        places, places.count() if n_rows is None else n_rows
    )
    is_cut = (
        F.col(GROUP).isin(sorted({cut[GROUP] for cut in cuts}))
        if cuts
        else F.lit(False)
    )
    blocked = hashed.withColumns({CUT: is_cut, BLOCK: F.lit(0)})

    # A binary search among the cuts. One projection per step keeps it within generated code.
    edges = F.from_json(
        F.lit(json.dumps([cut.asDict() for cut in cuts])), ArrayType(places.schema)
    )
    passed = F.col(BLOCK)
    place = F.struct(GROUP, *order)
    for bit in reversed(range(len(cuts).bit_length())):
        further = passed + (1 << bit)
        is_beyond = F.col(CUT) & (F.get(edges, further - 1) <= place)
        blocked = blocked.withColumn(
            BLOCK, F.when(is_beyond, further).otherwise(passed)
        )
    return blocked


def _compute_block_boundaries(places: DataFrame, n_rows: int) -> list[Row]:
    """Evenly spaced places in (group, order), kept where a group fills the whole space before."""
    cores = places.sparkSession.sparkContext.defaultParallelism
    n_blocks = min(MAX_BLOCKS, max(8 * cores, n_rows // ROWS_PER_BLOCK))
    share = min(1.0, n_blocks * _SAMPLES_PER_BLOCK / max(n_rows, 1))
    marks = sorted(places.sample(fraction=share, seed=SEED).collect())[
        ::_SAMPLES_PER_BLOCK
    ]
    return [
        mark for before, mark in zip(marks, marks[1:]) if before[GROUP] == mark[GROUP]
    ]


def with_hash_blocks(rows: DataFrame, keys: Sequence[str], lot: str) -> DataFrame:
    """Cut groups that are ordered by a 64-bit hash, whose leading bits are even cuts already."""
    block = F.shiftright(lot, 65 - MAX_BLOCKS.bit_length())
    return rows.withColumns(
        {GROUP: F.xxhash64(F.lit(0), *keys), CUT: F.lit(True), BLOCK: block}
    )


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """On a table with one row per block: the blocks of the same group that come before."""
    blocks = Window.partitionBy(group_key(keys)).orderBy(BLOCK)
    return blocks.rowsBetween(Window.unboundedPreceding, -1)


def within_block_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """The rows of the same block, in order."""
    return Window.partitionBy(block_key(keys)).orderBy(*order)


def so_far(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """The rows of the same block, up to and including the current one."""
    return within_block_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def join_blocks(
    blocked: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join one row of facts per block onto that many rows, in tasks of bounded size.

    The hash becomes that of the block. Windows within the blocks need no further shuffle.
    """
    key = [GROUP, *keys]
    block_hash = F.col(GROUP).bitwiseXOR(F.col(BLOCK))
    rows = repartition_by_row_count(blocked.withColumn(GROUP, block_hash), n_rows, *key)
    return rows.join(facts.withColumn(GROUP, block_hash).drop(CUT, BLOCK), key, how)


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add each amount's running sum along `order` within its group, this row included.

    Keys must not be null. Rows that are not in blocks yet are cut by `with_blocks`. The rows are
    read more than once, so materialise them first if they are costly to compute.
    """
    n_rows = rows.count()
    blocked = rows if BLOCK in rows.columns else with_blocks(rows, keys, order, n_rows)
    carried = {name: f"_before_{name}" for name in amounts}
    offsets = (
        blocked.filter(CUT)
        .groupBy(block_key(keys))
        .agg(*(F.sum(amount).alias(carried[name]) for name, amount in amounts.items()))
        .withColumns(
            {
                name: F.sum(name).over(preceding_blocks_window(keys))
                for name in carried.values()
            }
        )
    )
    totals = {
        name: F.sum(amount).over(so_far(keys, order))
        + F.coalesce(carried[name], F.lit(0))
        for name, amount in amounts.items()
    }
    joined = join_blocks(blocked, offsets, keys, n_rows, "left").withColumns(totals)
    return joined.select(*rows.drop(GROUP, CUT, BLOCK).columns, *amounts)


def renumber_consecutively(rows: DataFrame, column: str) -> DataFrame:
    """Replace distinct whole numbers, none of them null, by their ranks from 1.

    The numbers are cut into short stretches. One without a gap moves down as a whole, so only the
    rows of the others are sorted. The rows are read more than once.
    """
    number, size = F.col(column), F.col("_size")
    placed = rows.withColumn("_stretch", F.shiftright(number, _RANGE_BUCKET_BITS))
    extent = alias_columns(
        _size=F.count("*"), _first=F.min(number), _last=F.max(number)
    )
    stretches = stage(placed.groupBy("_stretch").agg(*extent))
    stretches = stage(with_running_sums(stretches, [], ["_stretch"], _through=size))
    has_gap = F.col("_last") - F.col("_first") >= size
    before = F.col("_through") - size
    n_sorted = stretches.filter(has_gap).agg(F.sum(size)).first()[0] or 0

    placed = placed.join(stretches, "_stretch")
    moved = placed.filter(~has_gap).withColumn(
        column, before + number - F.col("_first") + 1
    )
    in_turn = F.row_number().over(Window.partitionBy("_stretch").orderBy(number))
    ranked = repartition_by_row_count(
        placed.filter(has_gap), n_sorted, "_stretch"
    ).withColumn(column, before + in_turn)
    return moved.union(ranked).select(rows.columns)
