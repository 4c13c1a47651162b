"""Shared helpers for all page types: selecting captures and exploding parsed arrays into rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import with_column_no_pushdown
from creaseline.functions.markup import sanitize_markup
from creaseline.functions.text import to_type
from creaseline.operators.relational import first_per_group
from creaseline.schemas import Columns

# Sorting by these columns in descending order puts the latest capture first.
RECENCY_ORDER = ("captured_at", "snapshot_id")


def page_markup() -> Column:
    """Return the captured HTML, sanitised for element selection."""
    return sanitize_markup(F.col("html"))


def newest(captures: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the latest capture for each key."""
    return first_per_group(captures, keys, *map(F.desc, RECENCY_ORDER))


def repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition pages across all cores.

    HTML compresses so well that size-based partitioning would produce too few tasks.
    """
    spark = pages.sparkSession
    partition_counts = spark.sparkContext.defaultParallelism, spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return pages.repartition(max(map(int, partition_counts)), "snapshot_id")


def filter_captures_with_html(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return captures of the given kinds with non-null HTML."""
    return pages.filter(F.col("kind").isin(*kinds) & F.col("html").isNotNull())


def parse_captures(captures: DataFrame, entries: Column) -> DataFrame:
    """Replace each capture's HTML with its parsed `entries`. Supports streaming input."""
    parsed_df = with_column_no_pushdown(
        repartition_for_parsing(captures), "entries", entries
    )
    return parsed_df.select("url", "kind", "grade", *RECENCY_ORDER, "entries")


def parse_latest_captures(
    pages: DataFrame,
    kinds: list[str],
    entries: Column,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Parse each page's latest capture with HTML, both overall and before each cutoff."""
    cutoff_flags = (F.col("captured_at") < cutoff for cutoff in cutoffs)
    return parse_captures(
        newest(filter_captures_with_html(pages, *kinds), "url", "kind", *cutoff_flags),
        entries,
    )


def explode_with_position(
    pages: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array of structs into rows with each struct's fields and 1-based position."""
    other_cols = [name for name in pages.columns if name != array_col]
    # Use an outer explode: for an inner one, Spark infers a filter that parses the array again.
    exploded_df = pages.select(
        *other_cols, F.posexplode_outer(array_col).alias("_place", "_entry")
    )
    pos = F.col("_place")
    return exploded_df.filter(pos.isNotNull()).select(
        *other_cols, (pos + 1).alias(position_col), "_entry.*"
    )


def cast_cells(cells: Column, schema: Columns) -> dict[str, Column]:
    """Cast a row's cells to `schema` by position. Missing cells are null and extras are ignored."""
    return {
        name: to_type(F.get(cells, i), schema[name]) for i, name in enumerate(schema)
    }
