"""Joins, unions and top-N-per-group operators that stay parallel under key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key lookup table onto a potentially skewed DataFrame, using null-safe equality.

    Adaptive query execution only splits a skewed partition if both sides come directly from a
    shuffle, which is not the case when `lookup_df` was just grouped by the same keys. Adding the
    key hash to the join condition forces a shuffle on both sides and avoids most string
    comparisons in the sort. A lookup table that turns out to be small is still broadcast.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    hash_condition = F.xxhash64(*aliases) == F.xxhash64(*aliases.values())
    key_conditions = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), [hash_condition, *key_conditions], how
    )
    return joined_df.drop(*aliases.values())


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank` column.

    Spark applies the limit before and after the shuffle, so a skewed group is never sent to a
    single task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
