"""Table maintenance: deduplication after re-runs, score upserts, reconciliation and profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import all_not_null, alias_columns, whole
from creaseline.operators.ordered import CUT, GROUP, with_blocks
from creaseline.operators.relational import skew_safe_join, union_all, union_labelled
from creaseline.runtime import repartition_by_row_count, stage
from creaseline.schemas import BATTING_LABELS, MATCH_KEY

SCORE_KEY = (*MATCH_KEY, "batting_team")
SCORE_VALUE_COLUMNS = ("total_runs", "wickets", "declared")

# Maps each match table to its runs column and the alias for its per-innings sum.
_RUN_COLUMNS_BY_TABLE = {
    "scores": ("total_runs", "score_runs"),
    "overs": ("runs", "over_runs"),
    "batting_data": ("runs", "batting_runs"),
    "bowling_data": ("runs", "bowling_runs"),
}


def group_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `row_id`, adding `last_row_id` and `n_copies`.

    The lowest `row_id` is kept. Rows are partitioned by match so that shuffle data compresses well,
    with tasks sized to avoid spilling. Oversized matches are partitioned by all value columns.
    """
    agg_exprs = alias_columns(
        row_id=F.min("row_id"), last_row_id=F.max("row_id"), n_copies=F.count("*")
    )
    value_cols = df.drop("row_id").columns
    n_rows = df.count()
    blocked_df = with_blocks(
        df, [name for name in MATCH_KEY if name in value_cols], [], n_rows
    )
    split_dfs = repartition_by_row_count(
        blocked_df.filter(~F.col(CUT)), n_rows, GROUP
    ), blocked_df.filter(CUT)
    return union_all(
        split_df.groupBy(GROUP, *value_cols).agg(*agg_exprs).drop(GROUP)
        for split_df in split_dfs
    )


def find_duplicate_rows(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Map each duplicate's `row_id` to the `kept_row_id` retained by `group_duplicates`."""
    value_cols = df.drop("row_id").columns
    kept_row_id = F.col("row_id").alias("kept_row_id")
    # Nearly all duplicate groups are pairs, with both IDs known. Only larger groups need a join.
    pairs_df = groups_df.filter("n_copies = 2").select(
        F.col("last_row_id").alias("row_id"), kept_row_id
    )
    larger_groups_df = skew_safe_join(
        df,
        stage(groups_df.filter("n_copies > 2").select(*value_cols, kept_row_id)),
        value_cols,
    )
    return pairs_df.union(
        larger_groups_df.select(pairs_df.columns).filter("row_id != kept_row_id")
    )


def _get_latest_scores(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    latest_values = F.max_by(F.struct(*SCORE_VALUE_COLUMNS), F.struct(*order_cols))
    return (
        df.filter(all_not_null(SCORE_KEY))
        .groupBy(*SCORE_KEY)
        .agg(latest_values.alias(output_col))
    )


def upsert_scores(cleaned_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert loaded CSV rows into the cleaned scores, returning the latest values per innings.

    `action` indicates whether the innings was `inserted`, `updated` or `kept`.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted").when(old != new, "updated").otherwise("kept")
    )
    merged_values = {name: F.coalesce(new, old)[name] for name in SCORE_VALUE_COLUMNS}
    return (
        _get_latest_scores(cleaned_df, ["row_id"], "old")
        .join(
            _get_latest_scores(updates_df, ["file_id", "line_no"], "new"),
            list(SCORE_KEY),
            "full",
        )
        .select(*SCORE_KEY, *alias_columns(**merged_values, action=action))
    )


def find_scores_missing_key(cleaned_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the null-key rows that `upsert_scores` skips in either input, with their lineage."""
    target_df = cleaned_df.select(*SCORE_KEY, *SCORE_VALUE_COLUMNS, "row_id")
    source_df = updates_df.select(
        *SCORE_KEY, *SCORE_VALUE_COLUMNS, "file_id", "line_no"
    )
    return target_df.unionByName(source_df, allowMissingColumns=True).filter(
        ~all_not_null(SCORE_KEY)
    )


def reconcile_innings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile each innings' runs across the four match tables after deduplication.

    `status` is `incomplete` if a table lacks the innings, `overs_differ` if the overs do not sum
    to the total, `cards_exceed` if a scorecard exceeds it, and `ok` otherwise. Scorecards may be
    below the total because they exclude some extras.
    """

    def get_deduplicated_runs(table_name: str) -> DataFrame:
        innings_key = [*MATCH_KEY, BATTING_LABELS[table_name]]
        deduplicated_df = group_duplicates(tables[table_name]).filter(
            all_not_null(innings_key)
        )
        return deduplicated_df.select(
            *innings_key, whole(_RUN_COLUMNS_BY_TABLE[table_name][0])
        ).toDF(*SCORE_KEY, "runs")

    sum_exprs = {
        total_col: F.sum(F.when(F.col("table_name") == name, F.col("runs")))
        for name, (_, total_col) in _RUN_COLUMNS_BY_TABLE.items()
    }
    status = (
        F.when(~all_not_null(sum_exprs), "incomplete")
        .when(F.col("over_runs") != F.col("score_runs"), "overs_differ")
        .when(
            F.greatest("batting_runs", "bowling_runs") > F.col("score_runs"),
            "cards_exceed",
        )
        .otherwise("ok")
    )
    runs_df = union_labelled(
        "table_name",
        {name: get_deduplicated_runs(name) for name in _RUN_COLUMNS_BY_TABLE},
    )
    return (
        runs_df.groupBy(*SCORE_KEY)
        .agg(*alias_columns(**sum_exprs))
        .withColumn("status", status)
    )


def find_rows_missing_innings_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_id` of rows with a null in their innings key."""
    null_key_dfs = {
        name: df.filter(~all_not_null([*MATCH_KEY, BATTING_LABELS[name]])).select(
            "row_id"
        )
        for name, df in tables.items()
    }
    return union_labelled("table_name", null_key_dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position and exact row, non-empty and distinct non-empty counts."""
    # Adding 0.0 normalizes -0.0 to 0.0, so both cast to the same string.
    string_exprs = [
        (F.col(name) + 0.0 if dtype == "double" else F.col(name)).cast("string")
        for name, dtype in df.dtypes
    ]
    is_non_empty = F.col("value") != ""
    value_count = F.col("count")
    agg_exprs = alias_columns(
        n_rows=F.sum(value_count),
        n_filled=F.sum(F.when(is_non_empty, value_count)),
        n_distinct=F.count_if(is_non_empty),
    )
    values_df = df.select(F.posexplode(F.array(*string_exprs)).alias("place", "value"))
    counts_df = (
        values_df.groupBy("place", "value").count().groupBy("place").agg(*agg_exprs)
    )
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(df.columns)).alias("place", "column_name")
    )
    position = (F.col("place") + 1).alias("position")
    profile_df = column_names_df.join(counts_df, "place", "left").fillna(0)
    return profile_df.select(
        "column_name", position, "n_rows", "n_filled", "n_distinct"
    )
