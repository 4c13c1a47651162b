"""Running score, wickets, partnerships and over totals for every delivery.

A typical innings needs one shuffle followed by window functions. The data is skewed, however:
scoring apps record many balls under one default match, whose innings grow with the table. These
innings are split into blocks, windowed per block, then offset by the previous block's final state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.basic import all_not_null, alias_columns, whole
from creaseline.functions.cricket import UNKNOWN_OVER
from creaseline.operators import ordered
from creaseline.runtime import repartition_by_row_count, stage
from creaseline.schemas import (
    BALL_ALIASES,
    BALL_REQUIRED_COLUMNS,
    BALL_RUN_COLUMNS,
    MATCH_KEY,
    MissingColumnsError,
)

_DELIVERY_ORDER = ("ball_seq",)
_DELIVERY_VALUE_COLUMNS = ("over_num", "ball_total", "wicket_flag")


def normalize_deliveries(
    balls_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Normalize to `ball_seq`, the innings key, `over_num`, `ball_total` and `wicket_flag`.

    Known column aliases are accepted, and missing runs or extras default to 0. Match key columns
    other than `matchup` are optional. Rows with a null key belong to no innings and are dropped.
    """
    aliases = {
        alias: name
        for name, alias in BALL_ALIASES.items()
        if name not in balls_df.columns
    }
    balls_df = balls_df.withColumnsRenamed(aliases)
    available_cols = set(balls_df.columns)
    if missing := [
        name
        for name in ("ball_seq", *BALL_REQUIRED_COLUMNS)
        if name not in available_cols
    ]:
        raise MissingColumnsError("The deliveries table", missing)
    match_cols = [name for name in match_key if name in available_cols]
    ball_total = sum(
        (whole(name) for name in BALL_RUN_COLUMNS if name in available_cols),
        F.lit(0).cast("bigint"),
    )
    return balls_df.filter(
        all_not_null(["ball_seq", *match_cols, "current_batting"])
    ).select(
        "ball_seq",
        *match_cols,
        *alias_columns(
            batting_team=F.col("current_batting"),
            over_num=F.coalesce("over_num", F.lit(UNKNOWN_OVER)),
            ball_total=ball_total,
            wicket_flag=F.coalesce("wicket_flag", F.lit(0)),
        ),
    )


def ends_partnership() -> Column:
    """Return whether a ball ends the partnership, i.e. its `wicket_flag` is exactly 1.

    Other flag values still count towards `wickets_down`.
    """
    return F.col("wicket_flag") == 1


def delivery_metrics(
    balls_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Compute the innings state at each distinct ball, accumulated in `ball_seq` order.

    `total_score` and `wickets_down` include the current ball. `partnership` is set on the ball that
    ends a partnership, and on the innings' last ball if the unbroken partnership has runs.
    `runs_per_over` is set on the last ball of each over.
    """
    normalized_df = normalize_deliveries(balls_df, match_key)
    innings_key = [
        name
        for name in normalized_df.columns
        if name not in ("ball_seq", *_DELIVERY_VALUE_COLUMNS)
    ]
    n_balls = normalized_df.count()
    blocked_df = ordered.with_blocks(
        normalized_df, innings_key, _DELIVERY_ORDER, n_balls
    )
    is_multi_block = F.col(ordered.CUT)
    state_df = _single_block_innings_state(
        repartition_by_row_count(
            blocked_df.filter(~is_multi_block), n_balls, ordered.GROUP
        ),
        innings_key,
    ).unionByName(
        _multi_block_innings_state(blocked_df.filter(is_multi_block), innings_key)
    )
    partnership_runs = F.col("total_score") - F.coalesce("last_fall", F.lit(0))
    is_partnership_end = ends_partnership() | (
        F.col("is_last") & (partnership_runs > 0)
    )
    return state_df.select(
        "ball_seq",
        *innings_key,
        "over_num",
        "total_score",
        "wickets_down",
        F.when(is_partnership_end, partnership_runs).alias("partnership"),
        "runs_per_over",
    )


def _with_block_state(balls_df: DataFrame, innings_key: Sequence[str]) -> DataFrame:
    """Add running totals, the score at the previous wicket and `is_last` within each block."""
    running_window = ordered.so_far(innings_key, _DELIVERY_ORDER)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    score_at_wicket = F.when(ends_partnership(), F.col("total_score"))
    return balls_df.withColumns(
        {
            "total_score": F.sum("ball_total").over(running_window),
            "wickets_down": F.sum("wicket_flag").over(running_window),
            "is_last": F.lead("ball_seq")
            .over(ordered.within_block_window(innings_key, _DELIVERY_ORDER))
            .isNull(),
        }
    ).withColumn(
        "last_fall", F.last(score_at_wicket, ignorenulls=True).over(preceding_window)
    )


def _single_block_innings_state(
    balls_df: DataFrame, innings_key: Sequence[str]
) -> DataFrame:
    """Deduplicate and compute state in a single shuffle for innings that fit in one task."""
    previous_ball_seq = F.lag("ball_seq").over(
        ordered.within_block_window(innings_key, _DELIVERY_ORDER)
    )
    flagged_df = balls_df.withColumn(
        "is_copy", previous_ball_seq.eqNullSafe(F.col("ball_seq"))
    )
    over_window = Window.partitionBy(*ordered.block_key(innings_key), "over_num")
    is_last_in_over = F.col("ball_seq") == F.max("ball_seq").over(over_window)
    return _with_block_state(
        flagged_df.filter("not is_copy").drop("is_copy"), innings_key
    ).withColumn(
        "runs_per_over", F.when(is_last_in_over, F.sum("ball_total").over(over_window))
    )


def _multi_block_innings_state(
    balls_df: DataFrame, innings_key: Sequence[str]
) -> DataFrame:
    """Compute state for innings that span multiple blocks.

    The deduplicated balls are staged because they are read three times.
    """
    deduplicated_df = stage(balls_df.distinct())
    block_state_df = _with_block_state(
        repartition_by_row_count(
            deduplicated_df, deduplicated_df.count(), *ordered.block_key(innings_key)
        ),
        innings_key,
    )
    over_totals_df = deduplicated_df.groupBy(*innings_key, "over_num").agg(
        *alias_columns(ball_seq=F.max("ball_seq"), runs_per_over=F.sum("ball_total"))
    )
    runs_before = F.col("runs_before")
    # Broadcast the initial states, whose size is bounded by `ordered.MAX_BLOCKS`. Without the
    # hint, Spark may broadcast the deliveries instead.
    return (
        block_state_df.join(
            F.broadcast(_initial_block_state(block_state_df, innings_key)),
            ordered.block_key(innings_key),
        )
        .withColumns(
            {
                "total_score": runs_before + F.col("total_score"),
                "wickets_down": F.col("wickets_before") + F.col("wickets_down"),
                "last_fall": F.coalesce(
                    runs_before + F.col("last_fall"), "fall_before"
                ),
                "is_last": F.col("is_last") & F.col("is_last_block"),
            }
        )
        .select(*block_state_df.columns)
        .join(over_totals_df, [*innings_key, "over_num", "ball_seq"], "left")
    )


def _initial_block_state(
    block_state_df: DataFrame, innings_key: Sequence[str]
) -> DataFrame:
    """Return the innings' runs, wickets and last fall of wicket at the start of each block."""
    preceding_window = ordered.preceding_blocks_window(innings_key)
    block = F.col(ordered.BLOCK)
    innings_window = Window.partitionBy(ordered.group_key(innings_key))
    wicket_ball_seq = F.when(ends_partnership(), F.col("ball_seq"))
    agg_exprs = alias_columns(
        runs=F.sum("ball_total"),
        wickets=F.sum("wicket_flag"),
        fall=F.max_by("total_score", wicket_ball_seq),
    )
    score_at_wicket = F.col("runs_before") + F.col("fall")
    return (
        block_state_df.groupBy(ordered.block_key(innings_key))
        .agg(*agg_exprs)
        .withColumns(
            {
                "runs_before": F.coalesce(
                    F.sum("runs").over(preceding_window), F.lit(0)
                ),
                "wickets_before": F.coalesce(
                    F.sum("wickets").over(preceding_window), F.lit(0)
                ),
                "is_last_block": block == F.max(block).over(innings_window),
            }
        )
        .withColumn(
            "fall_before",
            F.last(score_at_wicket, ignorenulls=True).over(preceding_window),
        )
        .drop("runs", "wickets", "fall")
    )
