"""Match state after each over, and scoring rates by phase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.basic import (
    all_not_null,
    flag,
    alias_columns,
    safe_divide,
    smoothed_rate,
    whole,
)
from creaseline.functions.cricket import PHASES, WICKETS_PER_INNINGS, over_phase
from creaseline.operators.ordered import (
    block_key,
    preceding_blocks_window,
    group_key,
    join_blocks,
    so_far,
    with_blocks,
)
from creaseline.runtime import materialize
from creaseline.schemas import MATCH_KEY

CHASING_INNINGS = 2
INPLAY_FEATURES = (
    "over_num",
    "cumulative_runs",
    "cumulative_wickets",
    "run_rate",
    "wickets_remaining",
    "run_rate_ratio",
)
PHASE_RATES = {phase: f"{phase}_econ" for phase in PHASES}

_BATTING_LABEL_COL = "current_batting"
_PLAY_ORDER = ("over_num", "row_id")

# Up to this many overs, Spark chooses the join strategy and can broadcast the block context.
_MANY_OVERS = 1_000_000


def inplay_features(
    overs_df: DataFrame,
    match_key: Sequence[str] = MATCH_KEY,
    by_play: bool = False,
    scheduled_overs: int | None = None,
) -> DataFrame:
    """Compute the score, wickets, run rate, target and required rate after each over.

    Innings 2 chases the total of innings 1, and `win` is 1 for the highest-scoring innings. Innings
    are numbered alphabetically by label, or in order of play with `by_play`. Unless
    `scheduled_overs` is given, the required rate uses the innings' actual last over, which leaks
    future information.
    """
    innings_key = [*match_key, _BATTING_LABEL_COL]
    valid_df = overs_df.filter(all_not_null(innings_key)).fillna(
        0, ["over_num", "runs", "wickets"]
    )
    n_overs = valid_df.count()
    blocked_df = with_blocks(valid_df, innings_key, _PLAY_ORDER, n_overs)
    context_df = _block_context(blocked_df, match_key, by_play)
    if n_overs > _MANY_OVERS:
        # A task has no more blocks than overs, so hash the blocks and sort the overs only once.
        context_df = context_df.hint("shuffle_hash")
    running_window = so_far(innings_key, _PLAY_ORDER)
    runs = F.col("cumulative_runs")
    wickets = F.col("cumulative_wickets")
    last_over = (
        F.col("last_over") if scheduled_overs is None else F.lit(scheduled_overs)
    )
    is_chasing = F.col("innings") == CHASING_INNINGS
    run_rate = safe_divide(runs, "over_num")
    required_rate = smoothed_rate(
        F.col("target_runs") - runs + 1, last_over - whole("over_num")
    )
    return (
        join_blocks(blocked_df, context_df, innings_key, n_overs)
        .withColumns(
            {
                "cumulative_runs": F.col("runs_before")
                + F.sum("runs").over(running_window),
                "cumulative_wickets": F.col("wickets_before")
                + F.sum("wickets").over(running_window),
            }
        )
        .select(
            "row_id",
            *innings_key,
            "over_num",
            "innings",
            runs,
            wickets,
            run_rate.alias("run_rate"),
            (WICKETS_PER_INNINGS - wickets).alias("wickets_remaining"),
            over_phase(F.col("over_num")).alias("phase"),
            "target_runs",
            F.when(is_chasing, required_rate).otherwise(0.0).alias("required_rate"),
            F.when(is_chasing, smoothed_rate(run_rate, required_rate))
            .otherwise(0.0)
            .alias("run_rate_ratio"),
            "win",
        )
    )


def _block_context(
    blocked_df: DataFrame, match_key: Sequence[str], by_play: bool
) -> DataFrame:
    """Return one row per block with the preceding blocks' totals and innings and match context."""
    innings_key = [*match_key, _BATTING_LABEL_COL]
    match_window = Window.partitionBy(*match_key)
    innings_window = Window.partitionBy(group_key(innings_key))
    preceding_window = preceding_blocks_window(innings_key)
    agg_exprs = alias_columns(
        runs=F.sum("runs"),
        wickets=F.sum("wickets"),
        last_over=F.max("over_num"),
        started=F.min("innings_seq") if by_play else F.lit(0),
    )
    innings_exprs = alias_columns(
        runs_before=F.coalesce(F.sum("runs").over(preceding_window), F.lit(0)),
        wickets_before=F.coalesce(F.sum("wickets").over(preceding_window), F.lit(0)),
        total=F.sum("runs").over(innings_window),
        last_over=F.max("last_over").over(innings_window),
        started=F.min("started").over(innings_window),
    )
    innings_order_window = match_window.orderBy("started", _BATTING_LABEL_COL)
    match_exprs = {
        "innings": F.dense_rank().over(innings_order_window),
        "target_runs": F.first("total").over(innings_order_window),
        "win": flag(
            F.dense_rank().over(
                match_window.orderBy(F.desc("total"), _BATTING_LABEL_COL)
            )
            == 1
        ),
    }
    block_totals_df = (
        blocked_df.groupBy(block_key(innings_key))
        .agg(*agg_exprs)
        .repartition(*match_key)
    )
    return block_totals_df.select(*block_key(innings_key), *innings_exprs).withColumns(
        match_exprs
    )


def sample_chases(
    inplay_df: DataFrame, n_matches: int = 3, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return the over-by-over chase for the first `n_matches` that have one, for plotting."""
    chases_df = inplay_df.filter(F.col("innings") == CHASING_INNINGS)
    sample_keys_df = (
        chases_df.select(*match_key).distinct().orderBy(*match_key).limit(n_matches)
    )
    return sort_overs(
        chases_df.join(F.broadcast(sample_keys_df), list(match_key), "semi"), match_key
    )


def sort_overs(overs_df: DataFrame, match_key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Sort overs by match, batting label and ascending over number."""
    return overs_df.orderBy(*match_key, _BATTING_LABEL_COL, *_PLAY_ORDER)


def phase_economy(
    overs_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Compute runs per over by innings and phase, and flag each match's highest-scoring innings.

    If an innings never reached a phase, its rate is imputed with the mean of the other innings.
    """
    innings_key = [*match_key, _BATTING_LABEL_COL]
    rate_cols = list(PHASE_RATES.values())
    phase = over_phase(F.col("over_num"))
    rank_window = Window.partitionBy(*match_key).orderBy(
        F.desc("total"), _BATTING_LABEL_COL
    )
    observed_df = (
        overs_df.filter(all_not_null(innings_key))
        .groupBy(innings_key)
        .agg(
            F.sum(whole("runs")).alias("total"),
            *(
                F.avg(F.when(phase == p, F.col("runs"))).alias(r)
                for p, r in PHASE_RATES.items()
            ),
        )
        .select(
            *innings_key,
            *rate_cols,
            sum(flag(F.col(rate_col).isNull()) for rate_col in rate_cols).alias(
                "n_imputed"
            ),
            flag(F.row_number().over(rank_window) == 1).alias("win"),
        )
    )
    return impute_mean(materialize(observed_df), rate_cols)


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its mean. All-null columns stay null."""
    means = df.agg(*(F.avg(name) for name in columns)).first()
    return df.withColumns(
        {c: F.coalesce(c, F.lit(mean)) for c, mean in zip(columns, means)}
    )


def unpivot_phase_economy(wide_df: DataFrame) -> DataFrame:
    """Unpivot `phase_economy` to one row per innings and `phase`, with the rate in `economy`."""
    id_cols = [name for name in wide_df.columns if name not in PHASE_RATES.values()]
    renamed_df = wide_df.withColumnsRenamed(
        {rate_col: phase for phase, rate_col in PHASE_RATES.items()}
    )
    return renamed_df.unpivot(id_cols, list(PHASES), "phase", "economy").dropna(
        subset="economy"
    )
