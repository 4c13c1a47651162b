"""Per-innings features for the studies, keyed by match and exact batting label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import (
    all_not_null,
    alias_columns,
    finite_or_zero,
    smoothed_rate,
    whole,
)
from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    DID_NOT_BAT,
    classify_dismissal_coarse,
    classify_dismissal_fine,
    legal_balls,
)
from creaseline.functions.text import strip
from creaseline.operators.relational import skew_safe_join, top_per_group
from creaseline.operators.results import label_winner_by_best_innings
from creaseline.schemas import MATCH_KEY

TOP_SCORES = 3
INNINGS_FEATURES = ("top3_runs", "team_economy", "maiden_rate", "wide_nb_rate")
DISMISSAL_SHARES = ("prop_caught", "prop_bowled_lbw", "prop_run_out")


def classify_dismissals(batting_df: DataFrame) -> DataFrame:
    """Add the `fine` and `coarse` dismissal categories and `is_out`, derived from `how_out`."""
    how_out_lower = F.col("_lowered")
    return (
        batting_df.withColumn("_lowered", F.lower("how_out"))
        .withColumn("_plain", strip(how_out_lower))
        .withColumns(
            {
                "fine": classify_dismissal_fine(F.col("_plain")),
                "coarse": classify_dismissal_coarse(how_out_lower),
                "is_out": how_out_lower.isNotNull()
                & ~how_out_lower.contains("not out"),
            }
        )
        .drop("_lowered", "_plain")
    )


def batted(batting_df: DataFrame) -> DataFrame:
    """Drop scorecard rows where `how_out` is exactly "did not bat". Null dismissals are kept."""
    return batting_df.filter(~F.col("how_out").eqNullSafe(DID_NOT_BAT))


def top_scorers(
    batting_df: DataFrame, match_key: Sequence[str] = MATCH_KEY, top_n: int = TOP_SCORES
) -> DataFrame:
    """Return each innings' highest individual scores, ranked from 1, breaking ties by `row_id`."""
    innings_key = [*match_key, "batting_team"]
    scores_df = batted(batting_df).filter(all_not_null(innings_key)).fillna({"runs": 0})
    ranked_df = top_per_group(scores_df, innings_key, [F.desc("runs"), "row_id"], top_n)
    return ranked_df.select(*innings_key, "rank", "row_id", "batsman_name", "runs")


def team_bowling_rates(
    bowling_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Compute runs and maidens per over, and wides plus no-balls per ball, by match and team."""
    team_key = [*match_key, "bowling_team"]
    n_balls = F.sum(legal_balls(finite_or_zero("overs")))
    rate_exprs = alias_columns(
        legal_balls=n_balls,
        team_economy=smoothed_rate(F.sum(whole("runs")), n_balls / BALLS_PER_OVER),
        maiden_rate=smoothed_rate(F.sum(whole("maidens")), n_balls / BALLS_PER_OVER),
        wide_nb_rate=smoothed_rate(
            F.sum(finite_or_zero("wides") + finite_or_zero("no_balls")), n_balls
        ),
    )
    return bowling_df.filter(all_not_null(team_key)).groupBy(team_key).agg(*rate_exprs)


def _join_innings_outcome(
    scores_df: DataFrame, features_df: DataFrame, match_key: Sequence[str]
) -> DataFrame:
    """Inner join features to innings totals, adding the `win` label based on best innings."""
    outcomes_df = label_winner_by_best_innings(scores_df, match_key)
    joined_df = skew_safe_join(outcomes_df, features_df, [*match_key, "batting_team"])
    return joined_df.select("row_id", *features_df.columns, "win")


def team_innings_features(
    scores_df: DataFrame,
    batting_df: DataFrame,
    bowling_df: DataFrame,
    match_key: Sequence[str] = MATCH_KEY,
) -> DataFrame:
    """Return each innings' top-three runs, the batting team's own bowling rates and the outcome."""
    innings_key = [*match_key, "batting_team"]
    top_runs_df = (
        top_scorers(batting_df, match_key)
        .groupBy(innings_key)
        .agg(F.sum("runs").alias("top3_runs"))
    )
    rates_df = team_bowling_rates(bowling_df, match_key).withColumnRenamed(
        "bowling_team", "batting_team"
    )
    features_df = top_runs_df.join(rates_df, innings_key).select(
        *innings_key, *INNINGS_FEATURES
    )
    return _join_innings_outcome(scores_df, features_df, match_key)


def top_scorer_consistency(
    scores_df: DataFrame, batting_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return each innings' top-three score mean and sample standard deviation, with its outcome."""
    first, second, third = (
        F.max(F.when(F.col("rank") == rank, F.col("runs").cast("double")))
        for rank in (1, 2, 3)
    )
    # Use pairwise differences so that equal spreads give bit-identical floating-point results.
    variance = (
        (first - second) ** 2 + (second - third) ** 2 + (first - third) ** 2
    ) / 6
    features_df = (
        top_scorers(batting_df, match_key)
        .groupBy(*match_key, "batting_team")
        .agg(
            *alias_columns(
                top3_mean=(first + second + third) / 3, top3_std=F.sqrt(variance)
            )
        )
        .filter(F.col("top3_mean").isNotNull())
    )
    return _join_innings_outcome(scores_df, features_df, match_key)


def dismissal_mix(
    scores_df: DataFrame, batting_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return each innings total with the proportion of dismissals in each coarse category."""
    innings_key = [*match_key, "batting_team"]
    category = F.col("coarse")
    n_outs = F.count_if(category != "not_out")
    share_exprs = {
        share_col: smoothed_rate(
            F.count_if(category == share_col.removeprefix("prop_")), n_outs
        )
        for share_col in DISMISSAL_SHARES
    }
    shares_df = (
        classify_dismissals(batting_df.filter(all_not_null(innings_key)))
        .groupBy(innings_key)
        .agg(*alias_columns(total_outs=n_outs, **share_exprs))
    )
    totals_df = scores_df.select("row_id", *innings_key, "total_runs")
    return skew_safe_join(
        totals_df.filter(all_not_null(totals_df.columns)), shares_df, innings_key
    )
