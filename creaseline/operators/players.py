"""Bowling spells, player profiles and leaderboard careers. Players are identified by exact name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import (
    all_not_null,
    is_finite,
    alias_columns,
    finite_or_zero,
    smoothed_rate,
    whole,
)
from creaseline.functions.cricket import BALLS_PER_OVER, grade_number, legal_balls
from creaseline.operators.innings import batted, classify_dismissals
from creaseline.operators.relational import skew_safe_join, union_labelled

MIN_APPEARANCES = 3
PROFILE_KEY = ("player", "grade")
PROFILE_MEASURES = {
    "batter": ("avg_runs", "boundary_rate", "balls_per_dismissal", "six_rate"),
    "bowler": ("avg_economy", "wicket_rate", "maiden_rate", "wide_rate"),
}


def spell_features(bowling: DataFrame) -> DataFrame:
    """Compute economy and length features for spells of at least one over with non-null runs."""
    overs = F.col("overs")
    balls = legal_balls(overs)
    features = alias_columns(
        legal_balls=balls,
        economy=smoothed_rate(F.col("runs"), balls / BALLS_PER_OVER),
        overs_sq=overs * overs,
        log_overs=F.log(overs),
    )
    spells = bowling.filter(
        is_finite(overs) & (overs >= 1) & all_not_null(["runs", "bowler_name"])
    )
    return spells.select("row_id", "bowler_name", "overs", *features)


def _aggregate_profiles(
    df: DataFrame, player_col: str, count_col: str, min_count: int, **metrics: Column
) -> DataFrame:
    return (
        df.filter(all_not_null([player_col, "grade"]))
        .groupBy(F.col(player_col).alias("player"), "grade")
        .agg(F.count("*").alias(count_col), *alias_columns(**metrics))
        .filter(F.col(count_col) >= min_count)
    )


def batter_profiles(
    batting: DataFrame, min_innings: int = MIN_APPEARANCES
) -> DataFrame:
    """Compute average runs, boundary rates and balls per dismissal by batter and grade."""
    runs, fours, sixes = (F.sum(whole(name)) for name in ("runs", "fours", "sixes"))
    return _aggregate_profiles(
        classify_dismissals(batted(batting)),
        "batsman_name",
        "innings",
        min_innings,
        avg_runs=runs / F.count("*"),
        boundary_rate=smoothed_rate(4 * fours + 6 * sixes, runs),
        balls_per_dismissal=smoothed_rate(F.sum(whole("balls")), F.count_if("is_out")),
        six_rate=sixes / F.count("*"),
    )


def bowler_profiles(bowling: DataFrame, min_spells: int = MIN_APPEARANCES) -> DataFrame:
    """Compute runs, wickets, maidens and wides per over by bowler and grade."""
    overs = F.sum(legal_balls(finite_or_zero("overs"))) / BALLS_PER_OVER
    return _aggregate_profiles(
        bowling,
        "bowler_name",
        "spells",
        min_spells,
        avg_economy=smoothed_rate(F.sum(whole("runs")), overs),
        wicket_rate=smoothed_rate(F.sum(whole("wickets")), overs),
        maiden_rate=smoothed_rate(F.sum(whole("maidens")), overs),
        wide_rate=smoothed_rate(F.sum(finite_or_zero("wides")), overs),
    )


def search_players(batting: DataFrame, bowling: DataFrame, pattern: str) -> DataFrame:
    """Return batter and bowler profiles whose player name contains a case-sensitive regex match."""
    profiles = {
        "batter": batter_profiles(batting).withColumnRenamed("innings", "appearances"),
        "bowler": bowler_profiles(bowling).withColumnRenamed("spells", "appearances"),
    }
    appearances = {
        role: df.select(*PROFILE_KEY, "appearances") for role, df in profiles.items()
    }
    return union_labelled("role", appearances).filter(F.col("player").rlike(pattern))


def multi_grade_players(leaderboard: DataFrame) -> DataFrame:
    """Return valid leaderboard rows for players listed in two or more grades.

    Rows with an unrecognised grade or no average count towards the threshold but are not returned.
    """
    multi_grade_df = (
        leaderboard.filter(F.col("player").isNotNull())
        .groupBy("player")
        .agg(F.count_distinct("grade").alias("n_grades"))
        .filter("n_grades >= 2")
    )
    valid_df = leaderboard.select(
        "player", "club", "grade", grade_number("grade").alias("grade_num"), "avg"
    ).dropna(subset=["player", "grade_num", "avg"])
    return skew_safe_join(valid_df, multi_grade_df, ["player"], "semi")
