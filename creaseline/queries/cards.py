"""Scorecard and leaderboard queries: innings-level features and player profiles."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import credits, innings, players
from creaseline.operators.relational import union_labelled
from creaseline.schemas import LEADERBOARDS
from creaseline.sources.tables import read_table, read_tables


def classify_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dismissal text into a fine-grained and a coarse category."""
    classified_df = innings.classify_dismissals(
        read_table(spark, data_dir, "batting_data")
    )
    return classified_df.select("row_id", "fine", "coarse", "is_out")


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest individual scores per innings."""
    return innings.top_scorers(read_table(spark, data_dir, "batting_data"))


def team_bowling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute economy, maiden rate and wide/no-ball rate per match and bowling team."""
    return innings.team_bowling_rates(read_table(spark, data_dir, "bowling_data"))


def team_innings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four features shared by the logistic, random forest and decision tree studies."""
    tables = read_tables(spark, data_dir, "scores", "batting_data", "bowling_data")
    return innings.team_innings_features(*tables)


def top_scorer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and stddev of the top three scores per innings, with the win label."""
    return innings.top_scorer_consistency(
        *read_tables(spark, data_dir, "scores", "batting_data")
    )


def dismissal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caught, bowled/LBW and run-out proportions per innings, with total runs."""
    return innings.dismissal_mix(
        *read_tables(spark, data_dir, "scores", "batting_data")
    )


def spell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute economy and spell-length features for spells of at least one over."""
    return players.spell_features(read_table(spark, data_dir, "bowling_data"))


def batter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average runs, boundary rates and balls per dismissal by batter and grade."""
    return players.batter_profiles(read_table(spark, data_dir, "batting_data"))


def bowler_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs, wickets, maidens and wides per over by bowler and grade."""
    return players.bowler_profiles(read_table(spark, data_dir, "bowling_data"))


def bowlers_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overs, runs, wickets and economy by bowler and phase, using scorecard names."""
    return credits.bowlers_by_phase(
        *read_tables(spark, data_dir, "overs", "bowling_data")
    )


def dismissal_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's wickets by type, catches, stumpings and run-outs from dismissal text."""
    return credits.dismissal_credits(
        *read_tables(spark, data_dir, "batting_data", "bowling_data")
    )


def search_players(
    spark: SparkSession, data_dir: str, player: str = "Tal|wick$"
) -> DataFrame:
    """Return the batter and bowler profiles whose name matches the `player` regex."""
    batting_df, bowling_df = read_tables(
        spark, data_dir, "batting_data", "bowling_data"
    )
    return players.search_players(batting_df, bowling_df, player)


def multi_grade_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaderboard rows for players who appear in two or more grades."""
    dfs_by_category = {
        category: players.multi_grade_players(read_table(spark, data_dir, table))
        for category, table in LEADERBOARDS.items()
    }
    return union_labelled("category", dfs_by_category)
