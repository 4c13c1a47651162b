"""Queries for match results and win predictor features, at innings, team or match grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.operators import match_features, results
from creaseline.schemas import MATCH_TABLES, TEAM_KEY
from creaseline.sources.csv_files import normalize_bowling, to_bowling_data_schema
from creaseline.sources.tables import read_table, read_tables


def _read_clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.clean_scores(read_table(spark, data_dir, "scores"))


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each innings total with its base team name, numeric wickets and declared flag."""
    cleaned_df = _read_clean_scores(spark, data_dir)
    return cleaned_df.select("row_id", "team", "total_runs", "wickets", "declared")


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each match's winner by the teams' summed innings totals, excluding ties."""
    return results.match_labels(read_table(spark, data_dir, "scores"))


def winner_by_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each match's innings and flag the one with the most runs in the overs table."""
    return results.label_winner_by_overs(read_table(spark, data_dir, "overs"))


def winner_by_best_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all innings totals, flagging the single highest in each match."""
    return results.label_winner_by_best_innings(read_table(spark, data_dir, "scores"))


def win_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's winner under the three win definitions, and whether they agree."""
    return results.win_label_agreement(*read_tables(spark, data_dir, "scores", "overs"))


def match_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade level, match format, wickets lost and declaration flag per team and match."""
    return match_features.match_context(_read_clean_scores(spark, data_dir))


def batting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, milestones, boundaries, extras and dismissal types per team and match."""
    batting_df = read_table(spark, data_dir, "batting_data")
    return match_features.batting_features(
        _read_clean_scores(spark, data_dir), batting_df
    )


def opposition_bowling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the opposition's bowling statistics per team and match."""
    return match_features.opposition_bowling(
        read_table(spark, data_dir, "bowling_data")
    )


def own_bowling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's own bowling statistics per match."""
    return match_features.own_bowling(read_table(spark, data_dir, "bowling_data"))


def own_bowling_by_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's own bowling statistics, summing overs by ball count (3.2 + 3.4 = 7)."""
    return match_features.own_bowling(
        read_table(spark, data_dir, "bowling_data"), true_overs=True
    )


def tempo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's early wickets and its run rate in each half of its innings."""
    return match_features.tempo_features(read_table(spark, data_dir, "overs"))


def team_match_features(
    spark: SparkSession, data_dir: str, shifted_bowling: bool = False
) -> DataFrame:
    """Build the win predictor's matrix: the label and 39 features per team and decided match."""
    scores_df, overs_df, batting_df, bowling_df = read_tables(
        spark, data_dir, *MATCH_TABLES
    )
    if shifted_bowling:
        bowling_df = to_bowling_data_schema(
            normalize_bowling(bowling_df, is_shifted=F.lit(True))
        )
    return match_features.team_match_features(
        results.clean_scores(scores_df), overs_df, batting_df, bowling_df
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features derived from the batting, bowling and tempo features."""
    derived_columns = alias_columns(**match_features.derived_features())
    return team_match_features(spark, data_dir).select(*TEAM_KEY, *derived_columns)
