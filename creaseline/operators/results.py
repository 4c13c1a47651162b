"""Match results: cleaned innings totals and three definitions of a win.

The tables contain no official result, so each definition infers one from runs, and none accounts
for draws. All operators take the match key as a parameter so that a season column can be added.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.basic import all_not_null, flag, alias_columns, whole
from creaseline.functions.cricket import base_team, parse_wickets
from creaseline.operators.relational import union_labelled
from creaseline.schemas import MATCH_KEY


def clean_scores(scores: DataFrame) -> DataFrame:
    """Add the base `team`, numeric `wickets` and `declared`, and fill null runs with 0."""
    return scores.withColumns(
        {
            "team": base_team("batting_team"),
            "total_runs": F.coalesce("total_runs", F.lit(0)),
            **parse_wickets(F.col("total_wickets")),
        }
    )


def team_totals(scores: DataFrame, match_key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Sum runs across innings into a `score_total` for each team and match."""
    return (
        scores.filter(all_not_null([*match_key, "batting_team"]))
        .groupBy(*match_key, base_team("batting_team").alias("team"))
        .agg(F.sum(whole("total_runs")).alias("score_total"))
    )


def with_result(
    totals_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Add `won` to per-team match totals. It is null for ties and matches with only one team."""
    match_window = Window.partitionBy(*match_key)
    max_score = F.max("score_total").over(match_window)
    min_score = F.min("score_total").over(match_window)
    return totals_df.withColumn(
        "won", F.when(max_score > min_score, flag(F.col("score_total") == max_score))
    )


def match_labels(scores: DataFrame, match_key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Label winners and losers by summed innings totals, excluding undecided matches."""
    return with_result(team_totals(scores, match_key), match_key).filter(
        F.col("won").isNotNull()
    )


def label_winner_by_overs(
    overs: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Sum the over-level runs for each innings label and set `win` on each match's highest total.

    `innings` numbers a match's labels alphabetically, which also breaks ties for the win.
    `innings_by_play` numbers them in order of play.
    """
    match_window = Window.partitionBy(*match_key)
    label_col = "current_batting"
    return (
        overs.filter(all_not_null([*match_key, label_col]))
        .groupBy(*match_key, label_col)
        .agg(*alias_columns(runs=F.sum(whole("runs")), started=F.min("innings_seq")))
        .withColumns(
            {
                "innings": F.row_number().over(match_window.orderBy(label_col)),
                "innings_by_play": F.row_number().over(
                    match_window.orderBy("started", label_col)
                ),
                "win": flag(
                    F.row_number().over(match_window.orderBy(F.desc("runs"), label_col))
                    == 1
                ),
            }
        )
        .drop("started")
    )


def best_innings(scores: DataFrame, match_key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Return the `row_id` and `batting_team` of each match's highest-scoring innings.

    Ties are broken by the lowest `row_id`.
    """
    sort_key = F.struct(-whole("total_runs"), "row_id", "batting_team")
    return (
        scores.filter(all_not_null([*match_key, "total_runs"]))
        .groupBy(*match_key)
        .agg(F.min(sort_key).alias("best"))
        .select(*match_key, "best.row_id", "best.batting_team")
    )


def label_winner_by_best_innings(
    scores: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return all innings totals, with `win` set to 1 only for the single highest in each match."""
    winners = best_innings(scores, match_key).select("row_id", F.lit(1).alias("win"))
    return (
        scores.filter(all_not_null(match_key))
        .select("row_id", *match_key, "batting_team", "total_runs")
        .join(winners, "row_id", "left")
        .fillna({"win": 0})
    )


def win_label_agreement(
    scores: DataFrame, overs: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return each match's winner under each win definition, and whether all three agree."""
    winners = {
        "by_totals": match_labels(scores, match_key).filter("won = 1"),
        "by_overs": label_winner_by_overs(overs, match_key)
        .filter("win = 1")
        .withColumn("team", base_team("current_batting")),
        "by_best_innings": best_innings(scores, match_key).withColumn(
            "team", base_team("batting_team")
        ),
    }
    # Matches with at least one labelled over are already included in `winners`.
    unlabelled_overs = overs.filter(F.col("current_batting").isNull())
    other_matches = scores.select(*match_key).union(unlabelled_overs.select(*match_key))
    sources = {
        **winners,
        "nobody": other_matches.withColumn("team", F.lit(None).cast("string")),
    }
    combined_df = union_labelled(
        "definition",
        {name: df.select(*match_key, "team") for name, df in sources.items()},
    )
    by_totals, by_overs, by_best_innings = map(F.col, winners)
    return (
        combined_df.filter(all_not_null(match_key))
        .groupBy(*match_key)
        .agg(
            *(
                F.min(F.when(F.col("definition") == name, F.col("team"))).alias(name)
                for name in winners
            )
        )
        .withColumn(
            "agree",
            F.when(
                all_not_null(winners),
                (by_totals == by_overs) & (by_totals == by_best_innings),
            ),
        )
    )
