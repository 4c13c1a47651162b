"""Attribute overs and dismissals to players, resolving abbreviated names in the source text.

Names are resolved against the scorecards of the same match. Both sides of the join are first
aggregated to one row per match and name, so large matches and common names do not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns, record, whole
from creaseline.functions.cricket import over_phase
from creaseline.functions.text import strip
from creaseline.schemas import MATCH_KEY

WICKET_KINDS = ("bowled", "lbw", "caught", "stumped")
FIELDING_KINDS = ("catches", "stumpings", "run_outs")

# Maps each dismissal regex to the capture group holding the player name for each kind of credit.
_DISMISSAL_PATTERNS = {
    r"c:([^(]*?) b:([^(]*+)": {"catches": 1, "caught": 2},
    r"b:([^(]*+)": {"bowled": 1},
    r"lbw:([^(]*+)": {"lbw": 1},
    r"run out \(([^)]*+)\)": {"run_outs": 1},
    r"c&b:([^(]*+)": {"catches": 1, "caught": 1},
    r"st:([^(]*?) b:([^(]*+)": {"stumpings": 1, "stumped": 2},
}


def abbreviate_name(name: Column) -> Column:
    """Shorten the first name to an initial, e.g. "U van Roe". Single-word names are unchanged."""
    abbreviated = F.concat(F.left(name, F.lit(1)), F.substr(name, F.instr(name, " ")))
    return F.when(name.contains(" "), abbreviated).otherwise(name)


def resolve_players(
    mentions_df: DataFrame, scorecards_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add `player` by resolving each trimmed `name` against scorecard names with the same key.

    An exact match takes precedence, followed by an unambiguous abbreviation. Unresolved names are
    left unchanged, with `is_matched` set to false.
    """
    full_name = F.col("full")
    name_variants_df = scorecards_df.select(
        *key_cols, strip("name").alias("full")
    ).withColumn("name", F.explode(F.array(full_name, abbreviate_name(full_name))))
    resolved_name = (
        F.when(F.bool_or(full_name == F.col("name")), F.col("name"))
        .when(F.min(full_name) == F.max(full_name), F.min(full_name))
        .alias("player")
    )
    lookup_df = name_variants_df.groupBy(*key_cols, "name").agg(resolved_name)
    output_exprs = {
        "is_matched": F.isnotnull("player"),
        "player": F.coalesce("player", "name"),
    }
    return mentions_df.join(lookup_df, [*key_cols, "name"], "left").withColumns(
        output_exprs
    )


def bowlers_by_phase(
    overs_df: DataFrame, bowling_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Aggregate overs, runs, wickets and economy by player, grade and phase.

    Bowlers are resolved against the innings' bowling scorecard, and `n_unmatched` counts overs with
    an unresolved bowler. Overs without a grade or bowler are dropped; duplicates are counted.
    Economy is the mean of the non-null runs. Players with the same name are grouped together.
    """
    innings_key = [*match_key, "innings_seq"]
    metric_cols = ("n_overs", "runs", "wickets")
    agg_exprs = alias_columns(
        n_overs=F.count("*"),
        runs=F.sum(whole("runs")),
        wickets=F.sum(whole("wickets")),
        n_known=F.count("runs"),
    )
    phase_totals_df = (
        overs_df.withColumns(
            {"name": strip("bowler_for_row"), "phase": over_phase(F.col("over_num"))}
        )
        .filter("grade is not null and name != ''")
        .groupBy(*innings_key, "name", "phase")
        .agg(*agg_exprs)
    )
    n_overs, runs, wickets = (F.sum(name).alias(name) for name in metric_cols)
    n_unmatched = F.sum(F.when(F.col("is_matched"), 0).otherwise(F.col("n_overs")))
    economy = F.try_divide(F.sum("runs"), F.sum("n_known"))
    return (
        resolve_players(
            phase_totals_df,
            bowling_df.withColumn("name", F.col("bowler_name")),
            innings_key,
        )
        .groupBy("player", "grade", "phase")
        .agg(
            n_overs,
            n_unmatched.alias("n_unmatched"),
            runs,
            wickets,
            economy.alias("economy"),
        )
    )


def parse_dismissal_credits(dismissal: Column) -> Column:
    """Parse trimmed dismissal text into an array of (`kind`, `name`) credits, or null if no match.

    Markers are case-insensitive, and parenthesized remarks are excluded from names.
    """

    def extract_credits(regex: str, groups: dict[str, int]) -> Column:
        pattern = rf"(?i)\A{regex}"
        credit_structs = (
            record(
                kind=F.lit(kind),
                name=strip(F.regexp_extract(dismissal, pattern, group)),
            )
            for kind, group in groups.items()
        )
        return F.when(dismissal.rlike(pattern), F.array(*credit_structs))

    return F.coalesce(
        *(
            extract_credits(regex, groups)
            for regex, groups in _DISMISSAL_PATTERNS.items()
        )
    )


def dismissal_credits(
    batting_df: DataFrame, bowling_df: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Count `wickets` (total and by kind), catches, stumpings and run-outs per player and grade.

    Names are resolved against all batters and bowlers in the match. Rows without a grade are
    dropped; duplicates are counted. Players with the same name are grouped together.
    """
    kinds = (*WICKET_KINDS, *FIELDING_KINDS)
    mentions_df = (
        batting_df.filter(F.isnotnull("grade"))
        .withColumn("how_out", strip("how_out"))
        .select(*match_key, F.inline_outer(parse_dismissal_credits(F.col("how_out"))))
        .filter("name != ''")
        .groupBy(*match_key, "name")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
    )
    batters_df = batting_df.select(*match_key, F.col("batsman_name").alias("name"))
    scorecards_df = batters_df.union(bowling_df.select(*match_key, "bowler_name"))
    wickets = sum(map(F.sum, WICKET_KINDS)).alias("wickets")
    grouped_credits = resolve_players(mentions_df, scorecards_df, match_key).groupBy(
        "player", "grade"
    )
    return grouped_credits.agg(wickets, *(F.sum(kind).alias(kind) for kind in kinds))
