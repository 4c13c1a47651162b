"""Win predictor features: one row per team and match, built from the four match tables.

Each table is aggregated to one row per team before any join, so the joins are one-to-one and reuse
the aggregates' partitioning. Rows are not deduplicated, and missing values are treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from creaseline.functions.basic import (
    all_not_null,
    flag,
    alias_columns,
    safe_divide,
    divide_if_positive,
    finite_or_zero,
    whole,
)
from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    DID_NOT_BAT,
    base_team,
    grade_number,
    legal_balls,
)
from creaseline.functions.text import strip
from creaseline.operators.innings import classify_dismissals
from creaseline.operators.relational import skew_safe_join
from creaseline.operators.results import with_result
from creaseline.schemas import MATCH_KEY

MILESTONES = (20, 30, 50)
COUNTED_DISMISSALS = ("bowled", "caught", "lbw", "run_out", "stumped", "not_out")
TWO_DAY_INNINGS = 4
LAST_EARLY_OVER = 5
WICKETLESS_STRIKE_RATE = 999.0

# Map feature names to aggregate columns, for the opposition's bowling and the team's own bowling.
_OPPOSITION_BOWLING_COLUMNS = {
    "bowl_opp_wickets": "wickets",
    "bowl_opp_total_overs": "overs",
    "bowl_opp_economy": "economy",
    "bowl_opp_strike_rate": "strike_rate",
    "bowl_opp_wides": "wides",
    "bowl_n_bowlers": "bowlers",
    "bowl_wicket_conc": "concentration",
}
_OWN_BOWLING_COLUMNS = {
    "our_bowl_wickets": "wickets",
    "our_bowl_overs": "overs",
    "our_bowl_economy": "economy",
    "our_bowl_sr": "strike_rate",
    "our_bowl_wides": "wides",
    "our_n_bowlers": "bowlers",
}

# The engineered features that feature selection adds in iterations 2 to 5.
DERIVED_PAIRS = {
    2: ("bowl_economy_diff", "bat_bowl_joint_score"),
    3: ("bat_depth_index", "our_bowl_pressure"),
    4: ("bat_collapse_risk", "our_net_wicket_adv"),
    5: ("bat_avg_per_wicket", "bat_overs_advantage"),
}

# The reduced feature set used by the current win predictor, in model input order.
SELECTED_FEATURES = (
    "bat_wickets_lost",
    "bat_total_runs",
    "bat_strike_rate",
    "bat_n_batters",
    "bat_dis_bowled",
    "bat_dis_run_out",
    "bat_dis_not_out",
    "bat_boundary_runs",
    "bat_boundary_pct",
    "our_bowl_overs",
    "our_bowl_economy",
    "overs_first_half_rr",
    "overs_second_half_rr",
    "bowl_economy_diff",
    "bat_bowl_joint_score",
)


def _group_by_team(
    df: DataFrame, team_col: str, match_key: Sequence[str]
) -> GroupedData:
    valid_df = df.filter(all_not_null([*match_key, team_col]))
    return valid_df.groupBy(*match_key, base_team(team_col).alias("team"))


def match_context(
    cleaned_scores: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Compute each team's score, grade level, match format, wickets lost and declaration flag."""
    innings_in_match = F.sum("n_innings").over(Window.partitionBy(*match_key))
    agg_exprs = alias_columns(
        score_total=F.sum("total_runs"),
        bat_wickets_lost=F.sum("wickets"),
        bat_declared=F.max("declared"),
        n_innings=F.count("*"),
    )
    return (
        cleaned_scores.filter(all_not_null(match_key))
        .groupBy(*match_key, "team")
        .agg(*agg_exprs)
        .select(
            *match_key,
            "team",
            "score_total",
            F.coalesce(grade_number("grade"), F.lit(1)).alias("grade_num"),
            flag(innings_in_match >= TWO_DAY_INNINGS).alias("match_is_twoday"),
            "bat_wickets_lost",
            "bat_declared",
        )
        .filter(F.col("team").isNotNull())
    )


def batting_totals(
    batting: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Aggregate runs, milestones, dismissal types and boundaries for players who batted."""
    batted = F.col("batted")
    classified_df = classify_dismissals(batting).withColumn(
        "batted", ~strip("how_out").eqNullSafe(DID_NOT_BAT)
    )
    runs = F.when(batted, whole("runs"))

    def sum_if_batted(value: Column) -> Column:
        return F.sum(F.when(batted, value).otherwise(0))

    total_runs = sum_if_batted(whole("runs"))
    total_balls = sum_if_batted(whole("balls"))
    boundary_runs = sum_if_batted(4 * whole("fours") + 6 * whole("sixes"))
    return _group_by_team(classified_df, "batting_team", match_key).agg(
        *alias_columns(
            bat_total_runs=total_runs,
            bat_total_balls=total_balls,
            bat_strike_rate=divide_if_positive(100.0 * total_runs, total_balls),
            **{
                f"bat_n_{milestone}plus": F.count_if(runs >= milestone)
                for milestone in MILESTONES
            },
            bat_top_score=F.coalesce(F.max(runs), F.lit(0)),
            bat_n_batters=F.count_if(batted),
            **{
                f"bat_dis_{kind}": F.count_if(F.col("fine") == kind)
                for kind in COUNTED_DISMISSALS
            },
            bat_boundary_runs=boundary_runs,
            bat_boundary_pct=divide_if_positive(boundary_runs, total_runs),
        )
    )


def _with_extras(df: DataFrame) -> DataFrame:
    """Replace `score_total` with estimated extras: the runs not credited to any batter."""
    extras = F.greatest(whole("score_total") - F.col("bat_total_runs"), F.lit(0))
    columns = [name for name in df.columns if name != "score_total"]
    insert_at = columns.index("bat_boundary_runs")
    return df.select(
        *columns[:insert_at], extras.alias("bat_extras_est"), *columns[insert_at:]
    )


def batting_features(
    cleaned_scores: DataFrame, batting: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return `batting_totals` with extras estimated from the cleaned scores."""
    team_key = [*match_key, "team"]
    totals_df = cleaned_scores.groupBy(team_key).agg(
        F.sum("total_runs").alias("score_total")
    )
    return _with_extras(
        batting_totals(batting, match_key).join(totals_df, team_key, "left")
    )


def _aggregate_bowling(
    bowling: DataFrame, team_col: str, match_key: Sequence[str], true_overs: bool
) -> DataFrame:
    if true_overs:
        overs = F.sum(legal_balls(finite_or_zero("overs"))) / BALLS_PER_OVER
    else:
        # Round away floating-point error, which depends on summation order.
        overs = F.round(F.sum(finite_or_zero("overs")), 10)
    agg_exprs = alias_columns(
        overs=overs,
        runs=F.sum(whole("runs")),
        wickets=F.sum(whole("wickets")),
        best_haul=F.max(whole("wickets")),
        wides=F.sum(finite_or_zero("wides")),
        bowlers=F.count_distinct("bowler_name"),
    )
    rates = {
        "economy": divide_if_positive("runs", "overs"),
        "strike_rate": divide_if_positive(
            BALLS_PER_OVER * F.col("overs"), "wickets", WICKETLESS_STRIKE_RATE
        ),
        "concentration": divide_if_positive("best_haul", "wickets"),
    }
    return (
        _group_by_team(bowling, team_col, match_key).agg(*agg_exprs).withColumns(rates)
    )


def opposition_bowling(
    bowling: DataFrame, match_key: Sequence[str] = MATCH_KEY, true_overs: bool = False
) -> DataFrame:
    """Compute features for the bowling that each team faced.

    Overs are summed as decimals (3.2 + 3.4 = 6.6), or by ball count (7.0) with `true_overs`.
    """
    return _aggregate_bowling(bowling, "opposition", match_key, true_overs).select(
        *match_key,
        "team",
        *(
            F.col(source).alias(name)
            for name, source in _OPPOSITION_BOWLING_COLUMNS.items()
        ),
    )


def own_bowling(
    bowling: DataFrame, match_key: Sequence[str] = MATCH_KEY, true_overs: bool = False
) -> DataFrame:
    """Compute each team's own bowling features, summing overs as in `opposition_bowling`."""
    return _aggregate_bowling(bowling, "bowling_team", match_key, true_overs).select(
        *match_key,
        "team",
        *(F.col(source).alias(name) for name, source in _OWN_BOWLING_COLUMNS.items()),
    )


def _opposition_and_own_bowling(
    bowling: DataFrame, match_key: Sequence[str], true_overs: bool
) -> DataFrame:
    """Compute the `opposition_bowling` and `own_bowling` columns in a single table scan."""
    team_roles = F.posexplode(F.array("opposition", "bowling_team")).alias(
        "role", "label"
    )
    exploded_df = bowling.select(
        *match_key, "bowler_name", "overs", "runs", "wickets", "wides", team_roles
    )
    metrics_df = _aggregate_bowling(
        exploded_df, "label", [*match_key, "role"], true_overs
    )
    features = (
        F.max(F.when(F.col("role") == role, F.col(source))).alias(name)
        for role, column_map in enumerate(
            [_OPPOSITION_BOWLING_COLUMNS, _OWN_BOWLING_COLUMNS]
        )
        for name, source in column_map.items()
    )
    return metrics_df.groupBy(*match_key, "team").agg(*features)


def tempo_features(overs: DataFrame, match_key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Compute overs faced, early wickets and run rate per half, pooled across a team's innings."""
    innings_key = [*match_key, "current_batting"]
    valid_df = overs.filter(all_not_null(innings_key))
    last_over_df = valid_df.groupBy(innings_key).agg(
        F.max("over_num").alias("last_over")
    )
    is_first_half = F.col("over_num") <= F.col("last_over") / 2
    is_early = F.col("over_num") <= LAST_EARLY_OVER
    agg_exprs = alias_columns(
        last_over=F.max("last_over"),
        early_wickets=F.sum(flag(is_early) * whole("wickets")),
        first_runs=F.sum(flag(is_first_half) * whole("runs")),
        first_overs=F.count_if(is_first_half),
        second_runs=F.sum(flag(~is_first_half) * whole("runs")),
        second_overs=F.count_if(~is_first_half),
    )
    innings = (
        skew_safe_join(valid_df, last_over_df, innings_key)
        .groupBy(innings_key)
        .agg(*agg_exprs)
    )
    first_half_rate = divide_if_positive(F.sum("first_runs"), F.sum("first_overs"))
    second_half_rate = divide_if_positive(F.sum("second_runs"), F.sum("second_overs"))
    return _group_by_team(innings, "current_batting", match_key).agg(
        *alias_columns(
            overs_total_faced=F.sum("last_over"),
            overs_early_wickets=F.sum("early_wickets"),
            overs_first_half_rr=first_half_rate,
            overs_second_half_rr=second_half_rate,
            overs_acceleration=divide_if_positive(
                second_half_rate, first_half_rate, otherwise=1.0
            ),
        )
    )


def labelled_match_context(
    cleaned_scores: DataFrame, match_key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return `match_context` for matches with a winner, with `won` right after the key columns."""
    context_df = match_context(cleaned_scores, match_key)
    team_key = [*match_key, "team"]
    return (
        with_result(context_df, match_key)
        .filter(F.col("won").isNotNull())
        .select(*team_key, "won", *context_df.columns[len(team_key) :])
    )


def team_match_features(
    cleaned_scores: DataFrame,
    overs: DataFrame,
    batting: DataFrame,
    bowling: DataFrame,
    match_key: Sequence[str] = MATCH_KEY,
    true_overs: bool = False,
) -> DataFrame:
    """Build the `won` label and 39 non-null features for each team in each decided match.

    If a team has no scorecard or over data, those features default to 0, except that acceleration
    defaults to 1 and all runs count as extras.
    """
    feature_matrix = labelled_match_context(cleaned_scores, match_key)
    for features_df in (
        batting_totals(batting, match_key),
        _opposition_and_own_bowling(bowling, match_key, true_overs),
        tempo_features(overs, match_key),
    ):
        feature_matrix = feature_matrix.join(features_df, [*match_key, "team"], "left")
    return _with_extras(feature_matrix.fillna({"overs_acceleration": 1.0}).fillna(0))


def feature_names(feature_matrix: DataFrame) -> list[str]:
    """Return the feature column names, which are all columns after `won`."""
    return feature_matrix.columns[feature_matrix.columns.index("won") + 1 :]


def runs_per_wicket() -> Column:
    """Return runs off the bat per wicket lost, adding one wicket for the unbroken partnership."""
    return safe_divide("bat_total_runs", F.col("bat_wickets_lost") + 1)


def derived_features() -> dict[str, Column]:
    """Return ten engineered features by name, each computed row-wise from the feature matrix."""
    runs, wickets_taken, overs_bowled = map(
        F.col, ("bat_total_runs", "our_bowl_wickets", "our_bowl_overs")
    )
    depth = sum(
        weight * F.col(f"bat_n_{milestone}plus")
        for weight, milestone in enumerate(MILESTONES, 1)
    )
    return {
        "bowl_economy_diff": F.col("bowl_opp_economy") - F.col("our_bowl_economy"),
        "bat_bowl_joint_score": (runs / 100) * (wickets_taken / 10),
        "bat_depth_index": depth,
        "our_bowl_pressure": safe_divide(
            BALLS_PER_OVER * wickets_taken, overs_bowled + 1e-9
        ),
        "bat_collapse_risk": safe_divide(
            "overs_early_wickets", F.col("bat_wickets_lost") + 1
        ),
        "our_net_wicket_adv": wickets_taken - F.col("bowl_opp_wickets"),
        "bat_avg_per_wicket": runs_per_wicket(),
        "bat_overs_advantage": safe_divide("overs_total_faced", overs_bowled + 1),
        "bat_top_score_pct": safe_divide("bat_top_score", runs),
        "bowl_opp_pressure_index": F.col("bowl_opp_wickets")
        * F.col("bowl_opp_economy"),
    }
