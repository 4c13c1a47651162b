"""Tests for match operators on small inputs with hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from creaseline.operators import (
    deliveries,
    innings,
    inplay,
    match_features,
    players,
    results,
)
from creaseline.queries import play
from creaseline.schemas import MATCH_KEY, MissingColumnsError
from tests.support.rows import collect_column, read_rows


def totals(*scores):
    return [{"batting_team": team, "total_runs": runs} for team, runs in scores]


def overs(team, runs, wicket_overs=(), **extra_fields):
    return [
        {
            "current_batting": team,
            "over_num": n,
            "runs": r,
            "wickets": int(n in wicket_overs),
            **extra_fields,
        }
        for n, r in enumerate(runs, 1)
    ]


def assert_fields_approx_equal(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_delivery_metrics_for_single_innings(table):
    columns = ("over_num", "runs", "wides", "wicket_flag")
    records = [
        (1, 1, 0, 0),
        (1, 4, 0, 0),
        (1, 0, 1, 1),
        (2, 0, 0, 1),
        (2, 2, 0, 0),
        (2, 6, 0, 0),
    ]
    balls = table(
        "balls",
        *({"current_batting": "AAA", **dict(zip(columns, row))} for row in records)
    )
    rows = deliveries.delivery_metrics(balls.union(balls)).orderBy("ball_seq").collect()
    assert [tuple(row[-4:]) for row in rows] == [
        (1, 0, None, None),
        (5, 0, None, None),
        (6, 1, 6, 6),
        (6, 2, 0, None),
        (8, 2, None, None),
        (14, 2, 8, 8),
    ]


def test_delivery_metrics_accept_aliases_and_missing_optional_columns(table):
    balls = table("balls", {"current_batting": "AAA", "wicket_flag": 1}).selectExpr(
        "ball_seq",
        "matchup",
        "current_batting batting_team",
        "over_num over",
        "wicket_flag wicket",
    )
    assert deliveries.delivery_metrics(balls).first() == (
        1,
        "AAA vs BBB",
        "AAA",
        -1,
        0,
        1,
        0,
        0,
    )
    with pytest.raises(MissingColumnsError, match="wicket_flag"):
        deliveries.delivery_metrics(balls.drop("wicket"))


def test_win_definitions_can_disagree(table):
    innings_totals = totals(
        ("1st AAA", 200), ("1st BBB", 150), ("2nd AAA", 50), ("2nd BBB", 120)
    )
    agreement = results.win_label_agreement(
        table("scores", *innings_totals), table("overs", *overs("2nd BBB", [1]))
    )
    assert agreement.drop(*MATCH_KEY).collect() == [("BBB", "BBB", "AAA", False)]


def test_win_definitions_handle_ties_differently(table):
    scores = table("scores", *totals(("BBB", 100), ("AAA", 100)))
    tied_overs = table("overs", *overs("BBB", [100]), *overs("AAA", [100]))
    agreement = results.win_label_agreement(scores, tied_overs)
    assert agreement.drop(*MATCH_KEY).collect() == [(None, "AAA", "BBB", None)]


def test_season_in_match_key_disambiguates_matches(table):
    scores = table("scores", *totals(("AAA", 9), ("BBB", 1), ("AAA", 1), ("BBB", 9)))
    by_season = scores.withColumn("season", (F.col("row_id") > 2).cast("int"))
    assert results.match_labels(scores).isEmpty()
    labels = results.match_labels(by_season, ["season", *MATCH_KEY])
    assert collect_column(labels, "won", "season", "team") == [1, 0, 0, 1]


def test_team_match_features_equal_hand_calculated_values(table):
    columns = ("runs", "balls", "fours", "sixes", "how_out")
    scorecard = [
        (52, 40, 6, 1, "c: X b: Y"),
        (30, 50, 2, 0, "b: Y"),
        (18, 10, 1, 1, "not out"),
    ]
    scorecard.append((None, None, None, None, "did not bat"))
    batting = table(
        "batting_data",
        *(dict(zip(columns, row), batting_team="AAA") for row in scorecard)
    )
    teams = {"opposition": "AAA", "bowling_team": "CCC"}
    bowling = table(
        "bowling_data",
        {**teams, "bowler_name": "X", "overs": 3.2, "runs": 14, "wickets": 2},
        {**teams, "bowler_name": "Y", "overs": 3.4, "runs": 19, "wickets": 1},
        {"bowling_team": "AAA", "bowler_name": "Z", "overs": 4.0, "runs": 20},
    )
    first_innings = overs("1st AAA", [2, 4, 6, 8, 10, 12], {1, 5, 6})
    second_innings = overs("2nd AAA", [3, 5, 7], {2})
    scores = table("scores", *totals(("AAA", 108), ("BBB", 120)))
    features_df = match_features.team_match_features(
        results.clean_scores(scores),
        table("overs", *first_innings, *second_innings),
        batting,
        bowling,
    )
    complete, score_only = features_df.orderBy("team").collect()

    assert len(match_features.feature_names(features_df)) == 39
    assert_fields_approx_equal(
        complete,
        won=0,
        bat_strike_rate=100,
        bat_n_30plus=2,
        bat_n_batters=3,
        bat_extras_est=8,
    )
    assert_fields_approx_equal(
        complete,
        bowl_opp_total_overs=6.6,
        bowl_opp_economy=5,
        bowl_opp_strike_rate=13.2,
    )
    assert_fields_approx_equal(
        complete, bat_boundary_pct=0.48, bowl_wicket_conc=2 / 3, our_bowl_sr=999
    )
    assert_fields_approx_equal(
        complete, overs_total_faced=9, overs_early_wickets=3, overs_acceleration=2.24
    )
    assert_fields_approx_equal(
        score_only, won=1, bat_extras_est=120, overs_acceleration=1, our_bowl_sr=0
    )
    true_overs_df = match_features.opposition_bowling(bowling, true_overs=True)
    assert_fields_approx_equal(true_overs_df.first(), bowl_opp_total_overs=7)
    assert_fields_approx_equal(
        innings.top_scorer_consistency(scores, batting).first(), top3_std=17.243356
    )
    assert_fields_approx_equal(
        innings.dismissal_mix(scores, batting).first(), prop_caught=1 / 2.1
    )


def test_chase_rates(table):
    overs_df = table(
        "overs", *overs("AAA", [6, 4], innings_seq=2), *overs("BBB", [3, 9])
    )
    features_df = inplay.inplay_features(overs_df)
    assert collect_column(features_df, "required_rate", "row_id") == pytest.approx(
        [0, 0, 8 / 1.1, -10]
    )
    assert collect_column(features_df, "run_rate_ratio", "row_id") == pytest.approx(
        [0, 0, 0.406905, -0.606061]
    )
    assert collect_column(inplay.sample_chases(features_df), "row_id") == [3, 4]
    assert collect_column(
        inplay.sort_overs(overs_df.orderBy(F.desc("runs"))), "row_id"
    ) == [1, 2, 3, 4]

    play_order_df = inplay.inplay_features(overs_df, by_play=True, scheduled_overs=20)
    assert collect_column(play_order_df, "required_rate", "row_id") == pytest.approx(
        [7 / 19.1, 3 / 18.1, 0, 0]
    )


def test_phase_economy_is_null_when_no_innings_reaches_phase(table):
    rates = inplay.phase_economy(
        table("overs", *overs("AAA", [2] * 10 + [5]), *overs("BBB", [1]))
    )
    assert rates.orderBy("current_batting").drop(*MATCH_KEY).collect() == [
        ("AAA", 2.0, 5.0, None, 1, 1),
        ("BBB", 1.0, 5.0, None, 2, 0),
    ]


def test_derived_features_for_single_team(spark):
    base_features = {
        **{"bat_total_runs": 200, "bat_wickets_lost": 7, "bat_top_score": 60},
        **{"bat_n_20plus": 4, "bat_n_30plus": 3, "bat_n_50plus": 1},
        **{"our_bowl_wickets": 8, "our_bowl_overs": 39.0, "our_bowl_economy": 4.0},
        **{"bowl_opp_economy": 4.5, "bowl_opp_wickets": 6},
        **{"overs_early_wickets": 2, "overs_total_faced": 50},
    }
    derived_df = spark.createDataFrame([base_features]).withColumns(
        match_features.derived_features()
    )
    assert derived_df.drop(*base_features).first().asDict() == pytest.approx(
        {
            "bowl_economy_diff": 0.5,
            "bat_bowl_joint_score": 1.6,
            "bat_depth_index": 13,
            "our_bowl_pressure": 48 / 39,
            "bat_collapse_risk": 0.25,
            "our_net_wicket_adv": 2,
            "bat_avg_per_wicket": 25,
            "bat_overs_advantage": 1.25,
            "bat_top_score_pct": 0.3,
            "bowl_opp_pressure_index": 27,
        }
    )


@pytest.fixture
def batting(table):
    """Batting data with three innings and two dismissals for Roe, and one innings for Poe."""
    columns = ("batsman_name", "runs", "balls", "fours", "sixes", "how_out")
    rows = [
        ("Roe", 40, 50, 4, 1, "b: Doe"),
        ("Roe", 20, 30, 1, 2, "not out"),
        ("Roe", None, 4, None, None, "lbw: Doe"),
        ("Roe", None, None, None, None, "did not bat"),
        ("Poe", 9, 9, 0, 0, "not out"),
    ]
    return table(
        "batting_data", *(dict(zip(columns, row), batting_team="AAA") for row in rows)
    )


@pytest.fixture
def bowling(table):
    """Bowling data for Doe with 20 + 22 + 0 legal balls, totalling seven overs."""
    columns = ("overs", "maidens", "runs", "wickets", "wides", "no_balls")
    rows = [
        (3.2, 1, 15, 2, 2.0, 1.0),
        (3.4, 0, 20, 1, None, 1.0),
        (0.0, None, 1, 0, 1.0, None),
    ]
    bowler = {"bowler_name": "Doe", "bowling_team": "AAA"}
    return table("bowling_data", *(dict(zip(columns, row), **bowler) for row in rows))


def test_player_profiles_and_search(batting, bowling):
    (batter,), (bowler,) = (
        players.batter_profiles(batting).collect(),
        players.bowler_profiles(bowling).collect(),
    )
    assert tuple(batter) == pytest.approx(("Roe", "1st", 3, 20, 38 / 60.1, 84 / 2.1, 1))
    assert tuple(bowler) == pytest.approx(
        ("Doe", "1st", 3, 36 / 7.1, 3 / 7.1, 1 / 7.1, 3 / 7.1)
    )
    search_results = sorted(players.search_players(batting, bowling, "oe$").collect())
    assert search_results == [("batter", "Roe", "1st", 3), ("bowler", "Doe", "1st", 3)]
    assert players.search_players(batting, bowling, "roe").isEmpty()


def test_spells_and_team_rates_count_legal_balls(table, batting, bowling):
    first_spell, second_spell = (
        players.spell_features(bowling).orderBy("row_id").collect()
    )
    assert tuple(first_spell) == pytest.approx(
        (1, "Doe", 3.2, 20, 4.368932, 10.24, 1.163151)
    )
    assert second_spell.legal_balls == 22

    rates = (36 / 7.1, 1 / 7.1, 5 / 42.1)
    assert innings.team_bowling_rates(bowling).first()[-4:] == pytest.approx(
        (42, *rates)
    )
    scores = table("scores", *totals(("AAA", 80), ("BBB", 70)))
    (team,) = innings.team_innings_features(scores, batting, bowling).collect()
    assert team[-6:] == pytest.approx(("AAA", 69, *rates, 1))


def test_null_average_row_counts_towards_multi_grade_eligibility(table):
    rows = [
        ("Roe", "1st", 30.0),
        ("Roe", "2nd", None),
        ("Poe", "3rd", 9.0),
        ("Poe", "3rd", 8.0),
    ]
    rows += [
        ("Doe", "4th", 12.0),
        ("Doe", "5th", 14.0),
        (None, "1st", 1.0),
        (None, "2nd", 2.0),
    ]
    leaderboard = table(
        "batting_champions",
        *(dict(zip(("player", "grade", "avg"), row)) for row in rows)
    )
    multi_grade_df = players.multi_grade_players(leaderboard).select(
        "player", "grade_num", "avg"
    )
    assert sorted(multi_grade_df.collect()) == [("Doe", 4, 12.0), ("Roe", 1, 30.0)]


def test_overs_chronological_returns_all_overs_in_ascending_order(spark, tiny_season):
    sort_key = [*MATCH_KEY, "current_batting", "over_num", "row_id"]
    rows = play.overs_chronological(spark, tiny_season).select(sort_key).collect()
    assert len(rows) == len(read_rows(tiny_season, "overs"))
    non_null_rows = [row for row in rows if None not in tuple(row)]
    assert non_null_rows == sorted(non_null_rows)
