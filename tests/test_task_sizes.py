"""Larger inputs increase the task count rather than the task size, without affecting results."""

import pytest

from creaseline import runtime
from creaseline.operators.deliveries import delivery_metrics
from creaseline.operators.inplay import inplay_features
from creaseline.operators.maintenance import group_duplicates, reconcile_innings
from creaseline.plans.studies.win_probability import (
    BoostingParams,
    chase_curves,
    feature_importance,
)
from creaseline.schemas import MATCH_TABLES
from tests.support.rows import assert_same_rows, collect_rows
from tests.support.scans import get_stage_metrics

N_ROWS = 16_000
SINGLE_STUMP_BOOSTING = BoostingParams(trees=1, depth=1)


@pytest.fixture(scope="module")
def play(spark):
    """Return rows usable as balls or overs, with duplicates and skew (10% in one match)."""
    return spark.range(N_ROWS, numPartitions=2).selectExpr(
        *("id row_id", "id ball_seq", "1 round", "'1st' grade"),
        "if(id < 1600, 'default', string(id div 160)) matchup",
        *("string(id % 2) current_batting", "int(2 - id % 2) innings_seq"),
        *("int(id % 160 div 4) over_num", "int(id div 4 % 5) runs"),
        *("int(id % 160 = 9) wickets", "int(id % 37 = 0) wicket_flag"),
    )


@pytest.fixture
def assert_small_tasks(spark, monkeypatch):
    """Return a function asserting that a low `ROWS_PER_TASK` gives small tasks and the same output."""

    def check(job):
        expected, actual = collect_rows(job()), []
        monkeypatch.setattr(runtime, "ROWS_PER_TASK", N_ROWS // 16, raising=False)
        stages = get_stage_metrics(spark, lambda: actual.extend(collect_rows(job())))
        assert (
            max(
                stage.shuffleReadRecords() / max(stage.numTasks(), 1)
                for stage in stages
            )
            < N_ROWS / 4
        )
        assert_same_rows(actual, expected)

    return check


def test_delivery_metrics_sort_in_small_tasks(play, assert_small_tasks):
    assert_small_tasks(lambda: delivery_metrics(play.drop("wickets")))


def test_duplicates_are_grouped_in_small_tasks(play, assert_small_tasks):
    assert_small_tasks(lambda: group_duplicates(play.drop("ball_seq")))


def test_inplay_features_sort_in_small_tasks(play, assert_small_tasks):
    assert_small_tasks(lambda: inplay_features(play.filter("matchup != 'default'")))


def test_inplay_features_in_order_of_play_sort_in_small_tasks(play, assert_small_tasks):
    assert_small_tasks(lambda: inplay_features(play, by_play=True))


def test_inplay_feature_importance_is_computed_in_small_tasks(play, assert_small_tasks):
    assert_small_tasks(
        lambda: feature_importance(inplay_features(play), SINGLE_STUMP_BOOSTING)
    )


def test_chase_curves_are_computed_in_small_tasks(play, assert_small_tasks):
    assert_small_tasks(
        lambda: chase_curves(inplay_features(play), SINGLE_STUMP_BOOSTING)
    )


def test_innings_are_reconciled_in_small_tasks(play, table, assert_small_tasks):
    tables = {name: table(name) for name in MATCH_TABLES} | {
        "overs": play.drop("ball_seq")
    }
    assert_small_tasks(lambda: reconcile_innings(tables))
