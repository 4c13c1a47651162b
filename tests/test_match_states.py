"""Tests that the in-play model encodes each over as one number without changing its results."""

import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.models.splits import group_fold, with_stratified_splits
from creaseline.models.training import predict
from creaseline.operators.inplay import inplay_features
from creaseline.plans.studies import win_probability
from creaseline.runtime import stage
from creaseline.schemas import MATCH_KEY
from tests.support.rows import assert_same_rows, collect_column, collect_rows
from tests.support.scans import get_stage_metrics

N_OVERS = 12_000
COARSE_BOOSTING = win_probability.BoostingParams(trees=1, depth=2, bins=3)


@pytest.fixture(scope="module")
def inplay(spark):
    """Six-over matches, too short to always span every fold, with high-cardinality rates."""
    return spark.range(N_OVERS, numPartitions=2).selectExpr(
        *("id row_id", "1 round", "'1st' grade", "string(id div 6) matchup"),
        *(
            "string(id % 2) current_batting",
            "int(1 + id % 2) innings",
            "int(id % 6) over_num",
        ),
        *(
            "id % 7 cumulative_runs",
            "id % 2 cumulative_wickets",
            "10 - id % 2 wickets_remaining",
        ),
        *(
            "rand(1) run_rate",
            "rand(2) run_rate_ratio",
            "int(rand(1) + rand(3) > 1) win",
        ),
    )


def test_cross_validation_counts_folds_without_staging_features_twice(spark, inplay):
    def measure_output_bytes(job):
        return sum(metrics.outputBytes() for metrics in get_stage_metrics(spark, job))

    def run_cross_validation():
        actual.extend(
            collect_rows(win_probability.cross_validate(inplay, COARSE_BOOSTING))
        )

    actual = []
    assert measure_output_bytes(run_cross_validation) < 1.6 * measure_output_bytes(
        lambda: stage(inplay)
    )

    split_df = with_stratified_splits(
        stage(inplay), "win", ["row_id"]
    ).withColumnRenamed("fold", "stratified")
    folds_df = split_df.withColumn("by_match", group_fold(MATCH_KEY))
    assignments = folds_df.unpivot(
        [*MATCH_KEY, "win"], list(win_probability.CV_SCHEMES), "scheme", "fold"
    )
    agg_exprs = alias_columns(
        n_rows=F.count("*"), n_wins=F.sum("win"), n_matches=F.count_distinct(*MATCH_KEY)
    )
    assert_same_rows(assignments.groupBy("scheme", "fold").agg(*agg_exprs), actual)
    assert min(row["auc"] for row in actual) > 0.7


def test_empty_folds_have_zero_counts_and_chance_level_auc(inplay):
    folds = win_probability.cross_validate(inplay.limit(0), COARSE_BOOSTING).collect()
    assert len(folds) == 10 and {row[2:] for row in folds} == {(0, 0, 0, 0.5)}


def test_inplay_features_use_shuffled_hash_join_for_large_input(
    table, capsys, monkeypatch
):
    rows = (
        {"current_batting": "AB"[i % 2], "over_num": i, "runs": i} for i in range(9)
    )
    overs = table("overs", *rows)
    expected = collect_rows(inplay_features(overs))
    monkeypatch.setattr("creaseline.operators.inplay._MANY_OVERS", 0, raising=False)
    actual = inplay_features(overs)
    actual.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("broadcast_states", [0, 1000])
def test_scoring_distinct_states_matches_per_over_predictions(
    inplay, warehouse, monkeypatch, broadcast_states
):
    predict_calls = []

    def predict_spy(model, df):
        predict_calls.append((model, df.count()))
        return predict(model, df)

    monkeypatch.setattr(win_probability, "predict", predict_spy)
    monkeypatch.setattr(
        win_probability, "_MAX_BROADCAST_STATES", broadcast_states, raising=False
    )
    study = win_probability.run(inplay, warehouse, COARSE_BOOSTING)
    curves = win_probability.chase_curves(inplay, COARSE_BOOSTING)
    assert max(n_rows for _, n_rows in predict_calls) < N_OVERS / 10

    per_over_model = next(
        model for model, _ in predict_calls if isinstance(model.stages[0], Bucketizer)
    )
    expected = collect_column(
        predict(per_over_model, inplay.filter("innings = 2")), "probability", "row_id"
    )
    assert len(expected) == N_OVERS / 2 and len(set(expected)) > 1
    for actual in (study, curves):
        assert collect_column(actual, "win_probability", "row_id") == pytest.approx(
            expected
        )
