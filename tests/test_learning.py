"""Tests for splits, metrics and classifiers on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from creaseline.models import metrics, splits
from creaseline.models.binning import fit_quantile_bucketizer
from creaseline.models.training import TrainingSet
from tests.support import dense
from tests.support.rows import collect_column

FEATURES = ["east", "north", "noise", "flat"]


def make_circle_dataset(n_rows, seed):
    """Generate data with wins inside a circle (not linearly separable) and 5% label noise."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 3)), columns=FEATURES[:3])
    is_win = (pdf.east**2 + pdf.north**2 < 1.4) != (rng.random(n_rows) < 0.05)
    return pdf.assign(flat=0.0, id=range(n_rows), win=is_win.astype(int))


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(make_circle_dataset(603, seed=1))


@pytest.fixture(scope="module")
def data(rows):
    return TrainingSet.of(rows, FEATURES, "win", ["id"])


def test_stratified_splits_are_balanced_and_independent_of_row_order(rows):
    split_pdf, reordered_pdf = (
        splits.with_stratified_splits(df, "win", ["id"]).orderBy("id").toPandas()
        for df in (rows, rows.orderBy("noise").repartition(3))
    )
    assert split_pdf.equals(reordered_pdf)
    for _, class_rows in split_pdf.groupby("win"):
        held_out = class_rows[class_rows.split == "test"]
        sizes = np.array([*class_rows.fold.value_counts(), len(held_out)])
        assert np.abs(sizes - len(class_rows) / 5).max() < 1
        assert np.ptp(held_out.fold.value_counts()) <= 1
    assert abs(split_pdf.fold.corr(split_pdf.fold.shift())) < 0.15


@pytest.mark.parametrize(
    ("wins", "weights"), [(6, {1}), (8, {1, 10 / 16, 10 / 4}), (10, {1, 0.5})]
)
def test_class_weights_apply_only_when_majority_exceeds_sixty_percent(
    spark, wins, weights
):
    labelled_df = spark.range(12).selectExpr(
        "int(id div 10) round", f"int(id < {wins}) won"
    )
    split_df = splits.with_holdout(labelled_df)
    assert set(collect_column(split_df, "weight")) == weights
    assert collect_column(split_df.where(splits.is_test()), "weight") == [1, 1]


def test_roc_auc_handles_ties_weights_and_single_class(spark):
    scored = make_circle_dataset(500, seed=2).assign(
        score=lambda pdf: -pdf.east.abs().round(1), times=2, part=0
    )
    single_class = scored[scored.win == 1].assign(part=1)
    df = spark.createDataFrame(pd.concat([scored, single_class])).withColumnRenamed(
        "win", "label"
    )
    aucs = collect_column(
        metrics.roc_auc(df, "score", ["part"], "times"), "auc", "part"
    )
    assert aucs == pytest.approx([dense.roc_auc(scored.win, scored.score), 0.5])


def test_quantile_bins_are_balanced_and_bound_state_cardinality(spark):
    feature_exprs = (
        "sqrt(id) - 9 spread",
        "if(id % 2 = 0, 0, id) half_zero",
        "id % 3 few",
        "7 flat",
    )
    df = spark.range(200_000).selectExpr(*feature_exprs)
    bucketizer = fit_quantile_bucketizer(df, df.columns, 8)
    refitted = fit_quantile_bucketizer(df.repartition(3), df.columns, 8)
    assert bucketizer.getSplitsArray() == refitted.getSplitsArray()
    states = (
        bucketizer.transform(df).groupBy(bucketizer.getOutputCols()).count().toPandas()
    )
    assert (
        states.drop(columns="count").nunique().tolist() == [8, 7, 3, 1]
        and len(states) < 100
    )
    assert states.groupby("spread_bin")["count"].sum().between(23_000, 27_000).all()
