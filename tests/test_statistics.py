"""Tests for regressions, mixed models, summaries and k-NN on synthetic data, including edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creaseline.models import array_sums
from creaseline.models.mixed import fit_mixed_model, compute_group_sums
from creaseline.models.neighbors import nearest_neighbors
from creaseline.models.regression import fit_logits, fit_least_squares
from creaseline.models.scaling import Moments, standardize
from creaseline.operators import summaries
from tests.support import dense
from tests.support.rows import collect_column


@pytest.fixture
def chance():
    return np.random.default_rng(3)


@pytest.fixture
def frame(spark):
    return lambda **columns: spark.createDataFrame(pd.DataFrame(columns))


def test_standardize_fits_on_selected_rows_only(frame):
    df = frame(a=[1.0, 3.0, 9.0], flat=[0.1, 0.1, 5.0], use=[True, True, False])
    scaled_df = standardize(df, ["a", "flat"], fit_on=F.col("use"))
    assert sorted(scaled_df.drop("use").collect()) == [(-1, 0), (1, 0), (7, 0)]
    assert collect_column(standardize(df, ["a"], fit_on=F.lit(False)), "a") == [0, 0, 0]


def test_least_squares_handles_degenerate_inputs_and_exact_fit(frame, chance):
    x = chance.normal(size=30)
    df = frame(x=x, twice=2 * x + 1, flat=0.3, y=3 - x)
    moments = Moments.of(df, df.columns)
    assert fit_least_squares(moments.subset([0, 1, 3]), ["x", "twice"]) is None
    assert fit_least_squares(moments.subset([2, 3]), ["flat"]) is None
    assert fit_least_squares(Moments.of(df.limit(2), ["x", "y"]), ["x"]) is None
    exact_fit = fit_least_squares(moments.subset([0, 3]), ["x"])
    assert (exact_fit.coef.tolist(), exact_fit.rss) == (pytest.approx([3, -1]), 0)


def test_logistic_regression_requires_overlapping_classes(frame, chance):
    y = np.arange(60) % 2
    noise = chance.normal(size=60)
    quasi_separated = np.where(np.arange(60) < 20, 0.0, (2 * y - 1) * (1 + noise**2))
    df = frame(
        noise=noise, apart=y + noise / 100, touching=quasi_separated, flat=1.0, y=y
    )
    subsets = [["noise"], ["apart"], ["touching"], ["noise", "touching"], ["flat"]]
    n_rows, (overlapping_fit, *other_fits) = fit_logits(df, "y", subsets)
    assert (n_rows, other_fits) == (60, [None] * 4)
    assert overlapping_fit.coef == pytest.approx(
        dense.fit_logistic(np.c_[np.ones(60), noise], y)[0]
    )
    assert fit_logits(df.where("y = 1"), "y", [["noise"]])[1] == [None]


def generate_career_data(rng, intercept_scale, slope_scale):
    player = np.repeat(np.arange(120), rng.integers(1, 6, size=120))
    x = rng.integers(1, 5, size=len(player))
    intercept, slope = rng.normal(size=(2, 120))[:, player]
    y = 30 + intercept_scale * intercept + (2 + slope_scale * (slope - intercept)) * x
    return pd.DataFrame({"player": player, "x": x, "y": y + rng.normal(size=len(x))})


def fit_career_model(spark, pdf, random_slope, **options):
    group_sums = compute_group_sums(spark.createDataFrame(pdf), "player", "x", "y")
    return fit_mixed_model(group_sums, "x", random_slope, **options)


def get_variance_components(fit):
    return [fit.intercept_var, fit.covariance, fit.slope_var, fit.residual_var]


@pytest.mark.parametrize("random_slope", [False, True])
@pytest.mark.parametrize("spreads", [(4, 1), (3, 0), (0, 0), (300, 40)])
def test_mixed_model_converges_to_reml_optimum(spark, chance, spreads, random_slope):
    pdf = generate_career_data(chance, *spreads)
    fit = fit_career_model(spark, pdf, random_slope)
    reference = dense.MixedModel(pdf, "player", "x", "y")
    _, coef, std_err, _ = reference.at(*get_variance_components(fit))
    assert fit.converged and reference.is_best_at(
        get_variance_components(fit), random_slope
    )
    assert [*fit.coef, *fit.std_err] == pytest.approx([*coef, *std_err])


def test_distributed_mixed_model_fit_matches_local_fit(spark, chance):
    pdf = generate_career_data(chance, 4, 1)
    local = fit_career_model(spark, pdf, True)
    distributed = fit_career_model(spark, pdf, True, max_local=1)
    assert get_variance_components(distributed) == pytest.approx(
        get_variance_components(local), rel=1e-4
    )


@pytest.mark.parametrize(
    ("random_slope", "change"),
    [
        (False, lambda pdf: pdf.assign(player=range(len(pdf)))),
        (False, lambda pdf: pdf.assign(player=1)),
        (False, lambda pdf: pdf.assign(x=2.3)),
        (False, lambda pdf: pdf.assign(y=1 + 2.0 * pdf.x)),
        (False, lambda pdf: pdf.assign(y=pdf.player + 2.0 * pdf.x)),
        (True, lambda pdf: pdf[:100].assign(player=np.arange(100) // 2, x=[1, 2] * 50)),
    ],
    ids=[
        "lone rows",
        "one group",
        "constant x",
        "exact line",
        "no noise",
        "two points each",
    ],
)
def test_unidentifiable_mixed_model_returns_none(spark, chance, random_slope, change):
    assert (
        fit_career_model(
            spark, change(generate_career_data(chance, 4, 1)), random_slope
        )
        is None
    )


def test_partition_sums_are_combined_by_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(array_sums, "FAN_IN", 3)
    df = spark.range(9, numPartitions=12).selectExpr("array(1d, id)")
    sums = array_sums.sum_batch_statistic(df, lambda batch: batch.T @ batch)
    assert sums.tolist() == [9, 36, 36, 204]


def test_histogram_edges_and_empty_bins(frame):
    df = frame(group=list("aaaabb"), value=[0.0, 0.1 + 0.2, 0.3, 1.0, 7.0, 7.0])
    bins = (
        summaries.histogram(df, "value", ["group"], bins=10)
        .orderBy("group", "bin")
        .collect()
    )
    assert [row["count"] for row in bins] == [1, 0, 0, 2, 0, 0, 0, 0, 0, 1, 2]
    assert (bins[0].bin_low, bins[9].bin_high, bins[10].bin_low, bins[10].bin_high) == (
        0,
        1,
        7,
        7,
    )


def test_box_stats_and_kernel_density_for_small_groups(frame):
    df = frame(group=list("aaaaabb"), value=[1.0, 2.0, 2.0, 4.0, 50.0, 7.0, None])
    box_stats_df = summaries.box_stats(df, "value", ["group"])
    assert sorted(box_stats_df.collect()) == [
        ("a", 5, 2, 2, 4, 1, 4, 1),
        ("b", 1, 7, 7, 7, 7, 7, 0),
    ]
    curve = summaries.kernel_density(df, "value", ["group"]).orderBy("point").toPandas()
    assert set(curve.group) == {"a"}
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize("size", [1, 4, 900])
def test_nearest_neighbors_are_exact_with_duplicate_and_zero_vectors(
    frame, chance, size
):
    points = chance.normal(size=(size, 4)) ** 3
    points[3::3], points[2::100] = [1, 2, 0, 0], 0
    df = frame(id=range(size), **dict(zip("abcd", points.T)))
    actual = nearest_neighbors(df, ["id"], "abcd", 5, points_per_cell=16).toPandas()
    actual = actual.sort_values(["id", "rank"])

    unit_vectors = points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), 1e-300
    )
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(size)
    expected = -np.sort(-cosines, axis=1)[:, : min(5, size - 1)]
    assert actual.similarity.to_numpy() == pytest.approx(expected.ravel(), abs=1e-12)
    assert cosines[actual.id, actual.neighbor_id] == pytest.approx(
        expected.ravel(), abs=1e-12
    )
    assert not actual.duplicated(["id", "neighbor_id"]).any()
