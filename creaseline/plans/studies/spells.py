"""Test whether longer spells concede more runs per over. Inputs are `spell_features` rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.models.mixed import MixedFit, fit_mixed_model, compute_group_sums
from creaseline.models.regression import (
    LeastSquaresFit,
    fit_least_squares,
    build_coefficient_rows,
)
from creaseline.models.scaling import Moments
from creaseline.runtime import run_concurrently, materialize, create_small_df
from creaseline.sources.warehouse import Warehouse

NUM_BUSIEST_BOWLERS = 20
CURVE_POINTS = 100

_POLYNOMIAL_PREDICTORS = {"linear": ["overs"], "quadratic": ["overs", "overs_sq"]}
_CURVES_SCHEMA = {
    "model": "string",
    "point": "int",
    "overs": "double",
    "fitted_economy": "double",
    "n_rows": "bigint",
}
_TERMS_SCHEMA = {
    "model": "string",
    "term": "string",
    "n_rows": "bigint",
    **dict.fromkeys(("coef", "std_err", "aic", "residual_var", "bowler_var"), "double"),
}
_TEST_RESULT_SCHEMA = {
    **_TERMS_SCHEMA,
    "statistic": "double",
    "p_value": "double",
    "converged": "boolean",
}


def _fit_bowler_effects(spells: DataFrame) -> tuple[MixedFit | None, DataFrame]:
    bowlers = materialize(compute_group_sums(spells, "bowler_name", "overs", "economy"))
    fit = fit_mixed_model(bowlers, "overs", random_slope=False)
    effect = fit.random_effects()[0] if fit else F.lit(None).cast("double")
    baseline = effect + float(fit.coef[0]) if fit else effect
    columns = alias_columns(
        n_spells=F.col("n"), effect=effect, baseline_economy=baseline
    )
    return fit, bowlers.select("bowler_name", *columns)


def bowler_effects(spells: DataFrame) -> DataFrame:
    """Estimate each bowler's baseline economy, controlling for spell length.

    Estimates based on fewer spells are shrunk further towards the overall baseline.
    """
    return _fit_bowler_effects(spells)[1]


def busiest_bowlers(
    effects: DataFrame, n_bowlers: int = NUM_BUSIEST_BOWLERS
) -> DataFrame:
    """Return the bowlers with the most spells, with `position` by ascending baseline economy."""
    top_bowlers = effects.orderBy(F.desc("n_spells"), "bowler_name").limit(n_bowlers)
    bowler_struct = F.struct("effect", "bowler_name", "n_spells", "baseline_economy")
    sorted_bowlers = top_bowlers.agg(
        F.sort_array(F.collect_list(bowler_struct)).alias("lines")
    )
    return sorted_bowlers.select(F.posexplode("lines")).selectExpr(
        "col.bowler_name",
        "pos + 1 position",
        "col.n_spells",
        "col.effect",
        "col.baseline_economy",
    )


def _fit_polynomials(
    spells: DataFrame,
) -> tuple[dict[str, LeastSquaresFit | None], int]:
    moments = Moments.of(spells, ["overs", "overs_sq", "economy"])
    fits = {
        model: fit_least_squares(
            moments.subset([*range(len(predictors)), -1]), predictors
        )
        for model, predictors in _POLYNOMIAL_PREDICTORS.items()
    }
    return fits, moments.n_rows


def _evaluate_curves(
    spells: DataFrame, fits: dict[str, LeastSquaresFit | None], n_rows: int
) -> DataFrame:
    min_overs, max_overs = spells.agg(F.min("overs"), F.max("overs")).first()
    rows = (
        dict(
            zip(
                _CURVES_SCHEMA,
                (model, point, overs, np.polyval(fit.coef[::-1], overs), n_rows),
            )
        )
        for model, fit in fits.items()
        if fit
        for point, overs in enumerate(
            np.linspace(min_overs, max_overs, CURVE_POINTS), 1
        )
    )
    return create_small_df(spells.sparkSession, rows, _CURVES_SCHEMA)


def fitted_curves(spells: DataFrame) -> DataFrame:
    """Evaluate linear and quadratic fits of economy on overs at 100 evenly spaced spell lengths."""
    return _evaluate_curves(spells, *_fit_polynomials(spells))


def run(spells: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Regress economy on overs using linear, quadratic and per-bowler random-intercept models."""
    (fits, n_rows), (mixed_fit, effects) = run_concurrently(
        lambda: _fit_polynomials(spells),
        lambda: _fit_bowler_effects(spells),
    )
    terms = {
        m: build_coefficient_rows(
            fits[m], _POLYNOMIAL_PREDICTORS[m], "aic", "residual_var"
        )
        for m in _POLYNOMIAL_PREDICTORS
    }
    terms["mixed"] = [
        {
            **term,
            "bowler_var": term.get("intercept_var"),
            "converged": term.get("converged", False),
        }
        for term in build_coefficient_rows(
            mixed_fit, ["overs"], "residual_var", "intercept_var", "converged"
        )
    ]
    rows = (
        {**term, "model": model, "n_rows": n_rows}
        for model, model_terms in terms.items()
        for term in model_terms
    )
    test_results = create_small_df(spells.sparkSession, rows, _TEST_RESULT_SCHEMA)
    warehouse.publish(
        coefficient_tests=test_results,
        fitted_curves=_evaluate_curves(spells, fits, n_rows),
        busiest_bowlers=busiest_bowlers(effects),
    )
    return test_results.select(*_TERMS_SCHEMA)
