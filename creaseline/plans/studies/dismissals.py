"""Model innings totals from the mix of dismissal types. Inputs are `dismissal_mix` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.models.regression import (
    LeastSquaresFit,
    fit_least_squares,
    build_coefficient_rows,
)
from creaseline.models.scaling import Moments
from creaseline.operators.innings import DISMISSAL_SHARES
from creaseline.operators.summaries import kernel_density, normal_qq
from creaseline.runtime import run_concurrently, materialize, create_small_df
from creaseline.sources.warehouse import Warehouse

DENSITY_MEASURES = ("prop_caught", "prop_bowled_lbw", "total_runs")

_TERMS_SCHEMA = {
    "term": "string",
    **dict.fromkeys(("coef", "std_err", "statistic", "p_value"), "double"),
    **dict.fromkeys(("r_squared", "f_statistic"), "double"),
    "n_rows": "bigint",
}


def _fit_dismissal_model(
    dismissal_mix: DataFrame,
) -> tuple[int, LeastSquaresFit | None]:
    moments = Moments.of(dismissal_mix, [*DISMISSAL_SHARES, "total_runs"])
    return moments.n_rows, fit_least_squares(moments, DISMISSAL_SHARES)


def _residual_qq(dismissal_mix: DataFrame, fit: LeastSquaresFit | None) -> DataFrame:
    total = F.col("total_runs").cast("double")
    fitted = fit.prediction() if fit and fit.rss else total
    innings = dismissal_mix if fit else dismissal_mix.limit(0)
    return normal_qq(
        innings.select("row_id", *alias_columns(fitted=fitted, residual=total - fitted))
    )


def residual_qq(dismissal_mix: DataFrame) -> DataFrame:
    """Return each innings' fitted total, residual and normal quantile; empty if there is no fit."""
    materialized = materialize(dismissal_mix)
    return _residual_qq(materialized, _fit_dismissal_model(materialized)[1])


def densities_by_grade(dismissal_mix: DataFrame) -> DataFrame:
    """Estimate kernel densities of two dismissal proportions and of innings totals per grade."""
    unpivoted = dismissal_mix.unpivot(
        "grade", list(DENSITY_MEASURES), "measure", "value"
    )
    return kernel_density(unpivoted, "value", ["grade", "measure"])


def run(dismissal_mix: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit an OLS regression of innings totals on the three dismissal proportions, with t-tests."""
    materialized = materialize(dismissal_mix)
    n_rows, fit = _fit_dismissal_model(materialized)
    run_concurrently(
        lambda: warehouse.table("residual_qq").replace(_residual_qq(materialized, fit)),
        lambda: warehouse.table("densities").replace(densities_by_grade(materialized)),
    )
    terms = build_coefficient_rows(fit, DISMISSAL_SHARES, "r_squared", "f_statistic")
    coefficients = create_small_df(
        dismissal_mix.sparkSession,
        ({**term, "n_rows": n_rows} for term in terms),
        _TERMS_SCHEMA,
    )
    return coefficients.withColumnRenamed("statistic", "t")
