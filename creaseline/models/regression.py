"""Least squares and unpenalised logistic regression, with classical inference.

A fit is `None` when there is no unique, finite solution.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame

from creaseline.functions.distributions import normal_p_value, student_p_value
from creaseline.models.scaling import Moments, linear_combination
from creaseline.runtime import cached, map_concurrently

INTERCEPT = "intercept"

# An RSS/TSS ratio below this is treated as rounding error from an exact fit.
_EXACT_FIT_TOLERANCE = 1e-13

# Under perfect separation the coefficients diverge, so the fit either hits the iteration limit or
# ends with implausibly large standard errors, measured on the standardised predictors.
_MAX_LOGIT_ITERATIONS = 40
_MAX_STD_ERR = 1e4


@dataclass(frozen=True)
class Coefficients:
    """Coefficient estimates and standard errors of a linear predictor, with the intercept first."""

    predictors: Sequence[str]
    coef: np.ndarray
    std_err: np.ndarray

    def p_value(self, statistic: float) -> float:
        """Return the two-sided p-value for a test statistic (coefficient / standard error)."""
        return normal_p_value(statistic)

    def terms(self) -> dict[str, dict[str, float | None]]:
        """Return `coef`, `std_err`, `statistic` and `p_value` for each term."""
        stats_by_term = {}
        for term, coef, std_err in zip(
            (INTERCEPT, *self.predictors), self.coef, self.std_err
        ):
            statistic = float(coef / std_err) if std_err else None
            stats_by_term[term] = {
                "coef": float(coef),
                "std_err": float(std_err),
                "statistic": statistic,
                "p_value": None if statistic is None else self.p_value(statistic),
            }
        return stats_by_term

    def prediction(self) -> Column:
        """Return the linear predictor as a column expression."""
        return linear_combination(self.predictors, self.coef[1:], self.coef[0])


def build_coefficient_rows(
    fit: Coefficients | None, predictors: Sequence[str], *metric_names: str
) -> list[dict]:
    """Build one row per term with the named fit metrics, or only term names if `fit` is `None`."""
    if fit is None:
        return [{"term": term} for term in (INTERCEPT, *predictors)]
    fit_metrics = {name: getattr(fit, name) for name in metric_names}
    return [
        {"term": term, **stats, **fit_metrics} for term, stats in fit.terms().items()
    ]


@dataclass(frozen=True)
class LeastSquaresFit(Coefficients):
    """An ordinary least-squares fit with its residual and total sums of squares."""

    n_rows: int
    rss: float
    tss: float

    @property
    def degrees_of_freedom(self) -> int:
        return self.n_rows - len(self.coef)

    @property
    def residual_var(self) -> float:
        return self.rss / self.degrees_of_freedom

    @property
    def r_squared(self) -> float | None:
        return 1 - self.rss / self.tss if self.tss else None

    @property
    def f_statistic(self) -> float | None:
        model_mean_square = (self.tss - self.rss) / len(self.predictors)
        return model_mean_square / self.residual_var if self.rss else None

    @property
    def aic(self) -> float | None:
        if not self.rss:
            return None
        neg2_log_likelihood = self.n_rows * (
            math.log(2 * math.pi * self.rss / self.n_rows) + 1
        )
        return neg2_log_likelihood + 2 * len(self.coef)

    def p_value(self, statistic: float) -> float:
        return student_p_value(statistic, self.degrees_of_freedom)


def fit_least_squares(
    moments: Moments, predictors: Sequence[str]
) -> LeastSquaresFit | None:
    """Regress the last column in `moments` on the preceding columns, named by `predictors`."""
    n, p = moments.n_rows, len(predictors)
    x_moments = moments.subset(range(p))
    if n <= p + 1 or x_moments.is_collinear:
        return None
    precision = np.linalg.inv(x_moments.covariance)
    slopes = precision @ moments.covariance[:p, p]
    tss = float(n * moments.covariance[p, p])
    rss = tss - float(n * slopes @ moments.covariance[:p, p])
    rss = rss if rss > _EXACT_FIT_TOLERANCE * tss else 0.0
    unscaled_var = (
        np.append(1 + x_moments.mean @ precision @ x_moments.mean, precision.diagonal())
        / n
    )
    coef = np.append(moments.mean[p] - slopes @ x_moments.mean, slopes)
    return LeastSquaresFit(
        predictors, coef, np.sqrt(unscaled_var * rss / (n - p - 1)), n, rss, tss
    )


@dataclass(frozen=True)
class LogitFit(Coefficients):
    """A maximum-likelihood logistic regression fit."""

    log_likelihood: float

    @property
    def aic(self) -> float:
        return 2 * len(self.coef) - 2 * self.log_likelihood


def fit_logits(
    df: DataFrame, label_col: str, predictor_sets: Sequence[Sequence[str]]
) -> tuple[int, list[LogitFit | None]]:
    """Return the row count and one logistic regression fit of the 0/1 label per predictor set."""
    columns = list(dict.fromkeys(name for subset in predictor_sets for name in subset))
    with cached(df.select(*columns, label_col)) as train_df:
        moments = Moments.of(train_df, train_df.columns)
        is_single_class = moments.subset([len(columns)]).is_collinear

        def fit_subset(predictors: Sequence[str]) -> LogitFit | None:
            x_moments = moments.subset([columns.index(name) for name in predictors])
            return (
                None
                if is_single_class or x_moments.is_collinear
                else _fit_logit(train_df, label_col, predictors, x_moments)
            )

        return moments.n_rows, map_concurrently(fit_subset, predictor_sets)


def _fit_logit(
    df: DataFrame, label_col: str, predictors: Sequence[str], x_moments: Moments
) -> LogitFit | None:
    assembled_df = VectorAssembler(
        inputCols=list(predictors), outputCol="features"
    ).transform(df)
    model = GeneralizedLinearRegression(
        family="binomial", labelCol=label_col, maxIter=_MAX_LOGIT_ITERATIONS, tol=1e-9
    ).fit(assembled_df)
    summary = model.summary
    try:
        std_err = np.roll(summary.coefficientStandardErrors, 1)
    except UnsupportedOperationException:
        # Spark does not report standard errors when the information matrix is singular.
        return None
    is_std_err_bounded = (
        std_err[1:] * np.sqrt(x_moments.covariance.diagonal()) < _MAX_STD_ERR
    ).all()
    if summary.numIterations >= _MAX_LOGIT_ITERATIONS or not is_std_err_bounded:
        return None
    coef = np.append(model.intercept, model.coefficients.toArray())
    return LogitFit(predictors, coef, std_err, -summary.deviance / 2)
