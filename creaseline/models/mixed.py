"""Linear mixed models with one predictor, fitted by restricted maximum likelihood (REML).

With X = [1, x], a group enters the likelihood only through S = X'X and t = X'y (Laird and Ware
1982). For a random-effects covariance G, relative to the residual variance, each likelihood term
is a sum of fixed statistics of S and t divided by det(I + SG). Spark therefore aggregates the data
only once: to one row per group, and then to one row per *design*, a set of groups that share this
determinant. Each optimisation step scores a batch of candidates for G against that table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.models.array_sums import sum_batch_statistic
from creaseline.models.newton import estimate_derivatives, minimize
from creaseline.models.regression import Coefficients
from creaseline.runtime import cached

# Maximum number of designs scored on the driver. Above this, each candidate batch is a Spark job.
MAX_LOCAL_DESIGNS = 20_000

# Relative tolerances below which a variance, an information matrix eigenvalue or a Cholesky factor
# entry is treated as rounding error.
_DEGENERACY_TOLERANCE = 1e-11
_IDENTIFIABILITY_TOLERANCE = 1e-6
_ZERO_TOLERANCE = 1e-6

# Lower-triangle indices of a 2 x 2 matrix, and the identity matrix's entries at those indices.
_ROWS, _COLUMNS = np.tril_indices(2)
_IDENTITY = np.array([1.0, 0.0, 1.0])
_NO_RANDOM_EFFECTS = np.zeros((1, 4))

Scorer = Callable[[np.ndarray], np.ndarray]


def compute_group_sums(
    df: DataFrame, group_col: str, x_col: str, y_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `n`, `sx`, `sxx`, `sy`, `sxy`, `syy` and any extra aggregates for each group."""
    x = F.col(x_col).cast("double")
    y = F.col(y_col).cast("double")
    summands = {"sx": x, "sxx": x * x, "sy": y, "sxy": x * y, "syy": y * y}
    sum_aggs = (F.sum(expr).alias(name) for name, expr in summands.items())
    return df.groupBy(group_col).agg(F.count("*").alias("n"), *sum_aggs, *extra_aggs)


@dataclass(frozen=True)
class MixedFit(Coefficients):
    """Fixed effects and variance components. `slope_var` is 0 without random slopes."""

    intercept_var: float
    covariance: float
    slope_var: float
    residual_var: float
    converged: bool

    def random_effects(self) -> tuple[Column, Column]:
        """Return the best linear unbiased predictors of a group's random intercept and slope.

        The expressions read the columns produced by `compute_group_sums`.
        """
        n, sx, sxx, sy, sxy = map(F.col, ("n", "sx", "sxx", "sy", "sxy"))
        intercept, slope = map(float, self.coef)
        components = (self.intercept_var, self.covariance, self.slope_var)
        g11, g12, g22 = (value / self.residual_var for value in components)
        det_g = max(g11 * g22 - g12 * g12, 0.0)
        resid_sum = sy - n * intercept - sx * slope
        x_resid_sum = sxy - sx * intercept - sxx * slope
        determinant = (
            1 + g11 * n + 2 * g12 * sx + g22 * sxx + det_g * (n * sxx - sx * sx)
        )
        return (
            ((g11 + det_g * sxx) * resid_sum + (g12 - det_g * sx) * x_resid_sum)
            / determinant,
            ((g12 - det_g * sx) * resid_sum + (g22 + det_g * n) * x_resid_sum)
            / determinant,
        )


def _aggregate_designs(group_sums_df: DataFrame, random_slope: bool) -> DataFrame:
    """Aggregate the groups to one array per design, holding its coefficients and then its sums.

    The coefficients multiply a candidate's entries in det(I + SG). The sums are of 1, y'y, S,
    det S, t, adj(S) t, t t' and t' adj(S) t over the design's groups.
    """
    n, sx, sxx, sy, sxy = (
        F.col(c).cast("double") for c in ("n", "sx", "sxx", "sy", "sxy")
    )
    det_s = F.greatest(n * sxx - sx * sx, F.lit(0.0))
    adj_s_t = [sxx * sy - sx * sxy, n * sxy - sx * sy]
    quadratic_terms = [
        sy * sy,
        2 * sy * sxy,
        sxy * sxy,
        sy * adj_s_t[0] + sxy * adj_s_t[1],
    ]
    summands = [
        F.lit(1.0),
        F.col("syy"),
        n,
        sx,
        sxx,
        det_s,
        sy,
        sxy,
        *adj_s_t,
        *quadratic_terms,
    ]
    det_terms = [n, 2 * sx, sxx, det_s] if random_slope else [n, *[F.lit(0.0)] * 3]
    return (
        group_sums_df.groupBy(F.array(*det_terms).alias("terms"))
        .agg(F.array(*map(F.sum, summands)).alias("sums"))
        .select(F.concat("terms", "sums").alias("design"))
    )


def _score_candidates(designs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute log det V, y'y and the weighted sums for each candidate (g11, g12, g22, det G)."""
    det_terms, n_groups, syy, statistics = np.split(designs, [4, 5, 6], axis=1)
    determinant = 1 + candidates @ det_terms.T
    total_syy = np.full(len(candidates), syy.sum())
    return np.column_stack(
        [np.log(determinant) @ n_groups, total_syy, (1 / determinant) @ statistics]
    )


def _build_scorer(designs_df: DataFrame, max_local: int) -> Scorer | None:
    """Return a function that runs `_score_candidates` on all designs, or `None` if there are none.

    Scoring runs on the driver for up to `max_local` designs, and on the cluster otherwise.
    """
    head_rows = designs_df.take(max_local + 1)
    if len(head_rows) <= max_local:
        local_designs = np.array([row.design for row in head_rows])
        return (
            (lambda candidates: _score_candidates(local_designs, candidates))
            if head_rows
            else None
        )

    def score_on_cluster(candidates: np.ndarray) -> np.ndarray:
        sums = sum_batch_statistic(
            designs_df, lambda batch: _score_candidates(batch, candidates)
        )
        return sums.reshape(len(candidates), -1)

    return score_on_cluster


def _build_symmetric_matrices(
    a11: np.ndarray, a12: np.ndarray, a22: np.ndarray
) -> np.ndarray:
    return np.moveaxis(np.array([[a11, a12], [a12, a22]]), -1, 0)


@dataclass(frozen=True)
class _Profile:
    """Generalised least squares results for each candidate in a batch."""

    information: np.ndarray
    coef: np.ndarray
    residual: np.ndarray
    log_volume: np.ndarray

    @classmethod
    def at(cls, candidates: np.ndarray, scorer: Scorer) -> "_Profile":
        scores = scorer(candidates)
        log_det_v, total_syy, s, det_s, t, adj_s_t, quadratic_terms = np.split(
            scores, [1, 2, 5, 6, 8, 10], 1
        )
        adj_g = _build_symmetric_matrices(
            candidates[:, 2], -candidates[:, 1], candidates[:, 0]
        )
        information = _build_symmetric_matrices(*s.T) + det_s[..., None] * adj_g
        rhs = t[..., None] + adj_g @ adj_s_t[..., None]
        coef = np.linalg.pinv(information, hermitian=True) @ rhs
        rss = (
            total_syy[:, 0]
            - (candidates * quadratic_terms).sum(1)
            - (coef * rhs).sum((1, 2))
        )
        log_volume = log_det_v[:, 0] + np.linalg.slogdet(information).logabsdet
        return cls(information, coef[..., 0], rss, log_volume)


def fit_mixed_model(
    group_sums_df: DataFrame,
    predictor: str,
    random_slope: bool,
    max_local: int = MAX_LOCAL_DESIGNS,
) -> MixedFit | None:
    """Fit a random intercept and optional correlated random slope to `compute_group_sums` output.

    Returns `None` if the fixed effects or variance components are not identifiable.
    """
    with cached(
        _aggregate_designs(group_sums_df, random_slope)
    ) as designs_df, np.errstate(all="ignore"):
        scorer = _build_scorer(designs_df, max_local)
        if scorer is None or not np.isfinite(scorer(_NO_RANDOM_EFFECTS)).all():
            return None
        likelihood = _RestrictedLikelihood(scorer, 3 if random_slope else 1)
        return likelihood.maximize(predictor) if likelihood.is_identified() else None


class _RestrictedLikelihood:
    """The restricted likelihood as a function of the free entries of G's Cholesky factor.

    This parameterisation keeps G positive semi-definite without constraints. The factor is defined
    on the standardised predictor, so the variances have similar scales. Methods take one factor
    per row.
    """

    def __init__(self, scorer: Scorer, n_entries: int):
        self.scorer, self.n_entries = scorer, n_entries
        self.plain = _Profile.at(_NO_RANDOM_EFFECTS, scorer)
        coef = self.plain.coef[0]
        information = self.plain.information[0]
        (n_rows, sx), (_, sxx) = information
        self.degrees = n_rows - 2
        self.x_mean = sx / n_rows
        self.x_var = sxx / n_rows - (sx / n_rows) ** 2
        self.rounding = _DEGENERACY_TOLERANCE * (
            self.plain.residual[0] + coef @ information @ coef
        )

    def is_identified(self) -> bool:
        """Check that the fixed effects and variances are identifiable and the residual is non-zero.

        For example, if every group has a single row, the group and residual variances are
        confounded. The expected information matrix for the entries of G is then singular at G = I.
        """
        has_x_variance = self.x_var > _DEGENERACY_TOLERANCE * self.x_mean**2
        if not (
            has_x_variance
            and self.degrees > 0
            and self.plain.residual[0] > self.rounding
        ):
            return False
        _, gradient, hessian = estimate_derivatives(
            self._log_volume, _IDENTITY[: self.n_entries]
        )
        information = -hessian - np.outer(gradient, gradient) / self.degrees
        # Rounding error grows with the number of groups, which the gradient approximates.
        return np.linalg.eigvalsh(information)[0] > _IDENTIFIABILITY_TOLERANCE * max(
            gradient[0], 100
        )

    def maximize(self, predictor: str) -> MixedFit | None:
        """Return the fit at the optimal G, or `None` if the per-group lines fit exactly."""
        scales = np.geomspace(0.01, 10, 7)
        initial_points = product(
            *[scales, np.append(-scales, scales), scales][: self.n_entries]
        )
        factor, converged = minimize(self._deviance, np.array(list(initial_points)))
        best_candidate = self._candidates(
            np.where(np.abs(factor) < _ZERO_TOLERANCE, 0.0, factor)[None]
        )
        profile = _Profile.at(best_candidate, self.scorer)
        if not profile.residual[0] > self.rounding:
            return None
        residual_var = float(profile.residual[0] / self.degrees)
        std_err = np.sqrt(
            residual_var * np.linalg.inv(profile.information[0]).diagonal()
        )
        components = (float(residual_var * entry) for entry in best_candidate[0, :3])
        return MixedFit(
            [predictor], profile.coef[0], std_err, *components, residual_var, converged
        )

    def _candidates(self, factors: np.ndarray) -> np.ndarray:
        """Convert Cholesky factors to (g11, g12, g22, det G) on the predictor's original scale."""
        lower = np.zeros((len(factors), 2, 2))
        lower[:, _ROWS[: self.n_entries], _COLUMNS[: self.n_entries]] = factors
        x_std = math.sqrt(self.x_var)
        sqrt_g = np.array([[1, -self.x_mean / x_std], [0, 1 / x_std]]) @ lower
        det_g = (lower[:, 0, 0] * lower[:, 1, 1] / x_std) ** 2
        return np.column_stack([(sqrt_g @ sqrt_g.mT)[:, _ROWS, _COLUMNS], det_g])

    def _deviance(self, factors: np.ndarray) -> np.ndarray:
        """Return -2 times the log-likelihood per degree of freedom, up to a constant."""
        profile = _Profile.at(self._candidates(factors), self.scorer)
        return np.log(profile.residual) + profile.log_volume / self.degrees

    def _log_volume(self, g_entries: np.ndarray) -> np.ndarray:
        """Evaluate the log-determinant terms, which do not depend on y, from the entries of G."""
        padded_entries = np.tile(_IDENTITY, (len(g_entries), 1))
        padded_entries[:, : self.n_entries] = g_entries
        factors = np.linalg.cholesky(_build_symmetric_matrices(*padded_entries.T))[
            :, _ROWS, _COLUMNS
        ]
        return _Profile.at(
            self._candidates(factors[:, : self.n_entries]), self.scorer
        ).log_volume
