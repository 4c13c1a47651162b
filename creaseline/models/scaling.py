"""Z-score standardisation, and the column moments used by linear models and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns count as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


def _is_non_constant(col_name: str) -> Column:
    """Check min < max, since rounding can give a constant column a non-zero variance."""
    return F.min(col_name) < F.max(col_name)


def standardize(
    df: DataFrame, columns: Sequence[str], fit_on: Column | None = None
) -> DataFrame:
    """Replace the columns with their z-scores, using the population standard deviation.

    If `fit_on` is given, the statistics are computed only from rows matching that condition. A
    column that is constant over those rows is set to 0 in all rows.
    """
    fit_df = df if fit_on is None else df.filter(fit_on)
    column_stats = fit_df.agg(
        *(
            F.when(_is_non_constant(name), F.array(F.avg(name), F.stddev_pop(name)))
            for name in columns
        )
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - stats[0]) / stats[1] if stats else F.lit(0.0)
            for name, stats in zip(columns, column_stats)
        }
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix of a set of columns."""

    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments in one pass. A constant column gets covariances of exactly 0."""
        pairs = combinations_with_replacement(columns, 2)
        n_rows, means, upper_triangle = df.agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(
                *(
                    F.when(_is_non_constant(a) & _is_non_constant(b), F.covar_pop(a, b))
                    for a, b in pairs
                )
            ),
        ).first()
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = [
            value or 0.0 for value in upper_triangle
        ]
        return cls(
            n_rows, np.array(means, float), covariance + np.triu(covariance, 1).T
        )

    def subset(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        indices = list(indices)
        return Moments(
            self.n_rows, self.mean[indices], self.covariance[np.ix_(indices, indices)]
        )

    @property
    def is_collinear(self) -> bool:
        """Whether any column is constant or a linear combination of the others."""
        stddev = np.sqrt(self.covariance.diagonal())
        if not (np.isfinite(self.covariance).all() and stddev.all()):
            return True
        correlation = self.covariance / np.outer(stddev, stddev)
        return bool(np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE)


def linear_combination(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return `intercept` plus the weighted sum of the columns."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))


def with_principal_components(
    df: DataFrame, columns: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Add `pc1`, `pc2`, ..., each signed so that its largest-magnitude loading is positive."""
    moments = Moments.of(df, columns)
    eigvecs = np.linalg.eigh(moments.covariance).eigenvectors.T[::-1][:n_components]
    components = {}
    for i, loadings in enumerate(eigvecs, 1):
        signed_loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        components[f"pc{i}"] = linear_combination(
            columns, signed_loadings, -signed_loadings @ moments.mean
        )
    return df.withColumns(components)
