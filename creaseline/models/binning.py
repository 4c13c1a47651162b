"""Quantile binning for tree models, fitted on all rows and independent of partitioning."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values are rounded down to this many significant bits, bounding histogram size at any row count.
_EDGE_PRECISION = 8

STATE_COL = "state"


def fit_quantile_bucketizer(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> Bucketizer:
    """Fit roughly equal-frequency bins, output as `<feature>_bin`. Features must be finite."""
    value = F.col("value")
    resolution = F.pow(2, F.floor(F.log2(F.abs(value))) + 1 - _EDGE_PRECISION)
    rounded = F.coalesce(F.floor(value / resolution) * resolution, F.lit(0.0))
    values = F.posexplode(F.array(*features).cast("array<double>")).alias(
        "feature", "value"
    )
    histogram = sorted(df.select(values).groupBy("feature", rounded).count().collect())
    edges = [
        _compute_bin_edges(
            np.reshape([row[1:] for row in histogram if row.feature == i], (-1, 2)),
            n_bins,
        )
        for i in range(len(features))
    ]
    bin_cols = [f"{name}_bin" for name in features]
    return Bucketizer(splitsArray=edges, inputCols=list(features), outputCols=bin_cols)


def encode_state(df: DataFrame, bucketizer: Bucketizer) -> DataFrame:
    """Pack each row's bin indices into one mixed-radix `state`, which is cheaper to shuffle."""
    terms = (
        F.col(name).cast("bigint") * stride
        for name, stride, _ in _bin_place_values(bucketizer)
    )
    return bucketizer.transform(df).select(*df.columns, sum(terms).alias(STATE_COL))


def decode_state(states_df: DataFrame, bucketizer: Bucketizer) -> DataFrame:
    """Unpack `state` into bin columns, as plain doubles so that MLlib treats them as ordered."""
    bin_exprs = {
        name: f"double({STATE_COL} div {stride} % {size})"
        for name, stride, size in _bin_place_values(bucketizer)
    }
    return states_df.withColumns(
        {name: F.expr(expr) for name, expr in bin_exprs.items()}
    )


def _bin_place_values(bucketizer: Bucketizer) -> list[tuple[str, int, int]]:
    """Return the name, mixed-radix place value and number of bins of each bin column."""
    sizes = [len(edges) - 1 for edges in bucketizer.getSplitsArray()]
    strides = (math.prod(sizes[:i]) for i in range(len(sizes)))
    return list(zip(bucketizer.getOutputCols(), strides, sizes))


def _compute_bin_edges(histogram: np.ndarray, n_bins: int) -> list[float]:
    """Compute bin edges from (value, count) pairs sorted by ascending value."""
    lower_edges, counts = histogram.T
    if len(lower_edges) > n_bins:
        # Cap the counts so that a frequent value takes up only one bin.
        cumulative_counts = np.minimum(counts, counts.sum() / n_bins).cumsum()
        quantile_ranks = cumulative_counts[-1] * np.arange(n_bins) / n_bins
        lower_edges = np.unique(
            lower_edges[cumulative_counts.searchsorted(quantile_ranks, "right")]
        )
    return [-np.inf, *(lower_edges[1:].tolist() or [0.0]), np.inf]
