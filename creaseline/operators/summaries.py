"""Summary statistics for box plots, density curves, histograms and Q-Q plots.

Duplicate values are pre-aggregated into counts before sorting or evaluating on a grid.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns, safe_divide
from creaseline.functions.distributions import normal_quantile
from creaseline.operators.ordered import with_running_sums
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
DENSITY_POINTS = 200
DENSITY_MARGIN = 3

# Prevents floating-point error from flagging a value exactly on a whisker limit as an outlier.
_ROUNDING_TOLERANCE = 1e-9

_VALUE, _TIMES = "_value", "_times"


def _value_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    values = df.select(
        *group_cols, F.col(value_col).cast("double").alias(_VALUE)
    ).dropna()
    return materialize(
        values.groupBy(*group_cols, _VALUE).agg(F.count("*").alias(_TIMES))
    )


def box_stats(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact, linearly interpolated quartiles, whiskers and outlier counts per group."""
    counts = _value_counts(df, value_col, group_cols)
    value = F.col(_VALUE)
    frequency = F.col(_TIMES)
    cumulative_count = F.col("through")
    group_sizes = counts.groupBy(*group_cols).agg(F.sum(frequency).alias("n"))
    ranked = skew_safe_join(
        with_running_sums(counts, group_cols, [_VALUE], through=frequency),
        group_sizes,
        group_cols,
    )

    def quantile(probability: float) -> Column:
        position = probability * (F.col("n") - 1)
        lower, upper = (
            F.min(F.when(cumulative_count > round_fn(position), value))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    quartiles = ranked.groupBy(*group_cols, "n").agg(
        *(quantile(p).alias(q) for q, p in QUARTILES.items())
    )
    max_whisker_length = (
        WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _ROUNDING_TOLERANCE
    )
    is_inlier = value.between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    whiskers = alias_columns(
        whisker_low=F.min(F.when(is_inlier, value)),
        whisker_high=F.max(F.when(is_inlier, value)),
        n_outliers=F.sum(F.when(is_inlier, 0).otherwise(frequency)),
    )
    return (
        skew_safe_join(counts, quartiles, group_cols)
        .groupBy(quartiles.columns)
        .agg(*whiskers)
    )


def approximate_quartiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each group's exact count, min and max, and mergeable-sketch quartiles in one pass."""
    percentiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    quartiles = {name: percentiles[i] for i, name in enumerate(QUARTILES)}
    summary = alias_columns(
        n=F.count(value_col),
        lowest=F.min(value_col),
        **quartiles,
        highest=F.max(value_col)
    )
    return df.groupBy(*group_cols).agg(*summary)


def kernel_density(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    n_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute a Gaussian KDE per group on an evenly spaced grid, using Scott's bandwidth rule.

    Groups with zero variance have no density and produce no rows.
    """
    counts = _value_counts(df, value_col, group_cols)
    value = F.col(_VALUE)
    frequency = F.col(_TIMES)
    n = F.col("n")
    bandwidth = F.col("bandwidth")
    mean = F.sum(frequency * value) / F.sum(frequency)
    aggregates = alias_columns(
        n=F.sum(frequency), mean=mean, low=F.min(value), high=F.max(value)
    )
    group_stats = counts.groupBy(*group_cols).agg(*aggregates).filter("low < high")
    stddev = F.sqrt(F.sum(frequency * (value - F.col("mean")) ** 2) / (n - 1))
    group_stats = (
        skew_safe_join(counts, group_stats, group_cols)
        .groupBy(group_stats.columns)
        .agg((stddev * n**-0.2).alias("bandwidth"))
    )
    start = F.col("low") - DENSITY_MARGIN * bandwidth
    end = F.col("high") + DENSITY_MARGIN * bandwidth
    distance = (F.col("x") - value) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        skew_safe_join(counts, group_stats, group_cols)
        .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(n_points))))
        .withColumn("x", start + (end - start) * (F.col("point") - 1) / (n_points - 1))
        .groupBy(*group_cols, "point")
        .agg(*alias_columns(x=F.max("x"), density=F.sum(kernel * frequency / n)))
    )


def histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute each group's `count` per equal-width bin, including empty bins.

    Bins include their lower edge, and the last also its upper edge. Constant groups get one bin.
    """
    counts = _value_counts(df, value_col, group_cols)
    value = F.col(_VALUE)
    low = F.col("low")
    high = F.col("high")
    ranges = counts.groupBy(*group_cols).agg(
        *alias_columns(low=F.min(value), high=F.max(value))
    )
    n_bins = F.when(low < high, bins).otherwise(1)

    def bin_edge(index: Column) -> Column:
        return F.when(index < n_bins, low + (high - low) * index / n_bins).otherwise(
            high
        )

    # Compare the value directly with the nearest edge so rounding cannot put it in the wrong bin.
    nearest_index = F.rint(safe_divide(value - low, high - low) * n_bins).cast("int")
    bin_number = F.least(
        nearest_index + (value >= bin_edge(nearest_index)).cast("int"), n_bins
    ).alias("bin")
    bin_counts = (
        skew_safe_join(counts, ranges, group_cols)
        .groupBy(*group_cols, bin_number)
        .agg(F.sum(_TIMES).alias("count"))
    )
    edges = alias_columns(
        bin_low=bin_edge(F.col("bin") - 1), bin_high=bin_edge(F.col("bin"))
    )
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), n_bins)))
        .select(*group_cols, "bin", *edges)
        .join(bin_counts, [*group_cols, "bin"], "left")
        .fillna({"count": 0})
    )


def normal_qq(residuals: DataFrame) -> DataFrame:
    """Add each `residual`'s standardised value, rank and theoretical normal quantile."""
    n_rows, stddev = residuals.agg(F.count("*"), F.stddev_pop("residual")).first()
    standardized = safe_divide("residual", F.lit(stddev or 0.0))
    scaled = residuals.withColumn("standardized", standardized)
    ranked = with_running_sums(scaled, [], ["residual", "row_id"], position=F.lit(1))
    return ranked.withColumn(
        "normal_quantile", normal_quantile(F.col("position") / (n_rows + 1))
    )
