"""Helpers for null handling, safe arithmetic and avoiding repeated expression evaluation."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Added to a denominator to keep a rate finite when there are zero balls, runs or dismissals.
SMOOTHING = 0.1


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def whole(name: str) -> Column:
    """Cast an integer column to bigint to prevent overflow on addition, replacing null with 0."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(0))


def finite_or_zero(name: str) -> Column:
    """Replace null, NaN and infinite values in a floating-point column with 0."""
    return F.when(is_finite(name), F.col(name)).otherwise(0.0)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def divide_if_positive(
    numerator: Column | str, denominator: Column | str, otherwise: float = 0.0
) -> Column:
    """Return `numerator / denominator` if the denominator is positive, else `otherwise`."""
    divisor = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(divisor > 0, F.try_divide(numerator, divisor)).otherwise(otherwise)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if undefined. Negative denominators are allowed."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def smoothed_rate(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / (denominator + SMOOTHING)`."""
    return safe_divide(numerator, denominator + SMOOTHING)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct from the given fields."""
    return F.struct(*alias_columns(**fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reference instead of recomputing.

    Predicate pushdown inlines a projected expression into each filter, which can run a regex over
    a whole page several times. Spark does not inline the output of `explode`.
    """
    return df.withColumn(name, F.explode(F.array(value)))
