"""Distributed summation of NumPy statistics, such as gradients, over a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Statistic = Callable[[np.ndarray], np.ndarray]

# Tree aggregation limits: partial sums merged per task, and the most collected to the driver.
FAN_IN = 32
_COLLECTED = 2


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _sum_per_partition(rows: DataFrame, statistic: Statistic) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(statistic(as_matrix(batch[0])) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"sums": as_lists(total.reshape(1, -1))})

    return rows.toDF("values").mapInArrow(sum_batches, "sums array<double>")


def _sum_deterministically(partial: np.ndarray) -> np.ndarray:
    """Sum in sorted order so that floating-point rounding does not depend on row order."""
    return np.sort(partial, axis=0).sum(axis=0)


def sum_batch_statistic(rows: DataFrame, statistic: Statistic) -> np.ndarray:
    """Return the flattened sum of `statistic` over the batches of a persisted, non-empty DataFrame.

    The DataFrame must have a single `array<double>` column; each batch is passed to `statistic`
    as a matrix. Partial sums are merged by tree aggregation, so each task receives at most about
    `FAN_IN` of them and the driver at most two.
    """
    sums_df = _sum_per_partition(rows, statistic)
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > _COLLECTED:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        sums_df = _sum_per_partition(
            sums_df.repartition(num_partitions), _sum_deterministically
        )
    return as_matrix(sums_df.toArrow()[0]).sum(axis=0)
