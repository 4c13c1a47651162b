"""Tests for driver result size and task count as inputs grow."""

import numpy as np
import pytest

from creaseline.models.array_sums import sum_batch_statistic
from creaseline.sources.csv_folders import ingest_files, get_received_files_table
from tests.support.rows import collect_column
from tests.support.scans import bytes_collected, get_stage_metrics


def test_large_partial_sums_are_aggregated_before_collect(spark):
    df = spark.range(12, numPartitions=12).selectExpr("array(double(id))")
    sums = []

    def compute_sums():
        sums.extend(
            sum_batch_statistic(df, lambda batch: np.full(100_000, batch.sum()))
        )

    assert bytes_collected(spark, compute_sums) < 2 * 8 * 100_000
    assert set(sums) == {66}


def test_small_file_listing_and_reading_uses_multiple_files_per_task(
    spark, warehouse, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    contents = [f"runs\n{i}\n" for i in range(40 * parallelism)]
    for i, content in enumerate(contents):
        (tmp_path / f"{i:05}.csv").write_text(content)
    stages = get_stage_metrics(
        spark, lambda: ingest_files(warehouse, f"{tmp_path}/*.csv")
    )
    assert max(stage.numTasks() for stage in stages) < len(contents) / 2
    assert (
        collect_column(
            get_received_files_table(warehouse).read(), "content", "file_name"
        )
        == contents
    )
