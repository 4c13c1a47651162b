"""Read text files of any number and size as numbered lines, using parallel splits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.runtime import new_scratch_path, stage

_LISTING_TASKS_PER_CORE = 2
_OPEN_COST = "128k"

# Parquet v2 pages use delta encoding for both the numbers and the line text.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each `line` of files, directories or globs, with its `path` and 1-based `line_no`.

    Only LF ends a line, so any CR is preserved. `split` is the byte offset of the line's split, and
    `file_size` is also in bytes. The files are scanned only once: a second scan could see modified
    contents or, with different executors, different split boundaries.
    """
    metadata = F.col("_metadata")
    columns = alias_columns(
        path=F.url_decode(F.replace(metadata["file_path"], F.lit("+"), F.lit("%2B"))),
        file_size=metadata["file_size"],
        split=metadata["file_block_start"],
        serial=F.monotonically_increasing_id(),
        line=F.col("value"),
    )
    scan = _get_read_session(spark, path).read.text(path, lineSep="\n").select(*columns)
    staging_path = new_scratch_path(spark, "lines")
    scan.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(staging_path)
    lines = spark.read.schema(scan.schema).parquet(staging_path)
    cumulative_lines = F.sum(F.count("*")).over(
        Window.partitionBy("path").orderBy("split")
    )
    offsets = lines.groupBy("path", "split").agg(
        (cumulative_lines - F.max("serial")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    lines_with_offsets = lines.join(stage(offsets), ["path", "split"])
    return lines_with_offsets.select("path", "file_size", "split", line_no, "line")


def _get_read_session(spark: SparkSession, path: str | list[str]) -> SparkSession:
    """Return the session or, for many paths, a copy tuned to list and read many files per task.

    By default, Spark uses one listing task per path and treats each file as at least 4 MB.
    """
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    if isinstance(path, str) or len(path) <= int(
        spark.conf.get(f"{conf_prefix}.threshold")
    ):
        return spark
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        f"{conf_prefix}.parallelism": num_tasks,
        "spark.sql.files.openCostInBytes": _OPEN_COST,
    }
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def concat_lines() -> Column:
    """Return an aggregate that concatenates a bounded group of one file's lines in order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
