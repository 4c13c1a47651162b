"""Incrementally ingest CSV exports from a directory where files are overwritten in place."""

import re
import time
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import create_small_df, stage
from creaseline.schemas import TABLES
from creaseline.sources.text_lines import concat_lines, read_lines
from creaseline.sources.warehouse import (
    ListedFile,
    Table,
    Warehouse,
    list_matching_files,
)

PART_LINES = 10_000

# Coarse timestamps and clock skew mean a newer file could be overwritten without an mtime change.
MIN_FILE_AGE_SECONDS = 60

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_STABLE_FILE_SCHEMA = {"path": "string", "file_size": "bigint", "modified_ms": "bigint"}
_FILE_LISTING_SCHEMA = {
    "file_id": "bigint",
    "path": "string",
    "file_name": "string",
    "tab": "string",
}
RECEIVED_FILES_SCHEMA = {
    **TABLES["csv_files"],
    "lines_skipped": "int",
    "path": "string",
    "digest": "string",
    "run_no": "int",
}


def get_received_files_table(warehouse: Warehouse) -> Table:
    """Return the `csv_files` table, including each file's `path`, `digest` and ingestion run."""
    return warehouse.table("csv_files", RECEIVED_FILES_SCHEMA)


def ingest_files(
    warehouse: Warehouse,
    pattern: str,
    tab: str | None = None,
    layout: str | None = None,
    trust_times: bool = False,
) -> DataFrame:
    """Append new or changed files matching `pattern` to the `csv_files` table and return them.

    A file is ingested if its path is new or its content differs from the last ingested version.
    Each `file_id` exceeds all earlier ones and is assigned in modification time order within a run.
    If `tab` is omitted, the table is inferred from the file name, as in `overs.csv`.
    Files can be any size: they are read in splits and stored in chunks of `PART_LINES` lines.

    With `trust_times`, a file is skipped if its size and modification time match those recorded
    when it was last read in this mode. This avoids reading unchanged files, but misses an overwrite
    that preserves both size and modification time.
    """
    spark = warehouse.spark
    runs_table = warehouse.table("csv_runs", {"run_no": "int"})
    run_no = (runs_table.read().agg(F.max("run_no")).first()[0] or 0) + 1
    runs_table.replace(create_small_df(spark, [{"run_no": run_no}], runs_table.columns))

    stable_cutoff_ms = 1000 * (time.time() - MIN_FILE_AGE_SECONDS)
    files = list_matching_files(spark, pattern)
    if not trust_times:
        return _store_changed_files(warehouse, files, tab, layout, run_no)

    stable_files = warehouse.table("csv_settled", _STABLE_FILE_SCHEMA)
    listing = create_small_df(
        spark, (file._asdict() for file in files), _STABLE_FILE_SCHEMA
    )
    paths_to_read = {
        row.path
        for row in listing.join(
            stable_files.read(), list(_STABLE_FILE_SCHEMA), "anti"
        ).collect()
    }
    files = [file for file in files if file.path in paths_to_read]
    ingested_files = _store_changed_files(warehouse, files, tab, layout, run_no)
    if files:
        unlisted_files = stable_files.read().join(listing, "path", "anti")
        stable_files.replace(
            unlisted_files.unionByName(
                listing.filter(F.col("modified_ms") < stable_cutoff_ms)
            )
        )
    return ingested_files


def _store_changed_files(
    warehouse: Warehouse,
    files: list[ListedFile],
    tab: str | None,
    layout: str | None,
    run_no: int,
) -> DataFrame:
    """Read the files and append those that are new or differ from their last ingested version."""
    spark = warehouse.spark
    received_table = get_received_files_table(warehouse)
    existing_files = received_table.read()
    if not files:
        return existing_files.limit(0)

    next_id = (existing_files.agg(F.max("file_id")).first()[0] or 0) + 1
    listing = []
    for file_id, file in enumerate(files, next_id):
        path = PurePosixPath(file.path)
        listing.append(
            dict(
                zip(
                    _FILE_LISTING_SCHEMA,
                    (file_id, file.path, path.name, tab or path.stem),
                )
            )
        )

    lines = read_lines(
        spark, [_GLOB_CHARACTER.sub(r"\\\g<0>", file.path) for file in files]
    )
    latest_digests = existing_files.groupBy("path").agg(
        F.max_by("digest", "file_id").alias("last_digest")
    )
    headers = lines.filter("line_no = 1").select("path", F.col("line").alias("header"))
    # Empty files have no lines but must still be ingested.
    changed_files = stage(
        create_small_df(spark, listing, _FILE_LISTING_SCHEMA)
        .join(_compute_digests(lines), "path", "left")
        .fillna("", "digest")
        .join(latest_digests, "path", "left")
        .filter("not digest <=> last_digest")
        .join(headers, "path", "left")
    )
    chunk_index = F.coalesce("part", F.lit(0))
    content = F.concat_ws(
        "\n", F.when(chunk_index > 0, F.col("header")), "text", F.lit("")
    )
    output_columns = {
        "content": content,
        "lines_skipped": F.greatest(chunk_index * PART_LINES - 1, F.lit(0)).cast("int"),
        "layout": F.lit(layout).cast("string"),
        "run_no": F.lit(run_no),
    }
    chunks = (
        skew_safe_join(lines, changed_files.select("path"), ["path"], "semi")
        .groupBy("path", F.floor((F.col("line_no") - 1) / PART_LINES).alias("part"))
        .agg(concat_lines().alias("text"))
    )
    file_chunks = skew_safe_join(chunks, changed_files, ["path"])
    empty_files = changed_files.filter(F.isnull("header"))
    return received_table.append(
        file_chunks.unionByName(empty_files, True).withColumns(output_columns)
    )


def _compute_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's digest from its size and a 128-bit hash of its numbered lines.

    The digest is independent of input split boundaries.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line")) for salt in (0, 1))
    return lines.groupBy("path").agg(
        *alias_columns(digest=F.concat_ws(":", F.max("file_size"), *hashes))
    )
