"""Sharded corpus storage, with resharding that minimizes data movement.

A shard is a sequence of Parquet files, and a manifest lists the files of all shards. Resharding
solves a minimum-cost flow between shards, splits the flows into blocks of whole documents, and
rewrites only the files with an outgoing block. No text is shuffled. The new manifest is written
last and references unchanged files in place, so the old layout stays readable throughout.

Duplicate texts are stored contiguously, and transfers are split at duplicate-group boundaries.
Large groups sort to the start of their shard, which is the part that is retained, so they are split
only when they alone exceed its capacity.

Planning needs only one number per shard and one row per file, the same as a file listing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.llm.frames import enrich, unique_column_name, utf8
from creaseline.llm.transport import min_cost_flow, uniform_cost_flow
from creaseline.runtime import create_small_df, stage

RECORD_OVERHEAD = 16
MAX_ROWS_PER_FILE = 1_000_000

# A duplicate group is large if it holds over 1/N of all bytes, so there are fewer than N of them.
_MAX_LARGE_GROUPS = 100_000

# Above this many files (about 100 MB), file metadata uses a shuffle join instead of a broadcast.
_MAX_BROADCAST_FILES = 500_000
_MANIFEST_COLUMN_TYPES = {
    "shard": "int",
    "path": "string",
    "n_rows": "bigint",
    "size": "bigint",
}


class ShardFile(NamedTuple):
    """A manifest entry for one data file."""

    shard: int
    path: str
    n_rows: int
    size: int


class Block(NamedTuple):
    """Consecutive rows of one file, starting at `first_row`, with the same target shard."""

    path: str
    first_row: int
    size: int
    source: int
    target: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. Files are sorted by shard, and in read order within each shard."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def write(cls, docs: DataFrame, shard: Column, output_dir: str) -> "Shards":
        """Write documents to a new directory by `shard`; a null or negative shard maps to 0.

        Every row is written regardless of its id, with a `size` column: the UTF-8 byte length of
        its text (0 for null) plus 16. Rows with the same `bundle` are never split by a transfer.
        Existing `size`, `bundle`, `shard` and `slot` columns are replaced.
        """
        derived_columns = {
            "bundle": F.shiftrightunsigned(F.xxhash64(utf8()), 1),
            "size": F.octet_length(utf8()).cast("bigint") + RECORD_OVERHEAD,
            "shard": F.greatest(shard.cast("int"), F.lit(0)),
        }
        sharded = _split_large_groups(docs.withColumns(derived_columns).drop("slot"))
        sharded = sharded.repartitionByRange("shard", "bundle")
        return cls(docs.sparkSession, sharded.drop("shard").schema, ())._extended(
            sharded, output_dir
        )

    @classmethod
    def open(cls, spark: SparkSession, corpus_dir: str) -> "Shards":
        """Load a corpus from a directory created by `write` or `reshard`."""
        manifest = (
            spark.read.parquet(f"{corpus_dir}/manifest")
            .orderBy("place")
            .select(*_MANIFEST_COLUMN_TYPES)
        )
        files = tuple(ShardFile(*entry) for entry in manifest.collect())
        return cls(spark, spark.read.parquet(f"{corpus_dir}/schema").schema, files)

    def sizes(self) -> list[int]:
        """Return the total `size` of each shard, up to the last non-empty one."""
        sizes = [0] * (self.files[-1].shard + 1 if self.files else 0)
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Return capacities that sum to the corpus size and differ by at most one byte."""
        base_capacity, remainder = divmod(sum(self.sizes()), n_shards)
        return [base_capacity + (shard < remainder) for shard in range(n_shards)]

    def read(self) -> DataFrame:
        """Read all rows with their `shard` and `slot`, a gapless 0-based index within the shard."""
        file_offsets = [
            {"path": file.path, "fact": {"shard": file.shard, "slot": offset}}
            for file, offset in self._with_offsets("n_rows")
        ]
        return self._scan(
            file_offsets,
            "struct<shard int, slot bigint>",
            lambda start, row_index: {
                "shard": start["shard"],
                "slot": start["slot"] + row_index,
            },
        )

    def plan(
        self, capacities: Sequence[int], cost: np.ndarray | None = None
    ) -> list[Block]:
        """Plan a reshard with `capacities[i]` for shard i and return the affected files' blocks.

        `cost[old, new]` is the integer cost of moving a byte, by default 1 between any two shards.
        A bundle is assigned by its midpoint, so each transfer boundary is off by at most half a
        bundle. Raises `ValueError` if the capacities cannot hold the corpus.
        """
        sizes = self.sizes()
        if cost is None:
            flows = uniform_cost_flow(sizes, capacities)
        else:
            flow_matrix = min_cost_flow(sizes, capacities, cost[: len(sizes)]).tolist()
            flows = [
                {target: amount for target, amount in enumerate(row) if amount}
                for row in flow_matrix
            ]
        routes = []
        for file, offset in self._with_offsets("size"):
            # Put the retained bytes first so that the shard's leading files are not rewritten.
            targets = sorted(flows[file.shard], key=file.shard.__ne__)
            ends = [
                end - offset for end in accumulate(map(flows[file.shard].get, targets))
            ]
            if targets[0] != file.shard or ends[0] < file.size:
                route = {
                    "path": file.path,
                    "source": file.shard,
                    "targets": targets,
                    "ends": ends,
                }
                routes.append({"path": file.path, "fact": route})
        blocks = self._cut_into_blocks(routes)
        affected_paths = {
            block.path for block in blocks if block.target != block.source
        }
        return [block for block in blocks if block.path in affected_paths]

    def reshard(self, blocks: Sequence[Block], output_dir: str) -> "Shards":
        """Execute a plan, writing the affected files' rows and a manifest to a new directory."""
        splits_by_path = {
            path: [
                {"first_row": block.first_row, "target": block.target}
                for block in file_blocks
            ]
            for path, file_blocks in groupby(sorted(blocks), attrgetter("path"))
        }

        def assign_shard(splits: Column, row_index: Column) -> dict[str, Column]:
            preceding_splits = F.filter(
                splits, lambda split: split["first_row"] <= row_index
            )
            return {"shard": F.element_at(preceding_splits, -1)["target"]}

        file_metadata = [
            {"path": path, "fact": splits} for path, splits in splits_by_path.items()
        ]
        sharded = self._scan(
            file_metadata, "array<struct<first_row bigint, target int>>", assign_shard
        )
        unchanged_files = tuple(
            file for file in self.files if file.path not in splits_by_path
        )
        return Shards(self.spark, self.schema, unchanged_files)._extended(
            sharded, output_dir
        )

    def _with_offsets(self, field_name: str) -> list[tuple[ShardFile, int]]:
        """Pair each file with its starting row or byte offset within its shard."""
        file_offsets = []
        for _, group in groupby(self.files, attrgetter("shard")):
            files = list(group)
            file_offsets += zip(
                files, accumulate(map(attrgetter(field_name), files), initial=0)
            )
        return file_offsets

    def _cut_into_blocks(self, routes: list[dict]) -> list[Block]:
        route_type = (
            "struct<path string, source int, targets array<int>, ends array<bigint>>"
        )
        routed = self._scan(
            routes,
            route_type,
            lambda route, row_index: {"route": route, "row": row_index},
        )
        file_window = Window.partitionBy("path").orderBy("row")
        midpoint = F.sum("size").over(file_window) - F.col("size") / 2
        target_index = F.size(F.filter("ends", lambda end: end <= F.col("middle")))
        blocks = (
            routed.select("route.*", "row", "size", "bundle")
            .repartition("path")
            .groupBy("path", "source", "targets", "ends", "bundle")
            .agg(F.min("row").alias("row"), F.sum("size").alias("size"))
            .withColumn("middle", midpoint)
            .groupBy("path", "source", F.col("targets")[target_index].alias("target"))
            .agg(F.min("row").alias("first_row"), F.sum("size").alias("size"))
        )
        return sorted(
            Block(*block) for block in blocks.select(*Block._fields).collect()
        )

    def _scan(
        self,
        file_metadata: list[dict],
        metadata_type: str,
        derive_columns: Callable[[Column, Column], dict[str, Column]],
    ) -> DataFrame:
        """Read each `path`, adding columns derived from its metadata (`fact`) and the row index."""
        df = _read_files(
            self.spark, self.schema, [unquote(file["path"]) for file in file_metadata]
        )
        metadata_col = unique_column_name(df, "fact")
        location_col = unique_column_name(df, "index")
        location = _row_location(df)
        metadata_df = create_small_df(
            self.spark, file_metadata, {"path": "string", "fact": metadata_type}
        )
        metadata_df = metadata_df.withColumnRenamed("fact", metadata_col)
        if len(file_metadata) <= _MAX_BROADCAST_FILES:
            metadata_df = F.broadcast(metadata_df)
        with_location = df.withColumn(location_col, location)
        joined = enrich(
            with_location, metadata_df, {"path": F.col(location_col)["path"]}, "inner"
        )
        return joined.withColumns(
            derive_columns(F.col(metadata_col), F.col(location_col)["number"])
        ).drop(metadata_col, location_col)

    def _extended(self, sharded: DataFrame, output_dir: str) -> "Shards":
        """Append rows to their `shard` as new files, then write a manifest of old and new files."""
        sharded.sortWithinPartitions("shard", "bundle", "doc_id", "text").write.options(
            compression="zstd", maxRecordsPerFile=MAX_ROWS_PER_FILE
        ).parquet(f"{output_dir}/data", partitionBy="shard")
        written = self.spark.read.schema(sharded.schema).parquet(f"{output_dir}/data")
        file_stats = written.groupBy("shard", _row_location(written)["path"]).agg(
            F.count("*"), F.sum("size")
        )
        new_files = sorted(ShardFile(*entry) for entry in file_stats.collect())
        files = tuple(sorted([*self.files, *new_files], key=attrgetter("shard")))

        entries = (
            {"place": position, **file._asdict()} for position, file in enumerate(files)
        )
        column_types = {"place": "bigint", **_MANIFEST_COLUMN_TYPES}
        sharded.drop("shard").limit(0).write.parquet(f"{output_dir}/schema")
        create_small_df(self.spark, entries, column_types).coalesce(1).write.parquet(
            f"{output_dir}/manifest"
        )
        return Shards(self.spark, self.schema, files)


def _split_large_groups(docs: DataFrame) -> DataFrame:
    """Salt `bundle` by `doc_id` in large duplicate groups, using nearby negative values."""
    aggregates = F.sum("size").alias("size"), F.count("*").alias("n_rows")
    groups = stage(docs.groupBy("bundle").agg(*aggregates))
    size_threshold = (groups.agg(F.sum("size")).first()[0] or 0) // _MAX_LARGE_GROUPS
    bundle = F.col("bundle")
    is_large_col = unique_column_name(docs, "is_large")
    large_groups = groups.filter(
        (F.col("n_rows") > 1) & (F.col("size") > size_threshold)
    )
    flags = F.broadcast(large_groups.select(bundle, F.lit(True).alias(is_large_col)))
    salted = F.bitwise_not(
        bundle.bitwiseXOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 32))
    )
    flagged = enrich(docs, flags, {"bundle": bundle})
    return flagged.withColumn("bundle", F.nvl2(is_large_col, salted, bundle)).drop(
        is_large_col
    )


def _read_files(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _row_location(df: DataFrame) -> Column:
    """Return a struct of a scanned row's file `path` and its row index (`number`) in that file."""
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("path"), metadata["row_index"].alias("number")
    )
