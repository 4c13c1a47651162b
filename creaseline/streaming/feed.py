"""Shared streaming utilities: a file source and a change log for stream output.

Deduplication ids and running totals are kept in Spark's state store. Rows may arrive arbitrarily
late, so there is no watermark or state eviction; `get_session` therefore uses RocksDB, which spills
to disk. Each group passed to Python costs milliseconds, so keys are hashed into shared buckets.
"""

import zlib
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from creaseline.operators.relational import first_per_group
from creaseline.schemas import Columns, to_ddl
from creaseline.sources.warehouse import Table, Warehouse

NO_TIMEOUT = GroupStateTimeout.NoTimeout

# How often, in micro-batches, a change log is compacted to the latest row per key.
SNAPSHOT_EVERY = 64

# Changing the bucket count invalidates existing checkpoints.
STATE_BUCKETS = 4096
BUCKET, PACKED_STATE = "bucket", "packed binary"


def state_bucket(*key: Column | str) -> Column:
    """Hash the key columns to a state `bucket`."""
    return F.pmod(F.xxhash64(*key), F.lit(STATE_BUCKETS)).cast("int").alias(BUCKET)


def read_state(state: GroupState) -> bytes:
    """Return the bytes last stored by `write_state`, or empty bytes for a new bucket."""
    return zlib.decompress(state.get[0]) if state.exists else b""


def write_state(state: GroupState, content: bytes) -> None:
    """Compress and store the bucket's state using the `PACKED_STATE` schema."""
    state.update((zlib.compress(content, 1),))


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files from a directory or glob.

    A job processes the available files and returns, or keeps polling if given an `interval` such
    as "30 seconds". `files_per_batch` limits the micro-batch size; the oldest files are read first.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    @classmethod
    def of_table(cls, folder: str, name: str) -> "Feed":
        """Create a feed for `name.parquet`, using a glob so it can be a file or a directory."""
        return cls(f"{folder}/{{{name}.parquet}}")

    def read(self, spark: SparkSession, columns: Columns) -> DataFrame:
        """Return a streaming DataFrame with the given columns."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default, files that are a week older than the newest one would be ignored.
        reader = spark.readStream.schema(to_ddl(columns)).options(
            maxFileAge="36500d", **options
        )
        return reader.parquet(self.path)

    def run(self, *writer_factories: Callable[[], DataStreamWriter]) -> None:
        """Run streaming queries, each of which may read the output of earlier ones.

        Queries run sequentially or, if `interval` is set, concurrently until one terminates.
        """
        if not self.interval:
            for create_writer in writer_factories:
                create_writer().trigger(availableNow=True).start().awaitTermination()
            return
        with ExitStack() as stack:
            queries = []
            for create_writer in writer_factories:
                queries.append(
                    create_writer().trigger(processingTime=self.interval).start()
                )
                stack.callback(queries[-1].stop)
            while not any(query.awaitTermination(1) for query in queries):
                continue


def get_stream_warehouse(warehouse: Warehouse, stream_name: str) -> Warehouse:
    """Return the warehouse for one stream's checkpoint and tables."""
    return warehouse.within(f"streams/{stream_name}")


def create_checkpointed_writer(rows: DataFrame, home: Warehouse) -> DataStreamWriter:
    """Create a writer that checkpoints under `home` and resumes after its last completed batch."""
    return rows.writeStream.option("checkpointLocation", f"{home.root}/checkpoint")


@dataclass(frozen=True)
class ChangeLog:
    """Stores the output of an update-mode stream, with one partition per micro-batch."""

    home: Warehouse
    columns: Columns
    key: Sequence[str]

    @property
    def table(self) -> Table:
        """The underlying table of changed rows, each with its `batch_id`."""
        return self.home.table("changes", {**self.columns, "batch_id": "bigint"})

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._last(self.table.read())

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. A replay after a restart overwrites the same partition."""
        rows = batch_df.select(
            *self.columns, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        if (batch_id + 1) % SNAPSHOT_EVERY:
            self.table.put(f"batch{batch_id}", rows)
        else:
            self.table.replace(self._last(self.table.read().unionByName(rows)))

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        """Create a writer that streams updates into the change log."""
        return (
            create_checkpointed_writer(updates, self.home)
            .outputMode("update")
            .foreachBatch(self.add)
        )

    def follow(self, feed: Feed, updates: DataFrame) -> None:
        """Run a streaming query that writes updates to the change log."""
        feed.run(lambda: self.writer(updates))

    def _last(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.key, F.desc("batch_id"))
