"""Output tables with atomic commits, so an interrupted job cannot corrupt them.

A table is a directory of numbered writes, such as `00000007-append-3fa9c2d1`. Each is a plain Spark
output that is committed once its `_SUCCESS` marker exists. A commit appends to or overwrites the
table, and one that names a partition supersedes that partition's previous commit. Files are never
renamed or deleted, so a job can overwrite a table while still reading from it. A table supports
only one writer at a time.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creaseline.runtime import map_concurrently, new_scratch_path, create_small_df
from creaseline.schemas import Columns, csv_columns, to_ddl

# UTF-8 CSV with a header. Commas, quotes, line breaks and whitespace survive a round trip.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class ListedFile(NamedTuple):
    """File metadata from a file system listing."""

    path: str
    file_size: int
    modified_ms: int


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob, using the file system specified by the pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def list_matching_files(spark: SparkSession, pattern: str) -> list[ListedFile]:
    """List the files that match a glob, in ascending order of modification time."""
    files = (
        ListedFile(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in _glob(spark, pattern)
    )
    return sorted(files, key=lambda file: file.modified_ms)


def _glob(spark: SparkSession, pattern: str) -> Iterable:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()


class TableCommit(NamedTuple):
    """One completed write to a table."""

    number: int
    mode: str
    partition: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A stored table. If `columns` is set, it fixes the schema and a missing table reads as empty."""

    spark: SparkSession
    path: str
    columns: Columns | None = None
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        if folders := self.folders():
            return self._load(folders)
        if self.columns is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return create_small_df(self.spark, [], self.columns)

    def append(self, df: DataFrame) -> DataFrame:
        """Append to the table atomically and return the written rows."""
        return self._write(df, "append", "")

    def put(self, partition: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named partition and return the written rows."""
        return self._write(df, "append", partition)

    def replace(self, df: DataFrame, partition: str = "") -> DataFrame:
        """Overwrite the whole table and return the written rows."""
        return self._write(df, "replace", partition)

    def partitions(self) -> list[str]:
        """List the table's partition names."""
        return [commit.partition for commit in self._current() if commit.partition]

    def folders(self) -> list[str]:
        """List the current snapshot's directories. Other committed ones are safe to expire."""
        return [commit.folder for commit in self._current()]

    def _current(self) -> list[TableCommit]:
        commits = self._writes()
        start = max(
            (i for i, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        )
        return list(
            {
                commit.partition or commit.folder: commit for commit in commits[start:]
            }.values()
        )

    def _writes(self) -> list[TableCommit]:
        commits = []
        for marker in list_matching_paths(
            self.spark, f"{self.path}/[0-9]*-*-*/_SUCCESS"
        ):
            folder = marker.removesuffix("/_SUCCESS")
            commit_no, mode, _attempt, *partition = folder.rpartition("/")[2].split("-")
            commits.append(
                TableCommit(int(commit_no), mode, "-".join(partition), folder)
            )
        return sorted(commits)

    def _write(self, df: DataFrame, mode: str, partition: str) -> DataFrame:
        df = df.coalesce(1) if df.isLocal() else df
        df = df.select(*self.columns) if self.columns else df
        commit_no = 1 + max((commit.number for commit in self._writes()), default=0)
        name = "-".join(
            filter(None, (f"{commit_no:08d}", mode, uuid.uuid4().hex[:8], partition))
        )
        options = {**_FORMAT_OPTIONS[self.file_format], _MARK_SUCCESS: "true"}
        df.write.save(
            f"{self.path}/{name}", self.file_format, "errorifexists", **options
        )
        return self._load([f"{self.path}/{name}"], df.schema)

    def _load(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        schema = to_ddl(self.columns) if self.columns else schema
        options = _FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(folders, self.file_format, schema, **options)


@dataclass(frozen=True)
class Warehouse:
    """The root directory for jobs' tables, exports, models and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, columns: Columns | None = None) -> Table:
        """Return the Parquet table with the given name."""
        return Table(self.spark, f"{self.root}/{name}", columns)

    def export(self, name: str, folder: str = "exports") -> Table:
        """Return the CSV export of a standard table, with a header and fixed column order."""
        return Table(
            self.spark, f"{self.root}/{folder}/{name}", csv_columns(name), "csv"
        )

    def within(self, folder: str) -> "Warehouse":
        """Return a warehouse rooted at a subdirectory, for one job's outputs."""
        return Warehouse(self.spark, f"{self.root}/{folder}")

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the written rows by table name."""
        stored = map_concurrently(
            lambda name: self.table(name).replace(tables[name]), tables
        )
        return dict(zip(tables, stored))
