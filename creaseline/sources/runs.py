"""Append each run's rows exactly once, without reading the output of earlier runs.

Each job owns a ledger and its target tables. A run writes one partition per target, named after
the run number, and then commits that number to the ledger. A retry of an interrupted run reuses
the number, so its partitions supersede any partial output. The ledger tracks the keys to skip,
with one row per key, so the cost of a run does not grow with the number of stored rows.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.pages.matches import MATCH_KINDS
from creaseline.operators.relational import first_per_group, union_all
from creaseline.schemas import TABLES
from creaseline.sources.warehouse import Table, Warehouse

# Ledger outcomes for a match that was processed elsewhere and for one that is no longer stored.
SKIPPED, WITHDRAWN = "skipped", "withdrawn"

_LEDGER_SCHEMA = {
    **TABLES["match_ledger"],
    "run_no": "int",
    "round": "int",
    "outcome": "string",
}
_TOMBSTONE_SCHEMA = {"match_url": "string", "innings_seq": "int", "run_no": "int"}


def run_partition_name(run_no: int, tag: str = "") -> str:
    """Return the partition name for a run."""
    return f"run{run_no}-{tag}" if tag else f"run{run_no}"


@dataclass(frozen=True)
class Ledger:
    """Tracks the inputs processed by one job's completed runs. That job is the only writer."""

    table: Table

    def next_run(self) -> int:
        """Return the next run number, starting at 1. It advances only when a run is committed."""
        run_numbers = (
            int(re.match(r"run(\d+)", name)[1]) for name in self.table.partitions()
        )
        return max(run_numbers, default=0) + 1

    def record(self, run_no: int, entries: DataFrame, tag: str = "") -> None:
        """Commit a run once all its rows have been written."""
        self.table.put(
            run_partition_name(run_no, tag), entries.withColumn("run_no", F.lit(run_no))
        )

    def has_recorded(self, tag: str) -> bool:
        """Return whether a run with this tag has been committed."""
        return any(name.endswith(f"-{tag}") for name in self.table.partitions())


class MatchLedger(Ledger):
    """The matches that one page job has processed, with their run, round and outcome."""

    @classmethod
    def of(cls, warehouse: Warehouse, job: str) -> "MatchLedger":
        """Return the job's ledger, which is empty until the first commit."""
        return cls(warehouse.table(f"match_ledger/{job}", _LEDGER_SCHEMA))

    def read(self) -> DataFrame:
        """Return the latest entry for each match, excluding withdrawn matches."""
        if (entries := self.table.read()).isLocal():
            return entries
        latest_entries = first_per_group(entries, ["match_url"], F.desc("run_no"))
        return latest_entries.filter(F.col("outcome") != WITHDRAWN)

    def rewrite(self, run_no: int, entries: DataFrame) -> DataFrame:
        """Overwrite the ledger as of the end of this run and return the stored entries.

        Entries without a run number were processed elsewhere and default to `skipped` in run 0.
        """
        normalized = (
            self.table.read().limit(0).unionByName(entries, allowMissingColumns=True)
        )
        normalized = normalized.fillna({"run_no": 0, "outcome": SKIPPED})
        return self.table.replace(normalized, run_partition_name(run_no))


def read_ledger(
    warehouse: Warehouse,
    prior_ledger: DataFrame | None = None,
    jobs: tuple[str, ...] = MATCH_KINDS,
) -> DataFrame:
    """Union the jobs' ledgers with an optional ledger that predates the warehouse.

    Also includes the shared `match_ledger` table that older warehouses use for all jobs.
    """
    columns = TABLES["match_ledger"]
    ledgers = [MatchLedger.of(warehouse, job).read() for job in jobs]
    ledgers += [warehouse.table("match_ledger", columns).read(), prior_ledger]
    return union_all(
        ledger.select(*columns) for ledger in ledgers if ledger is not None
    )


@dataclass(frozen=True)
class MatchRows:
    """One of the four match tables, with one partition per run.

    Corrections write tombstones to `withdrawn/<name>` instead of rewriting older partitions.
    """

    warehouse: Warehouse
    name: str

    @property
    def table(self) -> Table:
        """The underlying table of rows from all runs, each with its `match_url` and `run_no`."""
        columns = {**TABLES[self.name], "match_url": "string", "run_no": "int"}
        return self.warehouse.table(self.name, columns)

    def read(self) -> DataFrame:
        """Return the rows that have no tombstone from a later run."""
        rows = self.table.read()
        tombstones = self._withdrawn.read()
        if tombstones.isLocal():
            return rows
        covers_innings = tombstones["innings_seq"].isNull() | (
            tombstones["innings_seq"] == rows["innings_seq"]
        )
        is_older = F.coalesce(rows["run_no"], F.lit(0)) < tombstones["run_no"]
        return rows.join(
            tombstones,
            [rows["match_url"] == tombstones["match_url"], covers_innings, is_older],
            "anti",
        )

    def has_run(self, run_no: int) -> bool:
        """Return whether any attempt at this run has written to the table."""
        return any(
            name.partition("-")[0] == run_partition_name(run_no)
            for name in self.table.partitions()
        )

    def put(
        self, run_no: int, rows: DataFrame, delete_keys: DataFrame | None = None
    ) -> DataFrame:
        """Write a run's partition and return the stored rows.

        `delete_keys` soft-deletes earlier runs' rows by `match_url` and, if present, `innings_seq`.
        """
        if run_partition_name(run_no, "rebuild") in self.table.partitions():
            raise RuntimeError(
                f"A rebuild of {self.table.path} was stopped. Run it again first."
            )
        partition = run_partition_name(run_no)
        run_column = {"run_no": F.lit(run_no)}
        stored = self.table.put(partition, rows.withColumns(run_column))
        if delete_keys is not None or partition in self._withdrawn.partitions():
            tombstones = self._withdrawn.read().limit(0)
            tombstones = (
                tombstones
                if delete_keys is None
                else tombstones.unionByName(delete_keys, True)
            )
            self._withdrawn.put(partition, tombstones.withColumns(run_column))
        return stored

    def rebuild(self, run_no: int, rows: DataFrame) -> None:
        """Overwrite the table and clear its tombstones."""
        run_rows = rows.withColumn("run_no", F.lit(run_no))
        self.table.replace(run_rows, run_partition_name(run_no, "rebuild"))
        if self._withdrawn.partitions():
            self._withdrawn.replace(self._withdrawn.read().limit(0))

    @property
    def _withdrawn(self) -> Table:
        return self.warehouse.table(f"withdrawn/{self.name}", _TOMBSTONE_SCHEMA)
