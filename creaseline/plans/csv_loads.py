"""Jobs that load exported CSV files. Each quarantines unreadable input and continues."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.functions.cricket import base_team
from creaseline.operators.deliveries import delivery_metrics
from creaseline.operators.match_features import team_match_features
from creaseline.operators.relational import skew_safe_join, union_labelled
from creaseline.runtime import run_concurrently, map_concurrently, stage
from creaseline.schemas import LEADERBOARDS, MATCH_TABLES
from creaseline.sources import csv_files as csv
from creaseline.sources.csv_folders import ingest_files, get_received_files_table
from creaseline.sources.runs import Ledger, run_partition_name
from creaseline.sources.warehouse import Warehouse, list_matching_paths

LOADERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "scores": csv.load_scores,
    "overs": csv.load_overs,
    "batting_data": csv.load_batting,
    "bowling_data": csv.load_bowling,
    "balls": csv.load_balls,
    "deliveries": csv.load_deliveries,
    "leaderboards": csv.load_leaderboards,
}
_TABS = {"deliveries": ["balls"], "leaderboards": list(LEADERBOARDS.values())}
_RUNS_COLUMN_BY_TABLE = {
    "scores": "total_runs",
    "overs": "runs",
    "batting_data": "runs",
    "bowling_data": "runs_conceded",
}
_FILE_DELIVERY_SCHEMA = {
    "path": "string",
    "run_no": "int",
    "table_name": "string",
    "delivery_id": "bigint",
    "status": "string",
}


def quarantine(csv_files: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Write malformed lines and rejected files to the table `quarantine/<name>`."""
    return (
        warehouse.within("quarantine")
        .table(name)
        .replace(csv.get_quarantine_records(csv_files))
    )


def validate(csv_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid input and return a validation report covering every line of every file."""
    quarantine(csv_files, warehouse, "all_files")
    return csv.validate_files(csv_files)


def load(csv_files: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Write the typed records from one of `LOADERS` to the table `loaded/<name>`."""
    files = csv_files.filter(F.col("tab").isin(_TABS.get(name, [name])))
    typed_records, _ = run_concurrently(
        lambda: warehouse.within("loaded").table(name).replace(LOADERS[name](files)),
        lambda: quarantine(files, warehouse, name),
    )
    return typed_records


def _append_new_files(
    files: DataFrame,
    parse_rows: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    name: str,
) -> DataFrame:
    """Append rows from files not yet in the table's ledger, and return the full table."""
    ledger = Ledger(
        warehouse.within("ledgers").table(name, {"file_id": "bigint", "run_no": "int"})
    )
    new_rows = stage(
        parse_rows(skew_safe_join(files, ledger.table.read(), ["file_id"], "anti"))
    )
    table = warehouse.table(name, dict(new_rows.dtypes))
    run_no = ledger.next_run()
    if not new_rows.isEmpty() or run_partition_name(run_no) in table.partitions():
        table.put(run_partition_name(run_no), new_rows)
        ledger.record(run_no, new_rows.select("file_id").distinct())
    return table.read()


def append_batches(csv_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append each file's records to `appended/<tab>`, skipping any `file_id` already loaded.

    Returns the row count and total runs of every batch in the four tables after the append.
    """

    def append_and_summarize(table_name: str) -> DataFrame:
        files = csv_files.filter(F.col("tab") == table_name)
        target = warehouse.within("appended")
        batches = _append_new_files(
            files, LOADERS[table_name], target, table_name
        ).groupBy("file_id")
        return batches.agg(
            *alias_columns(
                n_rows=F.count("*"), runs=F.sum(_RUNS_COLUMN_BY_TABLE[table_name])
            )
        )

    totals_by_table = dict(
        zip(MATCH_TABLES, map_concurrently(append_and_summarize, MATCH_TABLES))
    )
    return union_labelled("table_name", totals_by_table).select(
        "file_id", "table_name", "n_rows", "runs"
    )


def ingest_folder(
    folder: str, warehouse: Warehouse, trust_times: bool = False
) -> DataFrame:
    """Append each new or changed export of the four match tables exactly once.

    Exports are named after their table, e.g. `overs.csv`, and are read from the folder or its
    direct subfolders. A file delivery's `delivery_id` is the `file_id` of its rows. It is recorded
    only after its rows and quarantined lines are written. Returns all file deliveries with their
    row counts and total runs. `trust_times` skips files whose size and modification time are
    unchanged, as in `ingest_files`.
    """
    patterns = ",".join(
        f"{prefix}{table_name}.csv"
        for prefix in ("", "*/")
        for table_name in MATCH_TABLES
    )
    ingest_files(warehouse, f"{folder}/{{{patterns}}}", trust_times=trust_times)
    delivery_log = warehouse.table("csv_deliveries", _FILE_DELIVERY_SCHEMA)
    high_watermark = delivery_log.read().agg(F.max("delivery_id")).first()[0] or 0
    is_pending = (F.col("file_id") > high_watermark) & F.col("tab").isin(*MATCH_TABLES)
    pending_files = get_received_files_table(warehouse).read().filter(is_pending)
    totals, _ = run_concurrently(
        lambda: append_batches(pending_files, warehouse),
        lambda: _append_new_files(
            pending_files,
            csv.get_quarantine_records,
            warehouse.within("quarantine"),
            "received",
        ),
    )
    if not pending_files.isEmpty():
        root = "".join(
            f"{path}/" for path in list_matching_paths(warehouse.spark, folder)
        )
        column_mapping = {"tab": "table_name", "file_id": "delivery_id"}
        new_deliveries = csv.inspect_files(
            pending_files.filter("lines_skipped = 0")
        ).withColumnsRenamed(column_mapping)
        delivery_log.append(
            new_deliveries.withColumn("path", F.replace("path", F.lit(root)))
        )
    totals = totals.select(F.col("file_id").alias("delivery_id"), "n_rows", "runs")
    report = delivery_log.read().join(totals, "delivery_id", "left")
    return report.select(*_FILE_DELIVERY_SCHEMA, "n_rows", "runs").fillna(0)


def build_features(csv_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the four match tables from the files and write their `team_match_features`."""
    scores, overs, batting, bowling = map_concurrently(
        lambda table_name: load(csv_files, warehouse, table_name), MATCH_TABLES
    )
    cleaned_scores = scores.withColumn("team", base_team("batting_team"))
    features = team_match_features(
        cleaned_scores, overs, batting, csv.to_bowling_data_schema(bowling)
    )
    return warehouse.table("team_match_features").replace(features)


def file_delivery_metrics(csv_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute `delivery_metrics` per ball-by-ball file. Lines in each file are newest first."""
    # Use a struct key so a round or grade missing from the whole file does not make the key null.
    file_key = F.struct("file_id", "round", "grade")
    balls = load(csv_files, warehouse, "balls").withColumns(
        {"origin": file_key, "ball_seq": -F.col("line_no")}
    )
    metrics = delivery_metrics(balls, match_key=["origin", "matchup"])
    line_no = (-F.col("ball_seq")).alias("line_no")
    other_cols = metrics.drop("origin", "ball_seq").columns
    return metrics.select(
        "origin.file_id", line_no, "origin.round", "origin.grade", *other_cols
    )
