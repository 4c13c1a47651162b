"""Queries for CSV ingestion and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans import csv_loads, upkeep
from creaseline.schemas import LEADERBOARDS, MATCH_TABLES
from creaseline.sources import csv_files
from creaseline.sources.tables import read_table
from creaseline.sources.warehouse import Warehouse


def _read_csv_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files")


def _load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return csv_loads.load(
        _read_csv_files_table(spark, data_dir), Warehouse.scratch(spark), table_name
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file against its schema, accounting for every line."""
    return csv_loads.validate(
        _read_csv_files_table(spark, data_dir), Warehouse.scratch(spark)
    )


def quarantined_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid lines and rejected files, with the reason and any missing columns."""
    return csv_files.get_quarantine_records(_read_csv_files_table(spark, data_dir))


def load_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported innings totals into a typed, cleaned table."""
    return _load(spark, data_dir, "scores")


def load_overs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported overs into a typed table, preserving each row's position in its source file."""
    return _load(spark, data_dir, "overs")


def load_batting_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batting scorecard CSVs into a typed table, preserving quoted names and long remarks."""
    return _load(spark, data_dir, "batting_data")


def load_bowling_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bowling scorecard CSVs, normalizing both column layouts to the canonical schema."""
    return _load(spark, data_dir, "bowling_data")


def load_leaderboards_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported batting and bowling leaderboards without imputing missing averages."""
    return _load(spark, data_dir, "leaderboards")


def load_balls_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ball-by-ball CSVs with varying schemas into one typed table, preserving play order."""
    return _load(spark, data_dir, "deliveries")


def bowling_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify bowling files whose column layout differs from the one their sender declared."""
    return csv_files.bowling_layout_check(_read_csv_files_table(spark, data_dir))


def delivery_metrics_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery metrics from CSVs with varying schemas, using line order as play order."""
    return csv_loads.file_delivery_metrics(
        _read_csv_files_table(spark, data_dir), Warehouse.scratch(spark)
    )


def features_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the win predictor's feature matrix directly from exported CSV files."""
    return csv_loads.build_features(
        _read_csv_files_table(spark, data_dir), Warehouse.scratch(spark)
    )


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every file twice and return the batches stored in the append-only tables."""
    files_df = _read_csv_files_table(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    csv_loads.append_batches(files_df, warehouse)
    return csv_loads.append_batches(files_df, warehouse)


def upsert_rescraped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-exported innings totals into the stored scores and return the result."""
    scores_df = read_table(spark, data_dir, "scores")
    return upkeep.upsert_scores(
        scores_df, _read_csv_files_table(spark, data_dir), Warehouse.scratch(spark)
    )


def drop_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates that reruns added to the match tables, with each retained row's ID."""
    tables = {name: read_table(spark, data_dir, name) for name in MATCH_TABLES}
    return upkeep.drop_rerun_duplicates(tables, Warehouse.scratch(spark))


def reconcile_match_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the four match tables, flagging missing innings and inconsistent run totals."""
    tables = {name: read_table(spark, data_dir, name) for name in MATCH_TABLES}
    return upkeep.reconcile(tables, warehouse or Warehouse.scratch(spark))


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the six stored tables through CSV and profile every column."""
    table_names = (*MATCH_TABLES, *LEADERBOARDS.values())
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return upkeep.export_tables(tables, Warehouse.scratch(spark))
