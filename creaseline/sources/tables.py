"""Read the standard tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.runtime import map_concurrently, repartition_scan
from creaseline.schemas import MATCH_TABLES, TABLES, MissingColumnsError, to_ddl
from creaseline.sources.csv_folders import RECEIVED_FILES_SCHEMA
from creaseline.sources.csv_tables import read_csv_table
from creaseline.sources.runs import MatchRows, read_ledger
from creaseline.sources.warehouse import Warehouse, list_matching_paths

# Tables with a whole document to parse in each row.
_DOCUMENT_TABLES = ("page_snapshots", "csv_files")


def read_table(
    spark: SparkSession, folder: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a standard table from `name.parquet`, `name.csv` or a warehouse table in `folder`.

    The Parquet and CSV paths may each be a single file or a directory of part files.
    """
    path = f"{folder}/{name}"
    warehouse = Warehouse(spark, folder)
    if list_matching_paths(spark, f"{path}.parquet"):
        return read_parquet_table(spark, f"{path}.parquet", name)
    if list_matching_paths(spark, f"{path}.csv"):
        return read_csv_table(spark, f"{path}.csv", name)
    if name == "match_ledger":
        return read_ledger(warehouse)
    table = warehouse.table(
        name, RECEIVED_FILES_SCHEMA if name == "csv_files" else TABLES[name]
    )
    if not (missing_ok or table.folders()):
        raise FileNotFoundError(
            f"No {name}.parquet, {name}.csv or table {name} in {folder}"
        )
    if name in MATCH_TABLES:
        return MatchRows(warehouse, name).read().select(*TABLES[name])
    return table.read()


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several standard tables from one directory and return them in the order given."""
    return map_concurrently(lambda name: read_table(spark, folder, name), names)


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the table's schema. Raise on missing columns, which Spark would null-fill.

    `balls` is returned as is, since `normalize_deliveries` handles its aliases and optional columns.
    """
    raw_df = spark.read.parquet(path)
    if name == "balls":
        return raw_df
    if missing := [column for column in TABLES[name] if column not in raw_df.columns]:
        raise MissingColumnsError(path, missing)
    df = spark.read.schema(to_ddl(TABLES[name])).parquet(path)
    return repartition_scan(df) if name in _DOCUMENT_TABLES else df
