"""Helpers for reading, writing and comparing rows as lists of dicts."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from creaseline.schemas import TABLES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def read_rows(folder, table):
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def as_arrow(table, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), path)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_column(df, column, *order_by):
    """Collect one column's values, sorted by the `order_by` columns if given."""
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def run_sql(sql, folder=None, **tables):
    """Run a DuckDB query against a folder of standard tables or tables passed as rows."""
    connection = duckdb.connect()
    for table in TABLES if folder else ():
        if (path := Path(folder) / f"{table}.parquet").exists():
            connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
    for table, rows in tables.items():
        connection.register(table, as_arrow(table, rows))
    result = connection.sql(sql)
    columns = result.columns
    return [dict(zip(columns, values)) for values in result.fetchall()]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b and type(a) is type(b)


def assert_same_rows(actual, expected):
    """Assert multiset equality on the columns of `actual`, comparing floats with a tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []

    def sort_key(row):
        values = sorted(
            (row[column] for column in columns), key=lambda v: isinstance(v, float)
        )
        return [f"{v + 0.0:.6g}" if isinstance(v, float) else repr(v) for v in values]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        diff = {
            c: (row[c], expected_row[c])
            for c in columns
            if not _is_close(row[c], expected_row[c])
        }
        assert not diff, f"{diff} in {row}"
