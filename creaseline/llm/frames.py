"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from operator import length_hint
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creaseline.operators.relational import skew_safe_join

Rows = Iterable[tuple]
Recipe = TypeVar("Recipe")
Tool = TypeVar("Tool")

# Approximate limit on the bytes or list elements a task buffers as Python objects, applied to both
# input and output.
_MAX_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

# Keep Arrow batches small: they are held off-heap in the JVM and again in the Python worker.
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 8 << 20


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def utf8(text_col: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        .cast("binary")
        .alias(text_col)
    )


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the full text."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores until no existing name contains it."""
    while any(name.lower() in column.lower() for column in df.columns):
        name += "_"
    return name


def enrich(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` onto `df`. `keys` maps each lookup join key to an expression over `df`.

    The join is null-safe and splits hot keys. Lookup columns replace columns of the same name.
    """
    temp_names = {name: unique_column_name(df, f"_key_{name}") for name in keys}
    keyed_df = df.withColumns({temp_names[name]: expr for name, expr in keys.items()})
    keyed_df = keyed_df.drop(
        *(column for column in lookup_df.columns if column not in keys)
    )
    joined_df = skew_safe_join(
        keyed_df,
        lookup_df.withColumnsRenamed(temp_names),
        list(temp_names.values()),
        how,
    )
    return joined_df.drop(*temp_names.values())


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each partition through `transform` as tuples, in Arrow batches of bounded size.

    Sets the session's Arrow batch size limit if it is not already configured.
    """
    if df.sparkSession.conf.get(_ARROW_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_ARROW_BYTES_SETTING, str(_ARROW_BYTES))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in transform(_as_tuples(batches)):
            buffer.append(row)
            buffer_size += _ROW_OVERHEAD_BYTES + sum(map(length_hint, row))
            if buffer_size >= _MAX_BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _as_tuples(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        chunk_size = max(1, len(batch) * _MAX_BATCH_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), chunk_size):
            yield from zip(*map(_as_list, batch.slice(start, chunk_size).columns))


def _as_list(column: pa.Array) -> list:
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def broadcast_factory(
    spark: SparkSession, build: Callable[[Recipe], Tool], spec: Recipe
) -> Callable[[], Tool]:
    """Broadcast a bounded-size `spec` and return a function that lazily calls `build(spec)`.

    Python workers retain broadcast values between tasks, so each worker builds the instance only
    once and its caches stay warm.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": spec})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = build(broadcast.value["recipe"])
        return broadcast.value["tool"]

    return get_or_create
