"""Read CSV files with headers, of any number and size, into a table, preserving record order.

Spark's CSV reader either ends a record at every line break or reads each file in a single task.
This reader supports multiline quoted fields while still reading files in splits. Each line is a
transition from one quote state (open or closed) to the next. Composing the transitions, first
within each split and then across a file's splits, gives the start of each line's record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns, with_column_no_pushdown
from creaseline.functions.csv_text import ends_inside_quotes, parse_header, split_fields
from creaseline.functions.text import to_type
from creaseline.operators.ordered import renumber_consecutively
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import stage
from creaseline.schemas import (
    BALL_ALIASES,
    BATTING_LABELS,
    MATCH_KEY,
    TABLES,
    MissingColumnsError,
    csv_columns,
)
from creaseline.sources.text_lines import concat_lines, read_lines

# A longer record is assumed to have an unterminated quote and fails the read.
MAX_RECORD_LINES = 100_000

# Whether a quote is open after a range of lines, for a closed or open initial quote state.
_IF_CLOSED, _IF_OPEN = _OUTCOMES = "open_if_closed", "open_if_open"

# Matches doubles that are exported in scientific notation or as Infinity.
_EXPORTED_DOUBLE = r"\A-?(?:[0-9]\.[0-9]++E-?[0-9]++|Infinity)\z"


def read_csv_table(
    spark: SparkSession, path: str, name: str, gapless: bool = False
) -> DataFrame:
    """Read a CSV file, directory or glob as a typed table.

    Each file is parsed using its own header. Blank lines and repeated headers are skipped, and
    invalid numbers become null. A malformed record fails the read; `creaseline.plans.csv_loads`
    quarantines such lines instead. `row_id` increases by file name and then by line number, while
    `ball_seq` decreases, as ball files are ordered newest first. `innings_seq` numbers a match's
    batting labels in order of first appearance. Ball files may use aliases and omit columns;
    `normalize_deliveries` defines which are required. With `gapless`, the `row_id` of a match
    table is consecutive, starting at 1.
    """
    lines = read_lines(spark, path)
    file_metadata = stage(_describe_files(lines, name))
    omitted_columns = _check_columns(file_metadata, name)

    text, fields = F.col("record"), F.col("fields")
    records = (
        skew_safe_join(_assemble_records(lines, file_metadata), file_metadata, ["path"])
        .withColumn(
            "record", F.left(text, F.length(text) - text.endswith("\r").cast("int"))
        )
        .filter((F.col("line_no") > 1) & (text != ""))
    )
    parse_error = F.raise_error(
        F.format_string("Malformed line %d of %s: %s", "line_no", "path", text)
    )
    is_well_formed = F.when(F.array_size(fields) == F.size("header"), True).otherwise(
        parse_error
    )
    records = with_column_no_pushdown(records, "fields", split_fields(text))
    records = records.filter(is_well_formed & ~fields.eqNullSafe(F.col("header")))

    row_position = F.col("lines_before") + F.col("line_no") - 1
    column_exprs = {"row_id": row_position, "ball_seq": -row_position}
    for column, kind in csv_columns(name).items():
        column_exprs[column] = _cast_column(
            F.get(fields, F.col("places")[column] - 1), kind
        )
    rows = records.select(
        *(
            column_exprs.get(c, F.lit(None).cast(kind)).alias(c)
            for c, kind in TABLES[name].items()
        )
    ).drop(*omitted_columns)
    if name not in BATTING_LABELS:
        return rows
    rows, label = stage(rows), BATTING_LABELS[name]
    numbered = (renumber_consecutively(rows, "row_id") if gapless else rows).drop(
        "innings_seq"
    )
    return skew_safe_join(
        numbered, _assign_innings_seq(rows, label), [*MATCH_KEY, label]
    ).select(rows.columns)


def _describe_files(lines: DataFrame, name: str) -> DataFrame:
    """Return each file's `header`, 1-based column positions and line offset in path order."""

    def column_position(column: str) -> Column:
        alias = BALL_ALIASES.get(column, column) if name == "balls" else column
        header_name = F.when(F.array_contains("header", column), column).otherwise(
            alias
        )
        return F.coalesce(
            F.array_position("header", header_name).cast("int"), F.lit(0)
        ).alias(column)

    # This unpartitioned window has one row per file, fewer than Spark lists to plan the scan.
    cumulative_lines = F.sum(F.count("*")).over(Window.orderBy("path"))
    spans_lines = F.bool_or(ends_inside_quotes(F.col("line"), False))
    file_stats = alias_columns(
        lines_before=cumulative_lines - F.count("*"), spans_lines=spans_lines
    )
    return (
        lines.filter("line_no = 1")
        .select("path", parse_header(F.col("line")).alias("header"))
        .withColumn("places", F.struct(*map(column_position, csv_columns(name))))
        .join(lines.groupBy("path").agg(*file_stats), "path")
    )


def _check_columns(file_metadata: DataFrame, name: str) -> list[str]:
    """Raise on missing columns, except those omitted from every ball file, which are returned."""
    columns = list(csv_columns(name))
    missing_expr = F.array_compact(
        F.array(*(F.when(F.col("places")[c] == 0, c) for c in columns))
    )
    layouts = file_metadata.groupBy(missing_expr).agg(F.min("path")).collect()
    omitted_columns = [
        c
        for c in columns
        if name == "balls" and {c in cols for cols, _ in layouts} == {True}
    ]
    for missing_in_file, path in layouts:
        if missing := [
            column for column in missing_in_file if column not in omitted_columns
        ]:
            raise MissingColumnsError(path, missing)
    return omitted_columns


def _assemble_records(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Return each `record` with its `path` and first `line_no`, shuffling only multiline CSVs."""
    multiline_files = file_metadata.filter("spans_lines").select("path")
    line_records = lines.select("path", "line_no", F.col("line").alias("record"))
    if multiline_files.isEmpty():
        return line_records
    fragments = _with_record_start_line(
        skew_safe_join(lines, multiline_files, ["path"], "semi")
    )
    assembled_records = fragments.groupBy("path", "first_line").agg(concat_lines())
    return skew_safe_join(line_records, multiline_files, ["path"], "anti").union(
        assembled_records
    )


def _with_record_start_line(lines: DataFrame) -> DataFrame:
    """Add each record's `first_line`, which follows the last earlier line ending outside quotes."""
    split_window = Window.partitionBy("path", "split").orderBy("line_no")
    file_window = Window.partitionBy("path").orderBy("split")
    preceding = Window.unboundedPreceding, -1
    last_ends = {
        f"end_{c}": F.max(F.when(~F.col(c), F.col("line_no"))) for c in _OUTCOMES
    }
    end_if_closed, end_if_open = map(F.col, last_ends)
    last_end = F.when(F.col("starts_open"), end_if_open).otherwise(end_if_closed)

    transitions = {
        c: ends_inside_quotes(F.col("line"), c == _IF_OPEN) for c in _OUTCOMES
    }
    line_states = _accumulate_quote_state(lines.withColumns(transitions), split_window)
    splits = line_states.groupBy("path", "split").agg(
        *(F.max_by(c, "line_no").alias(c) for c in _OUTCOMES),
        *alias_columns(**last_ends),
    )
    split_start_states = (
        _accumulate_quote_state(splits, file_window)
        .withColumn("starts_open", F.lag(_IF_CLOSED, 1, False).over(file_window))
        .withColumn(
            "end_before", F.max(last_end).over(file_window.rowsBetween(*preceding))
        )
        .select("path", "split", "starts_open", "end_before")
    )
    first_line = F.greatest(last_end, "end_before", F.lit(0)) + 1
    parse_error = F.raise_error(
        F.format_string("Malformed line %d of %s: open quote", first_line, "path")
    )
    checked_first_line = F.when(
        F.col("line_no") - first_line < MAX_RECORD_LINES, first_line
    ).otherwise(parse_error)
    previous_ends = {
        c: end.over(split_window.rowsBetween(*preceding))
        for c, end in last_ends.items()
    }
    annotated_lines = line_states.withColumns(previous_ends).join(
        split_start_states, ["path", "split"]
    )
    return annotated_lines.withColumn("first_line", checked_first_line)


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each segment's quote state transition with the cumulative one up to and including it.

    A segment (a line or split) preserves, toggles or forces the state. The result is the last
    forced state, or the initial state if there is none, with all subsequent toggles applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_closed = F.col(_IF_CLOSED)
    if_open = F.col(_IF_OPEN)
    flips = F.col("flips")
    forced = F.last(
        F.when(if_closed == if_open, if_open.cast("int") + flips), ignorenulls=True
    )
    states = (
        (F.coalesce("forced", F.lit(initial_state)) + flips) % 2 == 1
        for initial_state in (0, 1)
    )
    return (
        segments.withColumn(
            "flips", F.count_if(if_closed & ~if_open).over(running_window)
        )
        .withColumn("forced", forced.over(running_window))
        .withColumns(dict(zip(_OUTCOMES, states)))
    )


def _cast_column(text: Column, kind: str) -> Column:
    if kind != "double":
        return to_type(text, kind)
    exported_double = F.when(text.rlike(_EXPORTED_DOUBLE), text.try_cast(kind))
    return F.coalesce(to_type(text, kind), exported_double)


def _assign_innings_seq(rows: DataFrame, label: str) -> DataFrame:
    innings_seq = F.row_number().over(
        Window.partitionBy(*MATCH_KEY).orderBy(F.min("row_id"))
    )
    return rows.groupBy(*MATCH_KEY, label).agg(innings_seq.alias("innings_seq"))
