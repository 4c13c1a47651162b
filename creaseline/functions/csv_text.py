"""Column expressions that split CSV text into lines and fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.basic import let

_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF. A trailing newline does not add an empty line."""
    lines = F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
    return let(
        lines,
        lambda arr: F.slice(arr, 1, F.size(arr) - content.endswith("\n").cast("int")),
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Return null if a quoted field is unterminated."""
    unquoted = F.transform(_split_raw_fields(line), _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def count_fields(line: Column) -> Column:
    """Count the fields in a line. Equivalent to the size of `split_fields`, but much cheaper."""
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), F.array_size(_split_raw_fields(line))).otherwise(
        n_commas + 1
    )


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted field. Quotes only open at the start of a field."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), ~text.rlike(_WELL_FORMED_LINE)).otherwise(
        starts_in_quotes
    )


def parse_header(content: Column) -> Column:
    """Split the first line of a file into fields, stripping any byte order mark."""
    first_line = F.substring_index(content, "\n", 1)
    return split_fields(F.regexp_replace(first_line, r"\A\x{FEFF}|\r\z", ""))


def _split_raw_fields(line: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(line.rlike(_WELL_FORMED_LINE), fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf"\A{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
