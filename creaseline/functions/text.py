"""String trimming and strict numeric parsing that never raises on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.basic import is_finite

SPACE = r"\p{IsWhite_Space}"

# The characters matched by `SPACE`. Excludes four separator control characters that Python also
# treats as whitespace.
_SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

# Group 1 is the number and group 2 its integer part. A plain cast would also accept "9d" and "nan".
_NUMBER = rf"\A{SPACE}*+((-?[0-9]++)(?:\.[0-9]++)?){SPACE}*+\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_SPACES))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def to_int(text: Column | str) -> Column:
    """Parse a decimal string as an int, truncating any fraction; null if invalid or out of range."""
    return empty_to_null(F.regexp_extract(text, _NUMBER, 2)).try_cast("int")


def to_double(text: Column | str) -> Column:
    """Parse a decimal string as a double; null if invalid or out of range."""
    value = empty_to_null(F.regexp_extract(text, _NUMBER, 1)).try_cast("double")
    return F.when(is_finite(value), value)


def to_type(text: Column, data_type: str) -> Column:
    """Convert text to `int`, `double` or `string`; null if it is empty or cannot be converted."""
    return {"int": to_int, "double": to_double, "string": empty_to_null}[data_type](
        text
    )


def extract_number_after(word: str, text: Column) -> Column:
    """Extract the first integer after `word` (case-insensitive), as in "Round 7"; null if absent."""
    return empty_to_null(
        F.regexp_extract(text, rf"(?i){word}{SPACE}+([0-9]+)", 1)
    ).try_cast("int")
