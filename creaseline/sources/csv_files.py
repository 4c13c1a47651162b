"""Validate, quarantine and parse CSV exports stored one per row in a `csv_files` table.

Headers vary between files, so fields are resolved by name. Every line after the header of an
accepted file is classified as `record`, `blank`, `header_repeat` or `bad`.

A large file may be chunked across several rows. Each later chunk repeats the header, and its
`lines_skipped` is the number of source lines between the header and the chunk's first data line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import (
    all_not_null,
    alias_columns,
    with_column_no_pushdown,
)
from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    UNKNOWN_OVER,
    legal_balls,
    parse_wickets,
)
from creaseline.functions.csv_text import (
    count_fields,
    parse_header,
    split_fields,
    split_lines,
)
from creaseline.functions.text import to_double, to_type
from creaseline.operators.ordered import with_running_sums
from creaseline.operators.relational import union_labelled
from creaseline.runtime import stage
from creaseline.schemas import (
    BALL_ALIASES,
    BALL_REQUIRED_COLUMNS,
    BALL_RUN_COLUMNS,
    LEADERBOARD_TOTALS,
    LEADERBOARDS,
    MATCH_TABLES,
    csv_columns,
)

TABS = (*MATCH_TABLES, "balls", *LEADERBOARDS.values())
SHIFTED_LAYOUT = "shifted"

# Exports round the economy rate to two decimals.
ECONOMY_TOLERANCE = 0.011

_LINE_COUNTS = {
    "blank_lines": "blank",
    "header_repeats": "header_repeat",
    "bad_lines": "bad",
    "records": "record",
}


def _lookup_by_tab(names_by_tab: dict[str, list[str]]) -> Column:
    """Look up the list of names for the file's tab, returning null for an unknown tab."""
    map_args = [
        F.lit(item)
        for tab, names in names_by_tab.items()
        for item in (tab, ",".join(names))
    ]
    return F.split(F.try_element_at(F.create_map(*map_args), "tab"), ",")


def inspect_files(csv_files: DataFrame) -> DataFrame:
    """Add each file's `header`, `status`, `missing` columns and field positions (`places`).

    `places` has one entry per column of the tab: its 1-based header position, or 0 if absent.
    """
    columns_by_tab = {tab: list(csv_columns(tab)) for tab in TABS}
    required = _lookup_by_tab({**columns_by_tab, "balls": list(BALL_REQUIRED_COLUMNS)})
    aliases = F.create_map(
        *(F.lit(name) for pair in BALL_ALIASES.items() for name in pair)
    )

    def find_position(name: Column) -> Column:
        alias = F.when(F.col("tab") == "balls", F.try_element_at(aliases, name))
        header_name = F.when(F.array_contains("header", name), name).otherwise(alias)
        return F.coalesce(F.array_position("header", header_name).cast("int"), F.lit(0))

    status = (
        F.when(~F.col("tab").isin(*TABS), "unknown_tab")
        .when(F.col("content").isNull() | (F.col("content") == ""), "empty")
        .when(F.size("missing") > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        with_column_no_pushdown(csv_files, "header", parse_header(F.col("content")))
        .withColumn(
            "places", F.transform(_lookup_by_tab(columns_by_tab), find_position)
        )
        .withColumn(
            "missing", F.filter(required, lambda name: find_position(name) == 0)
        )
        .withColumn("status", status)
    )


def classify_lines(csv_files: DataFrame) -> DataFrame:
    """Return one row per `line` with its `line_no` and `verdict`. Rejected files yield one row."""
    lines = F.when(F.col("status") == "ok", split_lines(F.col("content")))
    line, header = F.col("line"), F.col("header")
    # Only split and compare the few lines that contain the first column's name.
    first_column_name = F.substring_index(F.get(header, 0), '"', 1)
    line_type = (
        F.when(line.isNull(), "refused")
        .when(F.col("place") == 0, "header")
        .when(line == "", "blank")
        .when(
            line.contains(first_column_name) & (split_fields(line) == header),
            "header_repeat",
        )
        .when(count_fields(line) == F.size(header), "record")
        .otherwise("bad")
    )
    exploded_lines = (
        inspect_files(_with_lines_skipped(csv_files))
        .select("*", F.posexplode_outer(lines).alias("place", "line"))
        .filter("lines_skipped = 0 or place > 0")
        .withColumn("line_no", F.col("lines_skipped") + F.col("place") + 1)
    )
    return with_column_no_pushdown(exploded_lines, "verdict", line_type)


def _with_lines_skipped(csv_files: DataFrame) -> DataFrame:
    lines_skipped = (
        F.col("lines_skipped") if "lines_skipped" in csv_files.columns else F.lit(None)
    )
    return csv_files.withColumn("lines_skipped", F.coalesce(lines_skipped, F.lit(0)))


def validate_files(csv_files: DataFrame) -> DataFrame:
    """Return each distinct file's status and line counts by type."""
    line_type = F.col("verdict")
    # Duplicates of a file add identical counts. Dividing avoids shuffling content to deduplicate.
    n_copies = F.count_if(line_type.isin("header", "refused"))
    counts = {
        name: (F.count_if(line_type == type_name) / n_copies).cast("bigint")
        for name, type_name in _LINE_COUNTS.items()
    }
    return (
        classify_lines(csv_files)
        .groupBy("file_id", "tab", "status")
        .agg(*alias_columns(**counts))
    )


def get_quarantine_records(csv_files: DataFrame) -> DataFrame:
    """Return distinct malformed lines and rejected files, with `reason` and `missing` columns."""
    reason = (
        F.when(F.col("verdict") == "refused", F.col("status"))
        .when(count_fields(F.col("line")).isNull(), "unclosed_quote")
        .otherwise("wrong_field_count")
    )
    missing = F.when(
        F.col("status") == "missing_columns", F.array_join("missing", ", ")
    )
    return (
        classify_lines(csv_files)
        .filter(F.col("verdict").isin("bad", "refused"))
        .withColumns({"reason": reason, "missing": missing})
        .select("file_id", "file_name", "tab", "line_no", "reason", "missing", "line")
        .distinct()
    )


def _parse_tab_lines(csv_files: DataFrame, tab: str) -> DataFrame:
    """Parse the lines of a tab's deduplicated, accepted files into string columns."""
    chunks = _with_lines_skipped(csv_files).filter(F.col("tab") == tab)
    unique_chunks = chunks.dropDuplicates(["file_id", "lines_skipped"])
    raw_columns = {
        name: F.get("fields", F.get("places", i) - 1)
        for i, name in enumerate(csv_columns(tab))
    }
    lines = classify_lines(unique_chunks).filter(F.col("verdict") != "refused")
    return with_column_no_pushdown(
        lines, "fields", split_fields(F.col("line"))
    ).withColumns(raw_columns)


def records(csv_files: DataFrame, tab: str) -> DataFrame:
    """Return the records of a tab's deduplicated files as strings. Missing columns are null."""
    lines = _parse_tab_lines(csv_files, tab).filter(F.col("verdict") == "record")
    return lines.select("file_id", "line_no", "layout", *csv_columns(tab))


def _cast_columns(df: DataFrame, tab: str) -> DataFrame:
    """Cast columns to the tab's schema. Empty fields and invalid numbers become null."""
    return df.withColumns(
        {c: to_type(F.col(c), dtype) for c, dtype in csv_columns(tab).items()}
    )


def _load_match_records(csv_files: DataFrame, tab: str) -> DataFrame:
    """Load a match table's typed records. Missing or invalid numbers become 0, except `round`."""
    fill_columns = [name for name in csv_columns(tab) if name != "round"]
    return _cast_columns(records(csv_files, tab), tab).fillna(0, fill_columns)


def load_scores(csv_files: DataFrame) -> DataFrame:
    """Load innings totals, parsing `total_wickets` into `wickets` and `declared`."""
    scores = _load_match_records(csv_files, "scores").withColumns(
        parse_wickets(F.col("total_wickets"))
    )
    return scores.drop("layout", "total_wickets")


def load_overs(csv_files: DataFrame) -> DataFrame:
    """Load overs with their source file IDs and line numbers."""
    return _load_match_records(csv_files, "overs").drop("layout")


def load_batting(csv_files: DataFrame) -> DataFrame:
    """Load batting scorecards, including players who did not bat."""
    return _load_match_records(csv_files, "batting_data").drop("layout")


def load_bowling(csv_files: DataFrame) -> DataFrame:
    """Load bowling scorecards of either layout into the `normalize_bowling` schema."""
    spells = _load_match_records(csv_files, "bowling_data")
    return normalize_bowling(spells, F.col("layout") == SHIFTED_LAYOUT).drop("layout")


def normalize_bowling(bowling: DataFrame, is_shifted: Column) -> DataFrame:
    """Map bowling figures from either source layout to canonical column names.

    In the shifted layout, `runs` holds wickets, `wickets` holds runs, `wides` holds the economy
    rate and `no_balls` holds wides. That layout has no no-ball count, and the documented layout
    has no economy rate.
    """

    def select_by_layout(shifted: Column, documented: Column | None) -> Column:
        return F.when(is_shifted, shifted).otherwise(documented)

    source_columns = ("runs", "wickets", "wides", "no_balls")
    runs, wickets, wides, no_balls = map(F.col, source_columns)
    normalized_columns = alias_columns(
        runs_conceded=select_by_layout(wickets, runs),
        wickets_taken=select_by_layout(runs, wickets),
        wides_count=select_by_layout(no_balls, wides),
        no_balls=select_by_layout(F.lit(0.0), no_balls),
        economy_rate=select_by_layout(wides, None),
    )
    return bowling.select(
        *(name for name in bowling.columns if name not in source_columns),
        *normalized_columns
    )


def to_bowling_data_schema(normalized_bowling: DataFrame) -> DataFrame:
    """Map `normalize_bowling` output to the `bowling_data` column names."""
    renames = {
        "runs_conceded": "runs",
        "wickets_taken": "wickets",
        "wides_count": "wides",
    }
    return normalized_bowling.withColumnsRenamed(renames).drop("economy_rate")


def load_leaderboards(csv_files: DataFrame) -> DataFrame:
    """Load both leaderboards, with runs or wickets as `total`. Missing values stay null."""
    leaderboards = {
        category: _cast_columns(records(csv_files, tab), tab).withColumnRenamed(
            LEADERBOARD_TOTALS[category], "total"
        )
        for category, tab in LEADERBOARDS.items()
    }
    return union_labelled("category", leaderboards).select(
        "file_id",
        "line_no",
        "category",
        "rank",
        "player",
        "club",
        "grade",
        "total",
        "avg",
    )


def load_balls(csv_files: DataFrame) -> DataFrame:
    """Load deliveries. `round` and `grade` are null only if the file has no such column.

    If the column exists but its value is null, the record belongs to no innings and is dropped.
    """
    raw_records = records(csv_files, "balls").withColumns(
        {"no_round": F.col("round").isNull(), "no_grade": F.col("grade").isNull()}
    )
    return (
        _cast_columns(raw_records, "balls")
        .filter("(no_round or round is not null) and (no_grade or grade is not null)")
        .drop("layout", "no_round", "no_grade")
    )


def load_deliveries(csv_files: DataFrame) -> DataFrame:
    """Load all ball records and add a chronological, 1-based `ball_seq` within each file.

    Missing or invalid values default to -1 for the over and 0 for runs, extras and wickets. Large
    files are numbered in blocks to distribute the work across tasks.
    """
    defaults = {
        "over_num": UNKNOWN_OVER,
        **dict.fromkeys((*BALL_RUN_COLUMNS, "wicket_flag"), 0),
    }
    balls = stage(_cast_columns(records(csv_files, "balls"), "balls").fillna(defaults))
    with_sort_key = balls.withColumn("time", -F.col("line_no"))
    numbered = with_running_sums(
        with_sort_key, ["file_id"], ["time"], ball_seq=F.lit(1)
    )
    return numbered.select("file_id", "line_no", "ball_seq", *csv_columns("balls"))


def bowling_layout_check(csv_files: DataFrame) -> DataFrame:
    """Flag bowling files whose inferred layout differs from the declared layout.

    A file is inferred to be shifted if, for most eligible records, `wides` matches the economy rate
    computed by treating `wickets` as runs conceded.
    """
    numeric_columns = {name: to_double(name) for name in ("overs", "wickets", "wides")}
    overs, wickets, wides = map(F.col, numeric_columns)
    is_eligible = (
        (F.col("verdict") == "record")
        & all_not_null(numeric_columns)
        & (overs >= 1)
        & (wickets > 0)
    )
    economy = F.try_divide(BALLS_PER_OVER * wickets, legal_balls(overs))
    n_checked = F.count_if(is_eligible)
    n_economy = F.count_if(is_eligible & (F.abs(wides - economy) < ECONOMY_TOLERANCE))
    is_declared_shifted = F.bool_or(F.col("layout").eqNullSafe(SHIFTED_LAYOUT))
    mismatch = (n_checked > 0) & ((2 * n_economy > n_checked) != is_declared_shifted)
    return (
        _parse_tab_lines(csv_files, "bowling_data")
        .withColumns(numeric_columns)
        .groupBy("file_id")
        .agg(
            *alias_columns(n_checked=n_checked, n_economy=n_economy, mismatch=mismatch)
        )
    )
