"""Extract season leaderboards and ladders from their latest page captures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import let, record
from creaseline.functions.markup import Element, find, find_all, find_text, find_texts
from creaseline.operators.pages import selectors as site
from creaseline.operators.pages.captures import (
    explode_with_position,
    page_markup,
    parse_latest_captures,
    cast_cells,
)
from creaseline.schemas import LEADERBOARDS, TABLES

LEADERBOARD_COLUMNS = {
    "rank": "int",
    "player": "string",
    "club": "string",
    "grade": "string",
    "total": "int",
    "avg": "double",
}


def _parse_table_entries(
    row: Element,
    header: Element,
    header_fields: list[Element],
    cell: Element,
    schema: Mapping[str, str],
) -> Column:
    """Parse table rows that have a header cell, reading header fields and then data cells."""
    page_schema = {name: dtype for name, dtype in schema.items() if name != "grade"}

    def extract_cells(markup: Column) -> Column:
        def prepend_header(header_markup: Column) -> Column:
            header_texts = F.array(
                *(find_text(header_markup, field) for field in header_fields)
            )
            return F.when(
                header_markup.isNotNull(),
                F.concat(header_texts, find_texts(markup, cell)),
            )

        return let(find(markup, header), prepend_header)

    rows = F.filter(
        F.transform(find_all(page_markup(), row), extract_cells),
        lambda cells: cells.isNotNull(),
    )
    return F.transform(rows, lambda cells: record(**cast_cells(cells, page_schema)))


def extract_leaderboards(pages: DataFrame) -> DataFrame:
    """Extract player rows from the latest batting and bowling statistics pages, in page order."""
    header_fields = [site.PLAYER_INDEX, site.PLAYER_NAME, site.PLAYER_CLUB]
    entries = _parse_table_entries(
        site.LEADERBOARD_ROW,
        site.PLAYER_CELL,
        header_fields,
        site.LEADERBOARD_CELL,
        LEADERBOARD_COLUMNS,
    )
    kinds = [f"{category}_stats" for category in LEADERBOARDS]
    leaderboards = parse_latest_captures(pages, kinds, entries)
    category = F.substring_index("kind", "_", 1).alias("category")
    exploded_df = explode_with_position(leaderboards, "entries", "row_seq")
    return exploded_df.select("url", category, "row_seq", *LEADERBOARD_COLUMNS)


def ladder_entries() -> Column:
    """Parse the team entries on a captured ladder page."""
    header_fields = [site.LADDER_INDEX, site.LADDER_NAME]
    return _parse_table_entries(
        site.LADDER_ROW,
        site.LADDER_TEAM_CELL,
        header_fields,
        site.LADDER_CELL,
        TABLES["ladder"],
    )


def ladder_rows(ladders: DataFrame) -> DataFrame:
    """Explode each parsed ladder into one row per team, keeping the source `snapshot_id`."""
    exploded_df = explode_with_position(ladders, "entries", "row_seq")
    return exploded_df.select("url", "row_seq", "snapshot_id", *TABLES["ladder"])


def extract_ladder(pages: DataFrame) -> DataFrame:
    """Extract team rows from the latest ladder pages, in page order."""
    return ladder_rows(parse_latest_captures(pages, ["ladder"], ladder_entries())).drop(
        "snapshot_id"
    )
