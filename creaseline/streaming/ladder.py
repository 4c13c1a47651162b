"""Keep the ladder up to date from standings pages that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.pages.captures import (
    RECENCY_ORDER,
    parse_captures,
    filter_captures_with_html,
)
from creaseline.operators.pages.standings import ladder_entries, ladder_rows
from creaseline.schemas import TABLES, to_ddl
from creaseline.sources.warehouse import Warehouse
from creaseline.streaming.feed import ChangeLog, Feed, get_stream_warehouse

_TEAM_SCHEMA = {
    name: kind for name, kind in TABLES["ladder"].items() if name != "grade"
}
_SNAPSHOT_SCHEMA = {
    "snapshot_id": "bigint",
    "grade": "string",
    "entries": f"array<struct<{to_ddl(_TEAM_SCHEMA)}>>",
}


def _ladder_change_log(warehouse: Warehouse) -> ChangeLog:
    """Return the change log, keyed by URL so that a newer capture replaces all teams at once."""
    return ChangeLog(
        get_stream_warehouse(warehouse, "ladder"),
        {"url": "string", **_SNAPSHOT_SCHEMA},
        ["url"],
    )


def read_live_ladder(warehouse: Warehouse) -> DataFrame:
    """Return the team standings from the latest capture of each URL."""
    return ladder_rows(_ladder_change_log(warehouse).current())


def stream_ladder(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Process the feed's new ladder pages and return `read_live_ladder`."""
    pages = filter_captures_with_html(
        feed.read(warehouse.spark, TABLES["page_snapshots"]), "ladder"
    )
    latest_snapshot = F.max_by(
        F.struct(*_SNAPSHOT_SCHEMA), F.struct(*RECENCY_ORDER)
    ).alias("newest")
    ladders = (
        parse_captures(pages, ladder_entries()).groupBy("url").agg(latest_snapshot)
    )
    _ladder_change_log(warehouse).follow(feed, ladders.select("url", "newest.*"))
    return read_live_ladder(warehouse)
