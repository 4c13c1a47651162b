"""Match results, updated incrementally as innings totals arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.results import team_totals, with_result
from creaseline.schemas import MATCH_COLUMNS, TABLES, TEAM_KEY
from creaseline.sources.warehouse import Warehouse
from creaseline.streaming.feed import ChangeLog, Feed, get_stream_warehouse

_TEAM_TOTAL_SCHEMA = {**MATCH_COLUMNS, "team": "string", "score_total": "bigint"}


def _totals_change_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(
        get_stream_warehouse(warehouse, "results"), _TEAM_TOTAL_SCHEMA, TEAM_KEY
    )


def read_live_results(warehouse: Warehouse) -> DataFrame:
    """Return `match_labels` for all innings totals so far, excluding currently tied matches."""
    return with_result(
        _totals_change_log(warehouse).current().select(*_TEAM_TOTAL_SCHEMA)
    ).filter(F.isnotnull("won"))


def stream_results(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Ingest new innings totals, deduplicated by `row_id`, and return `read_live_results`."""
    scores_df = feed.read(warehouse.spark, TABLES["scores"]).dropDuplicates(["row_id"])
    _totals_change_log(warehouse).follow(feed, team_totals(scores_df))
    return read_live_results(warehouse)
