"""Queries that replay a full table through a streaming job and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.page_jobs import OVERS_JOB, SCORECARD_JOB, PageJob
from creaseline.sources.tables import read_table
from creaseline.sources.warehouse import Warehouse
from creaseline.streaming import innings, ladder, results
from creaseline.streaming.feed import Feed
from creaseline.streaming.match_pages import MatchPageStream


def _stream_pages(job: PageJob, spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_table(spark, data_dir, "match_ledger", missing_ok=True)
    stream = MatchPageStream(job, Warehouse.scratch(spark), ledger)
    return stream.run(Feed.of_table(data_dir, "page_snapshots"))


def stream_overs_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ball-by-ball pages and return each innings from its first valid snapshot."""
    return _stream_pages(OVERS_JOB, spark, data_dir)


def stream_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scorecard pages and return each innings from its first valid snapshot."""
    return _stream_pages(SCORECARD_JOB, spark, data_dir)


def stream_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ladder pages and return the current standings with each row's source snapshot."""
    return ladder.stream_ladder(
        Feed.of_table(data_dir, "page_snapshots"), Warehouse.scratch(spark)
    )


def stream_innings_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries and return each innings' score, wickets and current partnership."""
    return innings.stream_innings(
        Feed.of_table(data_dir, "balls"), Warehouse.scratch(spark)
    )


def stream_match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream innings totals and return the current match results."""
    return results.stream_results(
        Feed.of_table(data_dir, "scores"), Warehouse.scratch(spark)
    )
