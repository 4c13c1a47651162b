"""Queries over page snapshots: extraction, the match ledger and ingestion jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import ledger as ledgers
from creaseline.operators.pages import fixtures, matches
from creaseline.plans import ingest, page_jobs
from creaseline.plans.page_jobs import OVERS_JOB, SCORECARD_JOB, MatchTableSpec, PageJob
from creaseline.schemas import csv_columns
from creaseline.sources.tables import read_table
from creaseline.sources.warehouse import Warehouse

# Cutoff timestamps for the two mid-season incremental loads.
SEASON_CUTOFFS = (datetime(2024, 11, 15, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_ledger", missing_ok=True)


def _page_columns(table_spec: MatchTableSpec) -> list[str]:
    """List the page position columns, then the table's columns except `round`, which pages lack."""
    position_columns = dict.fromkeys(["match_url", "innings_seq", table_spec.place])
    return [
        *position_columns,
        *(name for name in csv_columns(table_spec.name) if name != "round"),
    ]


def _run_ingest(job: PageJob, spark: SparkSession, data_dir: str) -> DataFrame:
    pages_df = _read_pages(spark, data_dir)
    ledger_df = _read_ledger(spark, data_dir)
    return ingest.ingest(job, pages_df, Warehouse.scratch(spark), ledger_df)


def extract_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract matches and their rounds from the latest fixture pages."""
    return fixtures.extract_fixtures(_read_pages(spark, data_dir))


def pending_matches(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Return the fixtures that each ingestion job has not yet processed."""
    fixtures_df = extract_fixtures(spark, data_dir)
    return ledgers.pending_matches(fixtures_df, _read_ledger(spark, data_dir), force)


def match_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion status, parse status and grade of each captured match page."""
    return matches.match_page_status(_read_pages(spark, data_dir))


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match pages that ingestion would reject, with the rejection reason."""
    return ledgers.rejected_pages(
        match_page_status(spark, data_dir), extract_fixtures(spark, data_dir)
    )


def extract_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the innings toggles from each valid match page, with matchup and opposition."""
    return matches.extract_innings(_read_pages(spark, data_dir))


def extract_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one innings total per innings toggle for each completed match."""
    scores_df = page_jobs.SCORES.extract(OVERS_JOB.parse(_read_pages(spark, data_dir)))
    return scores_df.select(*_page_columns(page_jobs.SCORES), "declared_in_text")


def extract_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per over from the captured innings of completed matches."""
    overs_df = page_jobs.OVERS.extract(OVERS_JOB.parse(_read_pages(spark, data_dir)))
    return overs_df.select(_page_columns(page_jobs.OVERS)).drop("bowler_for_row")


def attribute_over_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each over's bowler and the attribution source (over summary or commentary)."""
    overs_df = page_jobs.OVERS.extract(OVERS_JOB.parse(_read_pages(spark, data_dir)))
    return overs_df.selectExpr(
        "match_url",
        "innings_seq",
        "block_seq",
        "bowler_for_row bowler",
        "bowler_source source",
    )


def match_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rendered text of over summaries and commentary for completed matches."""
    return page_jobs.extract_commentary(_read_pages(spark, data_dir))


def extract_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per batter and innings from the scorecards of completed matches."""
    batting_df = page_jobs.BATTING.extract(
        SCORECARD_JOB.parse(_read_pages(spark, data_dir))
    )
    return batting_df.select(_page_columns(page_jobs.BATTING))


def extract_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per bowler and innings from the scorecards of completed matches."""
    bowling_df = page_jobs.BOWLING.extract(
        SCORECARD_JOB.parse(_read_pages(spark, data_dir))
    )
    return bowling_df.select(_page_columns(page_jobs.BOWLING))


def merge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly completed matches into the ledger and return the result."""
    pages_df = _read_pages(spark, data_dir)
    ledger_df = _read_ledger(spark, data_dir)
    return ingest.merge_ledger(pages_df, Warehouse.scratch(spark), ledger_df)


def ingest_overs_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest ball-by-ball pages and return the ingestion outcome per fixture."""
    return _run_ingest(OVERS_JOB, spark, data_dir)


def ingest_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest scorecard pages and return the ingestion outcome per fixture."""
    return _run_ingest(SCORECARD_JOB, spark, data_dir)


def ingest_season_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs concurrently over the season; report both ledgers and rows stored per match."""
    pages_df = _read_pages(spark, data_dir)
    ledger_df = _read_ledger(spark, data_dir)
    return ingest.ingest_side_by_side(
        pages_df, Warehouse.scratch(spark), ledger_df, SEASON_CUTOFFS
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match and row counts by outcome for a ball-by-ball ingestion run."""
    return ingest.run_summary(_run_ingest(OVERS_JOB, spark, data_dir))


def refresh_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the batting and bowling leaderboards from the latest page snapshots."""
    return ingest.refresh_leaderboards(
        _read_pages(spark, data_dir), Warehouse.scratch(spark)
    )


def refresh_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ladder with the standings from each grade's latest page snapshot."""
    return ingest.refresh_ladder(_read_pages(spark, data_dir), Warehouse.scratch(spark))


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven tables from the stored page snapshots and return each table's size."""
    return ingest.rebuild(_read_pages(spark, data_dir), Warehouse.scratch(spark))


def features_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the win predictor's feature matrix directly from page snapshots."""
    return ingest.build_features(_read_pages(spark, data_dir), Warehouse.scratch(spark))
