"""Definitions of the two page ingestion jobs: their source pages and target tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import whole
from creaseline.operators.pages import commentary, matches, scorecards
from creaseline.operators.pages.fixtures import attach_round
from creaseline.runtime import stage
from creaseline.schemas import TABLES
from creaseline.sources.runs import MatchLedger, MatchRows
from creaseline.sources.warehouse import Warehouse

# `row_id` is the snapshot id followed by this many bits for the row's position on the page.
_ROW_POSITION_BITS = 20


class ParsedPages(NamedTuple):
    """The headers (`heads`) of all of a job's snapshots and `bodies` of the latest usable ones."""

    heads: DataFrame
    bodies: DataFrame

    def stored(self) -> "ParsedPages":
        """Return a copy with the bodies staged, so multiple consumers share one parse."""
        return self._replace(bodies=stage(self.bodies))


@dataclass(frozen=True)
class MatchTableSpec:
    """Specification for extracting one of the four match tables from parsed pages.

    `place` is the column holding each row's position on its page. A run reports its row count as
    the metric `counted_as`. `summed` is an optional (column, metric name) pair reported as a sum.
    """

    name: str
    pick_innings: Callable[[ParsedPages], DataFrame]
    to_rows: Callable[[DataFrame], DataFrame]
    place: str
    counted_as: str
    summed: tuple[str, str] | None = None

    def extract(
        self, parsed: ParsedPages, fixtures: DataFrame | None = None
    ) -> DataFrame:
        """Extract rows from the latest usable snapshots.

        If `fixtures` is given, keep only the matches it lists and attach their round.
        """
        innings = self.pick_innings(parsed)
        return self.to_rows(
            innings if fixtures is None else attach_round(innings, fixtures)
        )

    def stored_in(self, warehouse: Warehouse) -> MatchRows:
        """Return the target table in the given warehouse."""
        return MatchRows(warehouse, self.name)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Select the target columns, adding a deterministic `row_id` in arrival order."""
        row_id = F.shiftleft("snapshot_id", _ROW_POSITION_BITS) + F.col(self.place)
        return df.withColumn("row_id", row_id).select(*TABLES[self.name], "match_url")

    def control_totals(self) -> dict[str, Column]:
        """Return the aggregate expressions that report what a run ingested into this table."""
        totals = {self.counted_as: F.count("*")}
        if self.summed:
            column, metric_name = self.summed
            totals[metric_name] = F.sum(whole(column))
        return totals


@dataclass(frozen=True)
class PageJob:
    """An ingestion job. `name` is both its ledger identifier and the page kind it reads."""

    name: str
    read_body: Callable[[DataFrame], DataFrame]
    tables: tuple[MatchTableSpec, ...] = ()

    def parse(self, pages: DataFrame) -> ParsedPages:
        """Validate the job's snapshots by header and parse the latest usable bodies."""
        job_pages = pages.filter(F.col("kind") == self.name)
        headers = stage(matches.parse_match_pages(job_pages, self.name).drop("markup"))
        return ParsedPages(
            headers, matches.parse_latest_bodies(job_pages, headers, self.read_body)
        )

    def ledger(self, warehouse: Warehouse) -> MatchLedger:
        """Return this job's ledger."""
        return MatchLedger.of(warehouse, self.name)


SCORES = MatchTableSpec(
    "scores",
    lambda parsed: matches.get_latest_listed_innings(matches.usable(parsed.heads)),
    matches.score_rows,
    place="innings_seq",
    counted_as="score_rows",
)
OVERS = MatchTableSpec(
    "overs",
    lambda parsed: parsed.bodies,
    commentary.over_rows,
    place="block_seq",
    counted_as="over_rows",
    summed=("runs", "over_runs"),
)
BATTING = MatchTableSpec(
    "batting_data",
    lambda parsed: parsed.bodies,
    scorecards.batting_rows,
    place="row_seq",
    counted_as="batting_rows",
    summed=("runs", "batting_runs"),
)
BOWLING = MatchTableSpec(
    "bowling_data",
    lambda parsed: parsed.bodies,
    scorecards.bowling_rows,
    place="row_seq",
    counted_as="bowling_rows",
    summed=("wickets", "bowling_wickets"),
)

OVERS_JOB = PageJob(matches.BALL_BY_BALL, commentary.read_overs, (SCORES, OVERS))
SCORECARD_JOB = PageJob(matches.SCORECARD, scorecards.read_cards, (BATTING, BOWLING))
JOBS = {job.name: job for job in (OVERS_JOB, SCORECARD_JOB)}


def extract_commentary(pages: DataFrame) -> DataFrame:
    """Extract the rendered text of every over summary and message in completed matches."""
    parsed = PageJob(matches.BALL_BY_BALL, commentary.read_commentary).parse(pages)
    return commentary.commentary_rows(parsed.bodies)
