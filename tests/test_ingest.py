"""Test batch ingestion across runs: incremental loads, failures, forced runs and rebuilds."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from creaseline.operators.pages import fixtures
from creaseline.plans.page_jobs import OVERS, OVERS_JOB
from creaseline.sources.tables import read_table
from tests.support import made_up_pages as site
from tests.support.rows import collect_column

FIXTURES_SNAPSHOT = site.capture(
    1, "grade", "fixtures", site.section("Round 4", *map(site.match_card, "abcd"))
)


def played(snapshot_id, url, runs):
    html = site.match_page(site.over("Over 1", runs, summary="Bowler: A Roe."))
    return site.capture(snapshot_id, url, "ball_by_ball", html, innings_seq=1)


def read_stored_overs(warehouse):
    return sorted(
        OVERS.stored_in(warehouse).read().select("match_url", "round", "runs").collect()
    )


def make_fixtures_snapshot(snapshot_id, url, heading, match_urls):
    html = site.section(heading, *map(site.match_card, match_urls))
    return site.capture(snapshot_id, url, "fixtures", html)


def get_capture_timestamps(*snapshot_ids):
    return [played(snapshot_id, "a", 0)["captured_at"] for snapshot_id in snapshot_ids]


def test_superseded_snapshot_bodies_are_not_parsed(table):
    def read_body_or_fail(snapshots):
        is_superseded = F.col("markup").contains("superseded")
        checked_markup = F.when(is_superseded, F.raise_error("parsed")).otherwise(
            F.col("markup")
        )
        return OVERS_JOB.read_body(snapshots.withColumn("markup", checked_markup))

    job = replace(OVERS_JOB, read_body=read_body_or_fail)
    old = [played(i, "a", "superseded") for i in (1, 2)]
    new = [played(3, "a", 7)] * 2
    assert collect_column(
        OVERS.extract(job.parse(table("page_snapshots", *old, *new))), "runs"
    ) == [7]
    with pytest.raises(Exception, match="parsed"):
        OVERS.extract(job.parse(table("page_snapshots", *old))).collect()
