"""Streams reach the same final state regardless of arrival order, batch boundaries and restarts."""

import os
import random

import pytest
from creaseline.plans.page_jobs import OVERS_JOB, SCORECARD_JOB
from creaseline.queries import streams_sql
from creaseline.runtime import map_concurrently
from creaseline.sources.runs import read_ledger
from creaseline.streaming import feed as feeds
from creaseline.streaming.innings import stream_innings
from creaseline.streaming.ladder import stream_ladder
from creaseline.streaming.match_pages import MatchPageStream
from creaseline.streaming.results import stream_results
from tests.support import made_up_pages as site
from tests.support.rows import (
    assert_same_rows,
    collect_column,
    read_rows,
    collect_rows,
    run_sql,
    write_rows,
)
from tests.support.scans import rows_read
from tests.support.stops import fail_before_write


@pytest.fixture
def feed(tmp_path):
    return feeds.Feed(str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def deliver(feed):
    """Return a function that writes each list of rows to a feed file with an increasing mtime."""
    mtimes = iter(range(1_700_000_000, 1_800_000_000, 60))

    def write_batches(table_name, *batches):
        for rows, mtime in zip(batches, mtimes):
            path = f"{feed.path}/{mtime}.parquet"
            write_rows(path, table_name, rows)
            os.utime(path, (mtime, mtime))

    return write_batches


def test_innings_state_handles_late_and_duplicate_balls(
    tiny_season, feed, deliver, warehouse
):
    balls = read_rows(tiny_season, "balls")
    rng = random.Random(1)
    batches = [[], [], [], []]
    for ball in balls:
        for batch in rng.sample(batches, rng.choice([1, 1, 2])):
            batch.append(ball)
    deliver("balls", *batches[:2])
    stream_innings(feed, warehouse)
    deliver("balls", *batches[2:], [])
    with fail_before_write("innings/changes"):
        stream_innings(feed, warehouse)
    expected = run_sql(streams_sql.STREAM_INNINGS_STATE, balls=balls)
    assert_same_rows(stream_innings(feed, warehouse), expected)


def test_batch_with_very_late_ball_does_not_rescan_history(
    spark, feed, deliver, warehouse
):
    def make_ball(seq):
        key = {
            "round": 1,
            "grade": "1st",
            "matchup": f"m{seq // 1000}",
            "current_batting": "A",
        }
        return {"ball_seq": seq, **key, "runs": 1, "wicket_flag": int(seq == 500)}

    balls = [make_ball(seq) for seq in range(210_100) if seq != 500]
    deliver(
        "balls", *(balls[start : start + 30_000] for start in range(0, 210_000, 30_000))
    )
    stream_innings(feed, warehouse)
    deliver("balls", [*balls[210_000:], make_ball(500), make_ball(499)])
    assert rows_read(spark, lambda: stream_innings(feed, warehouse)) < 200
    expected = run_sql(streams_sql.STREAM_INNINGS_STATE, balls=[*balls, make_ball(500)])
    assert_same_rows(stream_innings(feed, warehouse), expected)


def test_results_are_inserted_updated_and_deleted(
    feed, deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(feeds, "SNAPSHOT_EVERY", 2)

    def process_scores(*scores):
        match_key = {"round": 1, "grade": "1st", "matchup": "m"}
        columns = ("row_id", "batting_team", "total_runs")
        deliver(
            "scores", [{**match_key, **dict(zip(columns, score))} for score in scores]
        )
        results_df = stream_results(feed, warehouse)
        return sorted(results_df.select("team", "score_total", "won").collect())

    assert process_scores((1, "1st A", 100)) == []
    assert process_scores((4, "1st B", 90), (1, "1st A", 100)) == [
        ("A", 100, 1),
        ("B", 90, 0),
    ]
    assert process_scores((3, "2nd B", 30), (3, "2nd B", 30)) == [
        ("A", 100, 0),
        ("B", 120, 1),
    ]
    assert process_scores((2, "2nd A", 20)) == []


def test_late_stale_ladder_does_not_overwrite_latest_snapshot(feed, deliver, warehouse):
    def make_snapshot(snapshot_id, url, hour, *teams):
        html = "".join(site.ladder_row(1, team) for team in teams)
        return site.capture(snapshot_id, url, "ladder", html, hour=hour)

    deliver(
        "page_snapshots",
        [
            make_snapshot(1, "a", 5, "A1", "A2"),
            make_snapshot(2, "b", 5, "B1"),
            make_snapshot(3, "c", 5, "C1"),
        ],
        [make_snapshot(4, "a", 5, "A3"), make_snapshot(5, "c", 6)],
        [make_snapshot(6, "a", 4, "Old"), site.capture(7, "b", "ladder", None, hour=9)],
    )
    ladders_df = stream_ladder(feed, warehouse)
    assert sorted(ladders_df.select("snapshot_id", "team").collect()) == [
        (2, "B1"),
        (4, "A3"),
    ]


def make_fixtures_snapshot(snapshot_id, heading, urls):
    return site.capture(
        snapshot_id, "g", "fixtures", site.section(heading, *map(site.match_card, urls))
    )


def innings(snapshot_id, url, innings_seq, runs, kind="ball_by_ball"):
    scorecards = site.scorecard(["Roe", "b: Poe", runs]) + site.scorecard(
        ["Poe", 1, 0, runs, 1]
    )
    html = site.match_page(site.over("Over 1", runs) + scorecards)
    return site.capture(snapshot_id, url, kind, html, innings_seq)


def test_each_innings_is_ingested_exactly_once_after_match_is_listed(
    table, feed, deliver, warehouse
):
    prior_ledger_df = table(
        "match_ledger", {"job": "ball_by_ball", "match_url": "done", "batch_id": 7}
    )
    stream = MatchPageStream(OVERS_JOB, warehouse, prior_ledger_df)
    failed_page = site.capture(1, "a", "ball_by_ball", None, 1)
    deliver(
        "page_snapshots", [failed_page, innings(2, "a", 1, 5), innings(3, "done", 1, 1)]
    )
    assert stream.run(feed).isEmpty()

    deliver(
        "page_snapshots",
        [innings(4, "a", 1, 99), make_fixtures_snapshot(5, "Round 2", ["a", "done"])],
        [
            innings(6, "a", 2, 7),
            innings(7, "a", 1, 99),
            make_fixtures_snapshot(8, "Round 3", ["a", "done"]),
        ],
    )
    with fail_before_write("match_ledger/ball_by_ball"):
        stream.run(feed)
    report_df = stream.run(feed).select(
        "snapshot_id", "round", "total_runs", "over_runs"
    )
    assert sorted(report_df.collect()) == [(2, 3, 180, 5), (6, 3, 143, 7)]
    scores_df, overs_df = (
        spec.stored_in(warehouse).read().orderBy("row_id") for spec in OVERS_JOB.tables
    )
    assert overs_df.select("round", "runs").collect() == [(3, 5), (3, 7)]
    assert collect_column(scores_df, "batting_team") == ["AAA", "BBB"]
    assert collect_column(read_ledger(warehouse), "match_url") == ["a"]
    assert collect_column(stream.home.table("failed_pages").read(), "reason") == [
        "no_html"
    ]


@pytest.mark.parametrize("job", [OVERS_JOB, SCORECARD_JOB], ids=lambda job: job.name)
def test_incremental_run_with_restart_matches_single_batch(
    job, feed, deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(feeds, "SNAPSHOT_EVERY", 2)
    urls = ["moved", "dropped", "back"]
    first_innings = [innings(i, url, 1, i, job.name) for i, url in enumerate(urls, 2)]
    batch_warehouse = warehouse.within("at_once")
    incremental_warehouse = warehouse.within("stepwise")
    stream = MatchPageStream(job, incremental_warehouse)

    def process_pages(*pages):
        deliver("page_snapshots", pages)
        return sorted(
            stream.run(feed).select("match_url", "round").distinct().collect()
        )

    assert (
        len(process_pages(make_fixtures_snapshot(1, "Round 2", urls), *first_innings))
        == 3
    )
    with fail_before_write(job.tables[1].name):
        process_pages(
            make_fixtures_snapshot(5, "Round 3", ["moved"]),
            innings(6, "moved", 2, 9, job.name),
        )
    last_batch = make_fixtures_snapshot(7, "Round 3", ["moved", "back"]), innings(
        8, "back", 1, 99, job.name
    )
    assert process_pages(*last_batch) == [("back", 3), ("moved", 3)]
    MatchPageStream(job, batch_warehouse).run(feeds.Feed(feed.path))

    for spec in job.tables:
        stored_df = spec.stored_in(incremental_warehouse).read().drop("run_no")
        assert_same_rows(
            stored_df, collect_rows(spec.stored_in(batch_warehouse).read())
        )
        ordered_rows = (
            stored_df.orderBy("row_id")
            .select("match_url", "innings_seq", "round")
            .collect()
        )
        assert ordered_rows == [("moved", 1, 3), ("back", 1, 3), ("moved", 2, 3)]
    for target_warehouse in (batch_warehouse, incremental_warehouse):
        assert collect_column(
            read_ledger(target_warehouse), "match_url", "match_url"
        ) == ["back", "moved"]


def test_concurrent_page_streams_preserve_all_ledger_entries(feed, deliver, warehouse):
    jobs = (OVERS_JOB, SCORECARD_JOB)
    urls = ["a", "b"]
    deliver("page_snapshots", [make_fixtures_snapshot(1, "Round 2", urls)])
    for i, url in enumerate(urls, 1):
        pages = [
            innings(10 * i + job_idx, url, 1, 5, job.name)
            for job_idx, job in enumerate(jobs)
        ]
        deliver("page_snapshots", pages)
    reports = map_concurrently(
        lambda job: MatchPageStream(job, warehouse).run(feed), jobs
    )
    assert [report_df.count() for report_df in reports] == [2, 2]
    entries = read_ledger(warehouse).select("job", "match_url").collect()
    assert sorted(entries) == [(job.name, url) for job in jobs for url in urls]


def test_failed_polling_stream_leaves_no_active_queries(
    spark, feed, deliver, warehouse
):
    deliver(
        "page_snapshots",
        [make_fixtures_snapshot(1, "Round 2", ["a"]), innings(2, "a", 1, 5)],
    )
    with fail_before_write("overs"):
        MatchPageStream(OVERS_JOB, warehouse).run(
            feeds.Feed(feed.path, interval="1 second")
        )
    assert not spark.streams.active
    assert collect_column(
        MatchPageStream(OVERS_JOB, warehouse).run(feed), "over_runs"
    ) == [5]


def count_state_rows(warehouse):
    return (
        warehouse.spark.read.format("statestore")
        .load(f"{warehouse.root}/checkpoint")
        .count()
    )


def test_ball_and_innings_state_has_one_row_per_bucket(
    feed, deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(feeds, "STATE_BUCKETS", 5, raising=False)
    rng = random.Random(2)

    def make_ball(seq):
        key = {
            "round": 1,
            "grade": "1st",
            "matchup": f"m{seq % 50}",
            "current_batting": "Ä",
        }
        outcome = {
            "runs": rng.choice([None, 1, 4]),
            "wicket_flag": rng.choice([0, 0, 1, 2]),
        }
        return {"ball_seq": seq, "over_num": rng.randrange(40), **key, **outcome}

    sparse_seqs = [
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    balls = [make_ball(seq) for seq in (*sparse_seqs, *range(0, 100_000, 25))]
    batches = [rng.choices(balls, k=3000), balls, balls[:9]]
    for batch in batches:
        deliver("balls", batch)
        innings_df = stream_innings(feed, warehouse)
    assert_same_rows(innings_df, run_sql(streams_sql.STREAM_INNINGS_STATE, balls=balls))
    stream_warehouse = feeds.get_stream_warehouse(warehouse, "innings")
    assert (
        count_state_rows(stream_warehouse)
        == count_state_rows(stream_warehouse.within("seen"))
        == 5
    )


def assert_state_rows_equal_bucket_count(job, feed, deliver, warehouse):
    urls = [f"m{i}" for i in range(60)]
    stream = MatchPageStream(job, warehouse)
    pages = [innings(i, url, 1, i, job.name) for i, url in enumerate(urls[:20], 2)]
    failed_pages = [
        site.capture(snapshot_id, "m0", job.name, None, 1)
        for snapshot_id in (30, 30, 31)
    ]
    deliver(
        "page_snapshots",
        [make_fixtures_snapshot(1, "Round 2", urls), *pages, *failed_pages],
    )
    report_df = stream.run(feed).select("snapshot_id", "match_url")
    assert sorted(report_df.collect()) == list(enumerate(urls[:20], 2))
    assert sorted(
        collect_column(stream.home.table("failed_pages").read(), "snapshot_id")
    ) == [30, 31]
    assert count_state_rows(stream.home) == feeds.STATE_BUCKETS


def test_scorecard_state_has_one_row_per_bucket(feed, deliver, warehouse, monkeypatch):
    monkeypatch.setattr(feeds, "STATE_BUCKETS", 3, raising=False)
    assert_state_rows_equal_bucket_count(SCORECARD_JOB, feed, deliver, warehouse)


def test_ball_by_ball_page_state_has_one_row_per_bucket(
    feed, deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(feeds, "STATE_BUCKETS", 1, raising=False)
    assert_state_rows_equal_bucket_count(OVERS_JOB, feed, deliver, warehouse)
