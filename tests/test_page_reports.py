"""Tests that page reports match a reference HTML parser, including on edge-case markup."""

from collections import Counter, defaultdict

import pytest

from creaseline.queries import matches_sql, pages, streams
from tests.support.rows import assert_same_rows, read_rows, run_sql
from tests.support.slow_pages import (
    ReferenceSiteParser,
    parse_batting,
    parse_bowling,
    parse_overs,
    parse_score,
    total,
)

JOBS = ("ball_by_ball", "scorecard")


@pytest.fixture(scope="module")
def site(rough_season):
    return ReferenceSiteParser(
        *(read_rows(rough_season, name) for name in ("page_snapshots", "match_ledger"))
    )


@pytest.fixture
def check(spark, rough_season):
    def assert_report_matches(report, expected):
        expected = list(expected)
        assert expected
        assert_same_rows(report(spark, rough_season), expected)

    return assert_report_matches


def test_fixtures(check, site):
    check(pages.extract_fixtures, site.fixtures.values())


def test_pending_matches(check, site):
    candidates = (
        {**fixture, "job": job} for fixture in site.fixtures.values() for job in JOBS
    )
    pending = (
        row for row in candidates if (row["job"], row["match_url"]) not in site.done
    )
    check(pages.pending_matches, pending)


def test_page_status(check, site):
    check(pages.match_page_status, site.statuses)


def test_rejected_pages(check, site):
    def get_reason(page):
        if page["status"] in ("no_html", "no_innings"):
            return page["status"]
        return None if page["url"] in site.fixtures else "unlisted"

    check(
        pages.rejected_pages,
        (
            dict(page, reason=get_reason(page))
            for page in site.statuses
            if get_reason(page)
        ),
    )


def test_commentary(check, site):
    check(pages.match_commentary, site.commentary)


def test_incremental_season_ingest_for_both_jobs(check, site, rough_season):
    initial_entry = {
        "run_no": 0,
        "round": None,
        "outcome": "skipped",
        "n_rows": 0,
        "runs": 0,
    }
    entries = dict.fromkeys(site.done, initial_entry)
    snapshots = read_rows(rough_season, "page_snapshots")
    snapshots_by_cutoff = (
        [row for row in snapshots if row["captured_at"] < cutoff]
        for cutoff in pages.SEASON_CUTOFFS
    )
    for run_no, parser in enumerate(
        [*map(ReferenceSiteParser, snapshots_by_cutoff), site], 1
    ):
        for job, table_names in zip(
            JOBS, (("overs", "scores"), ("batting_data", "bowling_data"))
        ):
            for url, outcome in parser.outcomes(job).items():
                if outcome in ("extracted", "abandoned") and (job, url) not in entries:
                    scoring_rows, other_rows = (
                        [r for r in parser.tables[n] if r["url"] == url]
                        for n in table_names
                    )
                    totals = len(scoring_rows) + len(other_rows), total(
                        scoring_rows, "runs"
                    )
                    values = run_no, parser.fixtures[url]["round"], outcome, *totals
                    entries[job, url] = dict(zip(initial_entry, values))
    assert {entry["run_no"] for entry in entries.values()} == {0, 1, 2, 3}
    expected = (
        {"job": job, "match_url": url, **entry} for (job, url), entry in entries.items()
    )
    check(pages.ingest_season_side_by_side, expected)


def test_innings(check, site):
    toggles = (
        {**page, **toggle} for page in site.usable(*JOBS) for toggle in page["toggles"]
    )
    check(pages.extract_innings, toggles)


@pytest.mark.parametrize(
    ("report", "name"),
    [
        (pages.extract_scores, "scores"),
        (pages.extract_overs, "overs"),
        (pages.attribute_over_bowlers, "overs"),
        (pages.extract_batting, "batting_data"),
        (pages.extract_bowling, "bowling_data"),
    ],
)
def test_match_tables(check, site, report, name):
    check(report, site.tables[name])


def test_leaderboards(check, site):
    check(pages.refresh_leaderboards, site.leaderboards)


@pytest.mark.parametrize("report", [pages.refresh_ladder, streams.stream_ladder])
def test_ladder(check, site, report):
    check(report, site.ladder)


def test_merged_ledger(check, site):
    newest_first = sorted(site.ledger, key=lambda entry: -entry["batch_id"])
    deduplicated = {
        (entry["job"], entry["match_url"]): {**entry, "is_new": False}
        for entry in newest_first
    }
    new_entries = [
        {
            "job": job,
            "match_url": url,
            "batch_id": newest_first[0]["batch_id"] + 1,
            "is_new": True,
        }
        for job in JOBS
        for url, outcome in site.outcomes(job).items()
        if outcome in ("extracted", "abandoned")
    ]
    check(pages.merge_ledger, [*deduplicated.values(), *new_entries])


def _run_report(site, job, *table_names):
    """Yield each listed match with its ingest outcome and its new rows in each table."""
    rows = {name: defaultdict(list) for name in table_names}
    for name in table_names:
        for row in site.listed(site.tables[name], job):
            rows[name][row["url"]].append(row)
    for url, outcome in site.outcomes(job).items():
        yield {**site.fixtures[url], "outcome": outcome}, *(
            rows[name][url] for name in table_names
        )


def test_overs_ingest(check, site):
    expected = (
        dict(
            match,
            score_rows=len(scores),
            over_rows=len(overs),
            over_runs=total(overs, "runs"),
        )
        for match, scores, overs in _run_report(site, "ball_by_ball", "scores", "overs")
    )
    check(pages.ingest_overs_and_scores, expected)


def _get_scorecard_totals(batting, bowling):
    return {
        "batting_rows": len(batting),
        "bowling_rows": len(bowling),
        "batting_runs": total(batting, "runs"),
        "bowling_wickets": total(bowling, "wickets"),
    }


def test_scorecard_ingest(check, site):
    report = _run_report(site, "scorecard", "batting_data", "bowling_data")
    check(
        pages.ingest_scorecards,
        ({**match, **_get_scorecard_totals(*cards)} for match, *cards in report),
    )


def test_run_summary(spark, rough_season, site):
    summary = pages.ingest_run_summary(spark, rough_season).collect()
    outcomes = Counter(site.outcomes("ball_by_ball").values())
    assert {row.outcome: row.n_matches for row in summary} == outcomes
    new_overs = site.listed(site.tables["overs"], "ball_by_ball")
    assert sum(row.over_rows for row in summary) == len(new_overs)


def test_rebuild(check, site):
    tables = {name: (site.listed(rows), "runs") for name, rows in site.tables.items()}
    tables.update(
        scores=(tables["scores"][0], "total_runs"), ladder=(site.ladder, "played")
    )
    for category in ("batting", "bowling"):
        rows = [row for row in site.leaderboards if row["category"] == category]
        tables[f"{category}_champions"] = (rows, "total")
    expected = (
        {
            "table_name": name,
            "n_rows": len(rows),
            "n_urls": len({row["url"] for row in rows}),
            "total": total(rows, sum_col),
        }
        for name, (rows, sum_col) in tables.items()
    )
    check(pages.rebuild_all_tables, expected)


def test_features(check, site):
    tables = {name: site.listed(rows) for name, rows in site.tables.items()}
    check(pages.features_from_pages, run_sql(matches_sql.TEAM_MATCH_FEATURES, **tables))


def test_streamed_overs(check, site):
    expected = (
        dict(
            parse_score(innings),
            n_overs=len(parse_overs(innings)),
            over_runs=total(parse_overs(innings), "runs"),
        )
        for innings in site.first_arrivals("ball_by_ball")
    )
    check(streams.stream_overs_and_scores, expected)


def test_streamed_scorecards(check, site):
    expected = (
        {
            **card,
            "batting_team": card["label"],
            **_get_scorecard_totals(parse_batting(card), parse_bowling(card)),
        }
        for card in site.first_arrivals("scorecard")
    )
    check(streams.stream_scorecards, expected)
