"""Test CSV file reports against a reference built on Python's csv module, including edge cases."""

from collections import defaultdict

import pytest

from creaseline.queries import files, matches_sql
from creaseline.schemas import MATCH_TABLES
from tests.support.rows import assert_same_rows, read_rows, run_sql
from tests.support.slow_files import ReferenceFileLoader


@pytest.fixture(scope="module")
def slow(rough_season):
    return ReferenceFileLoader(read_rows(rough_season, "csv_files"))


def test_validation(spark, rough_season, slow):
    assert_same_rows(files.validate_csv_files(spark, rough_season), slow.files)


def test_quarantines_each_malformed_line_and_rejected_file_once(
    spark, rough_season, slow
):
    expected = [
        {**file, "line_no": line_no}
        for file in slow.files
        for line_no in (file["bad"] if file["status"] == "ok" else [None])
    ]
    quarantined = files.quarantined_csv_lines(spark, rough_season)
    assert_same_rows(
        quarantined.select("file_id", "file_name", "tab", "line_no"), expected
    )


@pytest.mark.parametrize(
    ("report", "tab"),
    [
        (files.load_scores_csv, "scores"),
        (files.load_overs_csv, "overs"),
        (files.load_batting_csv, "batting_data"),
        (files.load_bowling_csv, "bowling_data"),
    ],
)
def test_match_tables(spark, rough_season, slow, report, tab):
    assert_same_rows(report(spark, rough_season), slow.load(tab))


def test_leaderboards(spark, rough_season, slow):
    assert_same_rows(
        files.load_leaderboards_csv(spark, rough_season), slow.leaderboards()
    )


def test_ball_files(spark, rough_season, slow):
    assert_same_rows(files.load_balls_csv(spark, rough_season), slow.deliveries())


def test_layout_check(spark, rough_season, slow):
    assert_same_rows(
        files.bowling_layout_check(spark, rough_season), list(slow.layout_checks())
    )


def test_delivery_metrics(spark, rough_season, slow):
    actual = files.delivery_metrics_from_files(spark, rough_season)
    assert_same_rows(actual, slow.delivery_metrics())


def test_features(spark, rough_season, slow):
    tables = {
        tab: [
            {**row, "row_id": row_id}
            for row_id, row in enumerate(slow.load(tab))
            if row["round"] is not None and row["matchup"] is not None
        ]
        for tab in MATCH_TABLES
    }
    expected = run_sql(matches_sql.TEAM_MATCH_FEATURES, **tables)
    assert_same_rows(files.features_from_csv_files(spark, rough_season), expected)


def test_append_batches_is_idempotent(spark, rough_season, slow):
    runs_by_batch = defaultdict(list)
    for tab in MATCH_TABLES:
        for row in slow.load(tab):
            runs_by_batch[row["file_id"], tab].append(
                row["total_runs" if tab == "scores" else "runs"]
            )
    expected = [
        {
            "file_id": file_id,
            "table_name": tab,
            "n_rows": len(values),
            "runs": sum(values),
        }
        for (file_id, tab), values in runs_by_batch.items()
    ]
    assert_same_rows(files.append_batches(spark, rough_season), expected)


def test_upsert(spark, rough_season, slow):
    keys = ("round", "grade", "matchup", "batting_team")
    metrics = ("total_runs", "wickets", "declared")

    def get_latest_by_key(rows, *order_by):
        ordered = sorted(rows, key=lambda row: [row[name] for name in order_by])
        by_key = {
            tuple(row[name] for name in keys): [row[m] for m in metrics]
            for row in ordered
        }
        return {
            innings: values for innings, values in by_key.items() if None not in innings
        }

    cleaned_sql = (
        f"SELECT c.*, {', '.join(keys)} FROM ({matches_sql.CLEAN_SCORES}) c JOIN scores"
    )
    existing = get_latest_by_key(
        run_sql(f"{cleaned_sql} USING (row_id)", rough_season), "row_id"
    )
    incoming = get_latest_by_key(slow.load("scores"), "file_id", "line_no")
    expected = []
    for innings, values in {**existing, **incoming}.items():
        change_type = "updated" if innings in existing else "inserted"
        action = "kept" if existing.get(innings) == values else change_type
        expected.append(
            dict(zip((*keys, *metrics, "action"), (*innings, *values, action)))
        )
    assert_same_rows(files.upsert_rescraped_scores(spark, rough_season), expected)
