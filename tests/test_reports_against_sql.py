"""Tests that every report with a SQL equivalent matches DuckDB on edge-case data."""

from importlib import import_module

import pytest

from tests.support.rows import assert_same_rows, run_sql


def _find_reports_with_sql():
    for module_name in (
        "matches",
        "play",
        "cards",
        "prediction",
        "studies",
        "streams",
        "files",
    ):
        module = import_module(f"creaseline.queries.{module_name}")
        for name, sql in vars(
            import_module(f"creaseline.queries.{module_name}_sql")
        ).items():
            if name[0].isupper() and hasattr(module, name.lower()):
                yield pytest.param(getattr(module, name.lower()), sql, id=name.lower())


@pytest.mark.parametrize(("report", "sql"), list(_find_reports_with_sql()))
def test_report_matches_reference_sql(spark, rough_season, report, sql):
    actual = report(spark, rough_season)
    expected = run_sql(sql, rough_season)
    assert actual.columns == list(expected[0])
    assert_same_rows(actual, expected)
