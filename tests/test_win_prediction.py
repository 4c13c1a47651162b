"""Tests for the win prediction jobs on a full season. A small forest keeps feature selection fast."""

from dataclasses import replace

import pytest
from pytest import approx
from creaseline.queries import matches, prediction
from creaseline.runtime import materialize
from creaseline.sources.tables import read_table


@pytest.fixture(scope="module")
def matrix(spark, season):
    return materialize(matches.team_match_features(spark, season))


@pytest.fixture(scope="module")
def registry(spark, season):
    return read_table(spark, season, "feature_registry")


def test_feature_matrix_scans_bowling_data_once(spark, season, capsys):
    matches.team_match_features(spark, season).explain("formatted")
    assert capsys.readouterr().out.count("bowling_data.parquet") == 1
