import os
from pathlib import Path

import pytest

from creaseline.runtime import get_session, create_small_df
from creaseline.schemas import TABLES
from creaseline.sources.warehouse import Warehouse
from tests.support.rough_season import write_corrupted_season


def pytest_addoption(parser):
    parser.addoption(
        "--season", help="check the reports on this folder of tables instead"
    )


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The tests run many short jobs, where full JIT compilation costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_season(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def season(request):
    season_override = request.config.getoption("--season")
    return season_override or str(request.getfixturevalue("data_folder") / "sf0.01")


@pytest.fixture(scope="session")
def rough_season(request, season, tmp_path_factory):
    """Return the season with edge-case values, hot keys, duplicates and irregular pages and files."""
    if request.config.getoption("--season"):
        return season
    return write_corrupted_season(season, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark):
    """Build a standard table from dicts. Rows default to sequential IDs and the same match."""

    def build_table(name, *rows):
        match_defaults = {
            "round": 1,
            "grade": "1st",
            "matchup": "AAA vs BBB",
            "innings_seq": 1,
        }
        numbered_rows = (
            {"row_id": i, "ball_seq": i, **match_defaults, **row}
            for i, row in enumerate(rows, 1)
        )
        return create_small_df(spark, numbered_rows, TABLES[name])

    return build_table
