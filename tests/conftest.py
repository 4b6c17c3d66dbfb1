"""Shared fixtures for the Spark session and test data directories."""

import pytest

from broadsheet.session import create_session
from tests import made_up_tables

pytest.register_assert_rewrite("tests.support")

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark():
    session = create_session("broadsheet tests", SESSION_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Directory of small edge-case tables: nulls, duplicates, ties, hot keys and unusual text."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Directory of empty tables with the same schemas."""
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})
