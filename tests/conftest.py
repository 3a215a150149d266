import os
from pathlib import Path

import pytest

from gridpanel.session import build_session
from tests.odd_markets import write_edge_case_source


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, which must not affect market time."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gridpanel-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_source() -> str:
    """Return the path to a 16-market dataset large enough to measure model accuracy."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the path to a dataset of three markets with a few months of data each."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_source() -> str:
    """Return the path to a dataset of three markets with a few days of data each."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    """Write a few market days that exercise every feed's data quality rules and return the path."""
    return write_edge_case_source(tmp_path_factory.mktemp("odd"))
