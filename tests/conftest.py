import os

import pytest

from tests.odd_market import write_edge_case_market
from tickscale.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a session with an unusual UTC offset, since results must not depend on time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("tickscale-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd-market"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("empty-market"), empty=True)
