"""Shared pytest fixtures for the Spark session and input tables."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import InputTables
from tillstream.operators import sequences
from tillstream.session import build_session
from tillstream.streaming import spread


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use neither UTC nor the shop's time zone, to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_shop(data_root):
    return InputTables(f"{data_root}/sf0.001")


@pytest.fixture(scope="session")
def large_shop(data_root):
    return InputTables(f"{data_root}/sf0.1")


@pytest.fixture(scope="session")
def odd_shop(small_shop, tmp_path_factory):
    """The small dataset plus as many edge-case rows: nulls, duplicates, ties, hot keys and boundary values."""
    output_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_tables(small_shop.path, output_dir)
    return InputTables(str(output_dir))


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Lower the skew thresholds so that even small test inputs trigger hot-key splitting."""
    monkeypatch.setattr(sequences, "MIN_PIECE_ROWS", 1)
    monkeypatch.setattr(spread, "MIN_SLOT_ROWS", 1)
