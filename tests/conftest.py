"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from gridtide.session import MAX_FILE_BYTES, MAX_GROUP_ROWS, build_session
from gridtide.sources import scratch
from tests import odd_market


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a time zone with DST transitions, which must not affect any result.

    As on a cluster, its Python workers cannot import the package from the working directory.
    """
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    scratch.cleanup(session)


@pytest.fixture
def group_limit(spark):
    """Yield a setter for the group size threshold, so small tables exercise the chunked plans."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS, max_rows)
    spark.conf.unset(MAX_GROUP_ROWS)


@pytest.fixture
def file_limit(spark):
    """Yield a setter for the file size threshold, so small files are read line by line."""
    yield lambda max_bytes: spark.conf.set(MAX_FILE_BYTES, max_bytes)
    spark.conf.unset(MAX_FILE_BYTES)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return odd_market.write_tables(tmp_path_factory.mktemp("odd"), odd_market.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    empty_tables = {
        name: table.slice(0, 0) for name, table in odd_market.tables().items()
    }
    return odd_market.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)
