import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_bank import generate_edge_case_tables
from tests.support import write_tables
from tillwatch.operators.periods import PAGE_SIZE_SETTING
from tillwatch.operators.slicing import MIN_SLICE_ROWS_SETTING
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Hadoop spawns a chmod process for every local file, so disable checksum and _SUCCESS files in tests.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory that creates a new Spark session with the given config overrides."""

    def create_session(settings: dict[str, object]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, str(value))
        return session

    return create_session


@pytest.fixture(scope="session")
def strained(session_with) -> SparkSession:
    """Return a session that triggers hot-key slicing and paging on tiny inputs, in a time zone with DST."""
    return session_with(
        {
            MIN_SLICE_ROWS_SETTING: 4,
            PAGE_SIZE_SETTING: 3,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables_of(tmp_path_factory):
    """Return a factory that writes the given rows as input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )
