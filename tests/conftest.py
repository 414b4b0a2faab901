"""Shared fixtures for the Spark session and test data directories."""

import os
import shutil
from pathlib import Path

import pytest

from reelrank.session import build_session
from reelrank.sources.schemas import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.helpers import append_rows


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="data set under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Small jobs run faster when the JVM uses only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Catch implicit cross joins and code that assumes a UTC session time zone.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path of a dataset with enough holdout ratings to evaluate models reliably."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample data plus the edge-case rows."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    for table in SCHEMAS:
        append_rows(edge_case_dir, table, EDGE_CASE_ROWS.get(table, []))
        shutil.copy(
            Path(data_dir, f"{table}.parquet"), edge_case_dir / f"{table}.parquet"
        )
    return str(edge_case_dir)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
