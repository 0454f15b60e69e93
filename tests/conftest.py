"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from forkcast.session import build_session, configured
from tests import odd_rows
from tests.support import CLUSTER_SCALE_CONF, write_rows

# Compilation dominates tiny jobs, so the JVM's optimizing compiler only slows them down.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: about 10,000 reviews with real signal in the ratings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Create a directory of the sample tables, each with a second file of edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table, rows in odd_rows.TABLES.items():
        write_rows(tables_dir, table, rows)
        sample_bytes = Path(sample_dir, f"{table}.parquet").read_bytes()
        Path(tables_dir, f"{table}.parquet", "sample.parquet").write_bytes(sample_bytes)
    return str(tables_dir)


@pytest.fixture
def cluster_scale(spark):
    """Force cluster-scale execution strategies on small tables."""
    with configured(spark, CLUSTER_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "cluster_scale"])
def either_scale(request):
    """Run a test once with small-table strategies and once with cluster-scale strategies."""
    if request.param == "cluster_scale":
        request.getfixturevalue("cluster_scale")
