from __future__ import annotations

import os
from pathlib import Path

import pytest

from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.session import build_session
from snowtrawl.sources.store import Store
from snowtrawl.sources.workspace import Workspace
from tests.support import write_landed

# The tests run thousands of tiny jobs that need little heap but extra space for Spark's generated code.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -Xmn1g "
    "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m -XX:+IgnoreUnrecognizedVMOptions"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark):
    """Disable automatic broadcast joins to exercise the code paths for large and skewed data."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark, "test") as scratch_dir:
        yield scratch_dir


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def workspace_with(spark, tmp_path):
    """Return a factory that builds a workspace from rows keyed by table name; other landed tables are empty."""

    def build_workspace(**rows_by_table: list[dict]) -> Workspace:
        landed_dir = write_landed(tmp_path / "landed", rows_by_table)
        return Workspace(spark, landed_dir, str(tmp_path / "store"))

    return build_workspace
