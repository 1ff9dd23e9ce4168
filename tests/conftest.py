from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_with_edge_case_rows
from tests.scrambled import write_fuzzed_tables
from vitrine.session import build_session
from vitrine.sources.files import unique_name
from vitrine.sources.warehouse import Warehouse

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A fractional-hour UTC offset exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # The remaining settings only reduce startup overhead for the many small queries.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(
    test_data: Path, tmp_path_factory: pytest.TempPathFactory, spark: SparkSession
) -> str:
    """Return a directory containing the sf0.01 tables with the edge-case rows appended."""
    folder = tmp_path_factory.mktemp("inputs")
    write_with_edge_case_rows(test_data / "sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def scrambled_dir(test_data: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing fuzzed copies of the sf0.001 tables."""
    folder = tmp_path_factory.mktemp("scrambled")
    write_fuzzed_tables(test_data / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), unique_name("shop"))
