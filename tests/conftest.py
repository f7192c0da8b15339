"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lockstep.session import build_session
from lockstep.sources import tables
from lockstep.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return samples.write_source(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return samples.write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def years_read(monkeypatch) -> dict[str, set[int]]:
    """Record the years of the partitions scanned, keyed by table name."""
    years_by_table = {}
    original_scan = Warehouse._scan

    def scan_spy(warehouse, table, partition_dirs):
        if table.day:
            years_by_table.setdefault(table.name, set()).update(
                int(part[:4]) for part in partition_dirs
            )
        return original_scan(warehouse, table, partition_dirs)

    monkeypatch.setattr(Warehouse, "_scan", scan_spy)
    return years_by_table
