"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import ROWS_PER_TASK_SETTING, build_session
from tallyworks.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.support import settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Force small test inputs through the code paths for large datasets."""
    conf_overrides = {
        ROWS_PER_TASK_SETTING: 8,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["roomy tasks", "tiny tasks"])
def any_task_size(request: pytest.FixtureRequest) -> None:
    """Run a test against the code paths for both small and large datasets."""
    if request.param == "tiny tasks":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a data directory of all raw tables, each a small three-file dataset with edge cases and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.build_raw_tables().items():
        for part in range(3):
            write_table(data_dir, name, rows[part::3], f"part-{part}")
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a data directory in which every raw table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return data_dir
