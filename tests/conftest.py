"""Shared fixtures for the local Spark session and input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runledger.session import (
    MAX_TASK_EDGES,
    MIN_SLICE_ROWS,
    SHUFFLE_PARTITIONS,
    build_session,
)
from tests.awkward_tables import EdgeCaseTables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of short queries, so the optimising JIT and checksum files are not worth their overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(configure: Callable[[dict], None]) -> None:
    """Lower the size thresholds so that even small groups and graphs are split across tasks."""
    configure(
        {MIN_SLICE_ROWS.key: "2", MAX_TASK_EDGES.key: "6", SHUFFLE_PARTITIONS.key: "48"}
    )


@pytest.fixture(params=["whole", "split"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with `tiny_tasks`."""
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return EdgeCaseTables(1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Provide a factory that writes rows as input tables and returns their directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture(scope="session")
def empty_dir(tables: Callable[..., str]) -> str:
    return tables()
