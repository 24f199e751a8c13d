"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keyferry.operators.timeline import MIN_SLICE_ROWS_SETTING
from keyferry.session import build_session, temporary_settings
from keyferry.sources.tables import StoredTable
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The DST transition on 2024-03-10 exposes unintended session time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that keys with only a few rows are split into slices."""
    with temporary_settings(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> StoredTable:
    """Return a stored table that has not been created yet."""
    return StoredTable(spark, f"{tmp_path}/table")


@pytest.fixture
def searched(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every table as large, so that changes rewrite only the affected files."""
    monkeypatch.setattr(StoredTable, "is_small", lambda _table: False)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the largest sample dataset."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_sample_dir() -> str:
    """Return the path to the dataset with nulls and duplicates, falling back to the medium one."""
    return _sample_data_dir(
        "odd" if Path(_sample_data_dir("odd")).is_dir() else "sf0.01"
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate tables in the sample layout with ties, nulls, duplicates and malformed values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


def _sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
