"""Helpers for comparing DataFrames with DuckDB query results and plain Python rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def get_plan_sql(plan: Callable) -> str | None:
    """Return a plan's reference SQL from its companion `_sql` module, or None if it has none."""
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) of a small DataFrame as tuples, sorted with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=nulls_first)


def nulls_first(values: Iterable) -> list[tuple]:
    """Return a sort key that orders None before any other value."""
    return [(value is not None, value) for value in values]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(tuple(sorted(row.items())) for row in rows)
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:2]};"
            f" {len(missing)} missing rows, such as {missing[:2]}"
        )
