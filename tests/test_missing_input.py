"""Tests for plans whose input tables are empty or missing."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyferry import StoredTable
from keyferry.plans import updates, updates_sql
from tests.support.compare import assert_same_rows, read_rows, collect_rows, run_sql


@pytest.fixture
def odd_tables(odd_dir, tmp_path_factory) -> Callable[..., str]:
    """Return a function that copies the edge-case tables to a temporary directory.

    It can exclude one table by name and empty any whose names end with the given suffixes.
    """

    def copy_tables(empty_suffixes: tuple[str, ...] = (), exclude: str = "") -> str:
        output_dir = tmp_path_factory.mktemp("tables")
        for file in Path(odd_dir).glob("*.parquet"):
            if file.stem != exclude:
                arrow_table = pq.read_table(file)
                pq.write_table(
                    (
                        arrow_table[:0]
                        if file.stem.endswith(empty_suffixes)
                        else arrow_table
                    ),
                    output_dir / file.name,
                )
        return str(output_dir)

    return copy_tables


def test_update_is_noop_when_raw_table_is_missing(spark, odd_tables, tmp_path):
    data_dir = odd_tables(exclude="account_changes")
    result = updates.ods_update(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_rows(result), read_rows(data_dir, "account_ods"))
    assert StoredTable(spark, f"{tmp_path}/ods/account").version().number == 1


def test_update_falls_back_to_initial_load_when_target_is_missing(spark, odd_tables):
    data_dir = odd_tables(exclude="account_ods")
    expected = run_sql(data_dir, updates_sql.ODS_FIRST_LOAD).to_pylist()
    assert_same_rows(collect_rows(updates.ods_update(spark, data_dir)), expected)
