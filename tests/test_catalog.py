"""Tests that catalog tables expose each run's data and schema changes to Spark SQL."""

from __future__ import annotations

import uuid
from dataclasses import replace
from unittest.mock import patch

import pytest

from keyferry import CatalogTable, Lake, Outcome, TableJob, run_job
from tests.support.compare import collect_sorted_tuples
from tests.support.odd_tables import manifest
from tests.support.rows import at, change, key_change, create_change_log, ods


@pytest.fixture
def job(tmp_path) -> TableJob:
    job = TableJob("Item", "id", f"Shop_{uuid.uuid4().hex}", "SHOP", "retail", "db")
    partition_dir = tmp_path / f"a lake/{job.table_folder}__ct/20240310"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.dfm").write_text(manifest("id", "value"))
    return job


@pytest.fixture
def run(spark, tmp_path):
    def append_changes_and_run(job: TableJob, changes_df, minute: int) -> Outcome:
        lake = Lake(spark, f"{tmp_path}/a lake", in_catalog=True)
        changes_df.write.parquet(lake.raw_path(job), mode="append")
        return run_job(lake, job, at(minute)).outcome

    return append_changes_and_run


def test_catalog_table_is_created_and_reflects_data_and_schema_changes(spark, job, run):
    def select_rows(columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.sql(f"SELECT {columns} FROM {job.ods_database}.ITEM")
        )

    assert (
        run(job, create_change_log(spark, [change("I", 1, 1, "a")]), 2)
        is Outcome.CREATED
    )
    assert select_rows("id, value") == [(1, "a")]
    uppercase_db_job = replace(job, ods_database=job.ods_database.upper())
    assert (
        run(uppercase_db_job, create_change_log(spark, key_change(3, 1, 2, "b")), 4)
        is Outcome.UPDATED
    )
    assert select_rows("id, value") == [(2, "b")]
    run(
        job,
        create_change_log(
            spark, [change("I", 5, 3, "c", size=7)], "id bigint, value string, size int"
        ),
        6,
    )
    assert select_rows("id, value, size") == [(2, "b", None), (3, "c", 7)]


def test_existing_managed_table_is_migrated_and_backed_up(spark, job, run):
    table_name = f"{job.ods_database}.item"
    spark.sql(f"CREATE DATABASE {job.ods_database}")
    existing_df = ods(
        spark, [change("I", 0, 1, "a"), change("I", 0, 2, "b")], "id int, value string"
    )
    existing_df.write.saveAsTable(table_name, partitionBy="value")

    assert (
        run(job, create_change_log(spark, key_change(3, 1, 2**40, "c")), 4)
        is Outcome.UPDATED
    )
    assert collect_sorted_tuples(spark.table(table_name), "id", "value") == [
        (2, "b"),
        (2**40, "c"),
    ]
    (backup_table,) = spark.catalog.listTables(job.ods_database, "item__*")
    assert collect_sorted_tuples(
        spark.table(f"{job.ods_database}.{backup_table.name}"), "id"
    ) == [(1,), (2,)]


def test_interrupted_table_swap_completes_on_next_run(spark, job, tmp_path):
    def open_table() -> CatalogTable:
        return CatalogTable(
            spark, job.ods_database, "numbers", f"{tmp_path}/db/numbers"
        )

    open_table().create(spark.range(1))
    with patch.object(CatalogTable, "_rename", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            open_table().append(spark.range(1, 2).selectExpr("id", "'new' AS label"))
    assert collect_sorted_tuples(open_table().read()) == [(0, None), (1, "new")]
