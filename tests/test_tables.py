"""Tests that a StoredTable commits atomically and only deletes files it wrote itself."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from keyferry import LayoutError, StoredTable
from keyferry.sources import files
from keyferry.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchFolder,
    get_shared_folder,
)
from keyferry.sources.tables import FILE
from tests.support.compare import collect_sorted_tuples


def numbers(spark, start: int, end: int, file_count: int = 1):
    return spark.range(start, end, numPartitions=file_count)


def ids(table: StoredTable) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_tuples(table.read(), "id")]


def list_data_files(folder: Path | str) -> set[str]:
    return {file.name for file in Path(folder).rglob("*.parquet")}


def test_rejects_reading_missing_table_and_creating_existing_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(numbers(spark, 0, 2))
    with pytest.raises(FileExistsError):
        table.create(numbers(spark, 2, 4))
    assert ids(table) == [0, 1]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    table.create(numbers(spark, 0, 2), progress=1)
    failing_df = numbers(spark, 0, 4, 4).filter(assert_true(col("id") < 3).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, progress=2)
    assert (ids(table), table.version().notes) == ([0, 1], {"progress": 1})


def test_rejects_stale_write_after_concurrent_commit(spark, table):
    table.create(numbers(spark, 0, 1))
    stale_snapshot = table.whole()
    StoredTable(spark, table.path).append(numbers(spark, 1, 2))
    with pytest.raises(FileExistsError):
        table.replace_part(stale_snapshot, numbers(spark, 5, 6))
    assert ids(table) == [0, 1]


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(numbers(spark, 0, 1))
    table.append(numbers(spark, 1, 2).withColumn("label", lit("new")))
    with pytest.raises(LayoutError, match="label"):
        table.append(numbers(spark, 2, 3).withColumn("label", lit(7)))
    assert collect_sorted_tuples(table.read()) == [(0, None), (1, "new")]


def test_replace_part_preserves_unaffected_files(spark, table, searched):
    table.create(numbers(spark, 0, 8, 4))
    original_files = table.version().files.keys()
    part = table.part_with(lambda df: df.filter("id = 5"))
    table.replace_part(part, part.rows.filter("id != 5"))
    assert ids(table) == [0, 1, 2, 3, 4, 6, 7]
    assert len(original_files & table.version().files.keys()) == 3


def test_compaction_is_idempotent_and_deletes_replaced_files(spark, table):
    table.create(numbers(spark, 0, 210, 210))
    assert len(table.version().files) == 210
    table.compact()
    table.compact()
    assert (ids(table), table.version().number) == (list(range(210)), 2)
    assert len(list_data_files(table.path)) == 1


def test_compaction_respects_target_file_size_and_skips_large_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), target_file_bytes=4000)
    table.create(numbers(spark, 20, 1000))
    large_files = table.version().files.keys()
    table.append(numbers(spark, 0, 20, 20))
    table.compact()
    assert ids(table) == list(range(1000))
    assert large_files < table.version().files.keys()
    assert 2 <= len(table.version().files) - len(large_files) <= 4


def test_clustering_colocates_key_range(spark, tmp_path):
    def filter_key_range(df):
        return df.filter("id >= 1950")

    table = StoredTable(spark, str(tmp_path), target_file_bytes=2000)
    table.create(numbers(spark, 0, 2000).repartition(6))
    assert len(table.part_with(filter_key_range).files) == 6
    table.cluster(["id"])
    assert (
        len(table.part_with(filter_key_range).files) == 1 < len(table.version().files)
    )
    assert ids(table) == list(range(2000))


def test_rewrite_preserves_clustering(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), target_file_bytes=2000)
    table.create(numbers(spark, 0, 2000))
    table.cluster(["id"])
    table.replace_part(table.whole(), table.read().repartition(6))
    assert len(table.part_with(lambda df: df.filter("id >= 1950")).files) == 1
    assert len(table.version().files) > 2


def test_part_named_rejects_unknown_file(spark, table):
    table.create(numbers(spark, 0, 2))
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        table.part_named(spark.range(1).select(lit("elsewhere").alias(FILE)))


def test_copied_table_reads_from_new_location(spark, table, tmp_path):
    table.create(numbers(spark, 0, 2))
    copied_table = StoredTable(
        spark, str(shutil.copytree(table.path, tmp_path / "copy"))
    )
    assert ids(copied_table) == [0, 1]
    assert all("/copy/" in file for file in copied_table.read().inputFiles())


def test_interrupted_compaction_leaves_table_intact(spark, table):
    def interrupt(_df):
        raise InterruptedError

    table.create(numbers(spark, 0, 4, 4))
    with pytest.raises(InterruptedError):
        StoredTable(spark, table.path, audit=interrupt).compact()
    assert ids(table) == [0, 1, 2, 3]


def test_unused_files_from_previous_runs_are_listed_but_not_deleted(spark, table):
    table.create(numbers(spark, 0, 4, 4))
    original_files = list_data_files(table.path)
    reopened_table = StoredTable(spark, table.path)
    reopened_table.compact()
    assert original_files < list_data_files(table.path)
    assert set(map(files.base_name, reopened_table.unused_files())) == original_files


@pytest.mark.parametrize("partition_columns", [[], ["odd"]])
def test_adopted_external_files_are_read_only(
    spark, table, tmp_path, partition_columns
):
    external_dir = tmp_path / "given"
    df = numbers(spark, 0, 4, 2).withColumn("odd", col("id") % 2)
    df.write.parquet(str(external_dir), partitionBy=partition_columns)
    original_files = list_data_files(external_dir)
    table.adopt(str(external_dir))
    table.compact()
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
    assert list_data_files(external_dir) == original_files


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with ScratchFolder(spark, "test") as scratch:
        assert scratch.materialize(numbers(spark, 0, 3)).count() == 3
        assert Path(scratch.path).is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert not Path(scratch.path).exists()
