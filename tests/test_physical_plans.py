"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from threading import Barrier
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import DataFrameWriter as Writer
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keyferry import apply_changes, final_images
from keyferry.jobs.update import merge_batch
from keyferry.operators.batches import read_batch
from keyferry.operators.key_changes import find_moves, remove_changed_keys
from keyferry.operators.per_key import join_per_key
from keyferry.plans import audits, history, repairs, updates
from keyferry.plans.workspace import ACCOUNT, POLICY, RUN_TIME, Workspace
from keyferry.session import temporary_settings
from keyferry.sources.scratch import ScratchFolder
from keyferry.streaming.replay import Replay
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.rows import KEY, generate_dirty_changes, create_change_log, ods

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|collect_list"


@pytest.fixture(autouse=True)
def without_broadcasts(spark) -> Iterator[None]:
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def explained(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def workspace(spark, sample_dir) -> Workspace:
    return Workspace(spark, sample_dir)


@pytest.mark.parametrize(
    "plan",
    [
        updates.ods_update_dry_run,
        history.policy_changes_with_account,
        history.daily_closing_totals,
        audits.late_changes,
        audits.column_change_counts,
        repairs.reconcile_totals,
    ],
)
def test_reports_avoid_unscalable_operators_and_forced_broadcasts(
    spark, sample_dir, explained, plan
):
    assert not re.search(
        f"{UNSCALABLE_OPERATORS}|Broadcast", explained(plan(spark, sample_dir))
    )


def test_merge_uses_one_pruned_and_one_full_scan_of_target(workspace, explained):
    target = workspace.load("account_ods")
    batch = workspace.changes("account")
    plan = explained(apply_changes(target, batch, ACCOUNT, RUN_TIME))
    read_schemas = re.findall(r"account_ods.*?ReadSchema: (\S+)", plan, re.DOTALL)
    assert sorted(schema.count(":") for schema in read_schemas) == [
        3,
        len(target.columns),
    ]
    assert not re.search(UNSCALABLE_OPERATORS, plan)


def test_pruned_scan_also_finds_files_to_rewrite(workspace, table, searched, explained):
    def get_scan_column_counts(mock_write: Mock) -> list[int]:
        plans = "".join(
            explained(call.args[0]._df) for call in mock_write.call_args_list
        )
        read_schemas = re.findall(
            r"Location: .*/table/data-.*\n(?:Pushed.*\n)?ReadSchema: (\S+)", plans
        )
        return sorted(schema.count(":") for schema in read_schemas)

    table.create(workspace.load("account_ods").repartition(3))
    batch = read_batch(workspace.changes("account"))
    with patch.object(
        Writer, "parquet", autospec=True, side_effect=Writer.parquet
    ) as mock_write:
        with patch.object(ScratchFolder, "remove"):
            merge_batch(table, batch, ACCOUNT, RUN_TIME)
    assert get_scan_column_counts(mock_write) == [3, len(table.read().columns)]


def test_large_merge_avoids_shuffling_row_images_and_collecting_file_paths(
    spark, table, searched, sliced, explained
):
    target = ods(spark, generate_dirty_changes(seed=1, keys=200))
    changes = create_change_log(spark, generate_dirty_changes(seed=2, keys=200))
    table.create(target.repartition(3))
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}),
        patch.object(
            Writer, "parquet", autospec=True, side_effect=Writer.parquet
        ) as mock_write,
        patch.object(ScratchFolder, "remove"),
    ):
        merge_batch(table, read_batch(changes), KEY, RUN_TIME)
        plans = [explained(call.args[0]._df) for call in mock_write.call_args_list]
    assert "hashpartitioning" not in plans[-1]
    assert not re.search("collect_set|UrlCodec", "".join(plans))
    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(apply_changes(target, changes, KEY, RUN_TIME)),
    )


def test_replay_writes_feeds_concurrently(spark):
    barrier = Barrier(2, timeout=60)
    original_write = Writer.parquet

    def write_after_barrier(writer: Writer, path: str) -> None:
        barrier.wait()
        original_write(writer, path)

    feeds = [spark.range(9), spark.range(20, 24)]
    with Replay(spark) as replay, patch.object(Writer, "parquet", write_after_barrier):
        folders = replay.folders(feeds, order="id")
        replay.run()
        last_batches = [
            collect_sorted_tuples(spark.read.parquet(f"{folder}/2"))
            for folder in folders
        ]
    assert last_batches == [[(6,), (7,), (8,)], [(22,), (23,)]]


def test_dry_run_scans_each_input_once(spark, sample_dir, explained):
    plan = explained(updates.ods_update_dry_run(spark, sample_dir))
    scanned_tables = re.findall(r"Location: .*/(account_\w+)", plan)
    assert sorted(scanned_tables) == ["account_changes", "account_ods"]


def test_drops_superseded_changes_with_single_anti_join(workspace, explained):
    plan = explained(remove_changed_keys(workspace.changes("account"), ACCOUNT)[1])
    assert re.findall(r"Join type: (\w+)", plan) == ["LeftAnti"]
    assert "Window" not in plan


def test_final_images_uses_partial_aggregation_and_single_shuffle(workspace, explained):
    plan = explained(final_images(workspace.changes("account"), ACCOUNT))
    assert plan.count("hashpartitioning") == 1
    assert "partial_max" in plan


def test_find_moves_pushes_down_filters_and_prunes_columns(workspace, explained):
    plan = explained(
        find_moves(workspace.changes("policy"), POLICY).select(*POLICY.columns)
    )
    assert (
        "EqualTo(header__change_oper,B)" in plan
        and "EqualTo(header__change_oper,U)" in plan
    )
    assert "cover_" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_aggregations(spark, explained, how):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id"
    )
    max_per_key = df.groupBy("key").agg(F.max("id").alias("last"))
    joined = join_per_key(df, max_per_key, ["key"], how, col("id") < col("last"))
    aggregated = (
        joined.groupBy("key").agg(F.sum(F.hash("*")).alias("sum")).agg(F.max("sum"))
    )
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.shuffle.partitions": "64",
    }
    with temporary_settings(spark, settings):
        aggregated.collect()
    assert "skew=true" in explained(aggregated)
