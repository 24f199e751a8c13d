"""Tests that streaming results are independent of row order, batching, replays and failures."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from keyferry import Lake, Outcome, TableJob, read_changes, run_job
from keyferry.jobs.totals import GroupTotals
from keyferry.model import ARRIVED_AT, LOADED_AT
from keyferry.operators.schema import conform_to_schema, evolve_schema
from keyferry.plans import streams_sql
from keyferry.plans.workspace import (
    ACCOUNT,
    ACCOUNT_TOTAL_NAMES,
    CARD_SCHEMA,
    Workspace,
)
from keyferry.sources.files import base_name
from keyferry.streaming.current_state import CurrentState
from keyferry.streaming.increments import (
    append_once,
    for_each_increment,
    run_available_now,
)
from keyferry.streaming.landing import RawLoader
from keyferry.streaming.monitors import detect_stalls
from keyferry.streaming.replay import Replay, stream_folder
from keyferry.streaming.routine import (
    stream_updates_from_feed,
    stream_updates_from_folder,
)
from keyferry.streaming.totals import LiveTotals
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.faults import run_with_publish_failures
from tests.support.odd_tables import manifest
from tests.support.rows import at, change, create_df, key_change, create_change_log

pytestmark = pytest.mark.usefixtures("searched", "sliced")

JOB = TableJob("ITEM", "id", "ods", "SHOP", "retail", "db")


@pytest.fixture
def workspace(spark, odd_dir, tmp_path) -> Workspace:
    return Workspace(spark, odd_dir, str(tmp_path))


@pytest.fixture
def as_stream(spark, tmp_path) -> Callable[[DataFrame], DataFrame]:
    return lambda df: stream_folder(spark, str(tmp_path), df.schema)


def deliver_with_failures(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Split rows into micro-batches, inject a failure after every write, then replay each batch."""
    for batch_id in range(2):
        batch = df.filter(pmod(F.hash("*"), lit(2)) == batch_id)
        assert run_with_publish_failures(partial(process_batch, batch, batch_id))
        process_batch(batch, batch_id)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(collect_rows(df), run_sql(data_dir, query).to_pylist())


def test_current_state_recovers_from_failures(workspace, table, odd_dir):
    changes = workspace.changes("account")
    full_load = workspace.load("account_full_load")
    table.create(
        conform_to_schema(full_load, evolve_schema(full_load, changes)).repartition(4)
    )
    deliver_with_failures(
        changes, CurrentState(table, ACCOUNT, workspace.output_dir).apply
    )
    assert_matches_sql(table.read(), odd_dir, streams_sql.STREAM_ODS_UPDATE)


def test_live_totals_recover_from_failures(workspace, table, odd_dir, as_stream):
    changes = workspace.changes("account")
    job = LiveTotals(
        GroupTotals(table, "branch_code", "balance"), ACCOUNT, workspace.output_dir
    )
    job.writer(as_stream(changes), workspace.load("account_full_load"))
    deliver_with_failures(changes, job.apply)
    totals = table.read().withColumnsRenamed(ACCOUNT_TOTAL_NAMES)
    assert_matches_sql(totals, odd_dir, streams_sql.STREAM_BRANCH_TOTALS)


def test_raw_loader_writes_each_line_exactly_once(spark, workspace, odd_dir, as_stream):
    lines = workspace.load("landed_lines")
    job = RawLoader(*map(workspace.table, ["raw", "quarantine", "ledger"]), CARD_SCHEMA)
    job.writer(as_stream(lines), f"{workspace.output_dir}/progress")
    deliver_with_failures(lines, job.apply)
    assert_matches_sql(job.ledger.read(), odd_dir, streams_sql.STREAM_LANDED_TO_RAW)
    written_ids = (
        job.raw.read().select("line_id").union(job.quarantine.read().select("line_id"))
    )
    assert collect_sorted_tuples(written_ids) == collect_sorted_tuples(lines, "line_id")
    assert read_changes(spark, job.raw.path).columns == [
        *CARD_SCHEMA.names,
        LOADED_AT,
        ARRIVED_AT,
    ]


@pytest.fixture
def partition(tmp_path) -> Path:
    """Create the job's latest landed partition, with a manifest listing columns id and value."""
    partition_dir = tmp_path / f"{JOB.table_folder}__ct/20240310"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.dfm").write_text(manifest("id", "value"))
    return partition_dir


def test_stream_missing_new_column_fails_without_data_loss(spark, tmp_path, partition):
    def run_stream(schema: StructType) -> None:
        stream = stream_folder(spark, lake.raw_path(JOB), schema)
        run_available_now(
            spark,
            [stream_updates_from_feed(lake, JOB, stream, f"{tmp_path}/progress")],
            {},
        )

    lake = Lake(spark, str(tmp_path))
    (partition / "b.dfm").write_text(manifest("id", "other"))
    changes = create_change_log(
        spark, [change("I", 1, 1, other=7)], "id bigint, other int"
    )
    changes.write.parquet(lake.raw_path(JOB))
    with pytest.raises(StreamingQueryException, match="the stream lacks other"):
        run_stream(create_change_log(spark, []).schema)
    run_stream(changes.schema)
    assert collect_sorted_tuples(lake.table(JOB).read(), "id", "other") == [(1, 7)]


def test_switches_between_batch_and_streaming_with_schema_evolution(
    spark, tmp_path, partition
):
    lake, job = Lake(spark, str(tmp_path)), JOB

    def append_to_raw(changes: DataFrame) -> str:
        changes.write.parquet(lake.raw_path(job), mode="append")
        return lake.raw_path(job)

    def run_stream(source_dir: str) -> None:
        run_available_now(
            spark,
            [stream_updates_from_folder(lake, job, source_dir, f"{tmp_path}/progress")],
            {},
        )

    append_to_raw(
        create_change_log(
            spark, [change("I", 1, 1, "a"), change("I", 1, None, "applied once")]
        )
    )
    run_job(lake, job, at(2))
    run_stream(append_to_raw(create_change_log(spark, key_change(3, 1, 2, "b"))))
    assert collect_sorted_tuples(lake.table(job).read(), "id", "value") == [
        (None, "applied once"),
        (2, "b"),
    ]

    (partition / "b.dfm").write_text(manifest("id", "other"))
    run_stream(
        append_to_raw(
            create_change_log(
                spark, [change("I", 4, 3, other=7)], "id bigint, other int"
            )
        )
    )
    expected = [(None, None, None), (2, None, None), (3, None, 7)]
    assert (
        collect_sorted_tuples(lake.table(job).read(), "id", "value", "other")
        == expected
    )

    run_stream(
        append_to_raw(
            create_change_log(spark, [change("I", 5, 4, "late, in the old layout")])
        )
    )
    assert collect_sorted_tuples(lake.table(job).read(), "id", "value", "other") == [
        *expected,
        (4, None, None),
    ]
    assert run_job(lake, job, at(6)).outcome is Outcome.NO_CHANGES


def test_stream_failure_is_raised_after_other_streams_finish(spark, table, tmp_path):
    def fail_batch(_df: DataFrame, _batch_id: int) -> None:
        raise ValueError("this stream is broken")

    source_df = spark.range(3)
    source_df.write.parquet(f"{tmp_path}/feed")
    stream = stream_folder(spark, f"{tmp_path}/feed", source_df.schema)
    writers = [
        for_each_increment(stream, f"{tmp_path}/broken", fail_batch),
        for_each_increment(stream, f"{tmp_path}/sound", partial(append_once, table)),
    ]
    with pytest.raises(StreamingQueryException, match="this stream is broken"):
        run_available_now(spark, writers, {})
    assert table.read().count() == 3


def test_late_event_retracts_detected_stall(spark, table, tmp_path):
    events = [
        ("feed", at(minute), read_order)
        for read_order, minute in enumerate([0, 20, 30.5, 10])
    ]
    arrivals = create_df(
        spark, events, f"feed string, {ARRIVED_AT} timestamp_ntz, turn int"
    )
    with Replay(spark, increments=2) as replay:
        stream = replay.stream(arrivals, order="turn")
        checkpoint = f"{tmp_path}/progress"
        replay.run(
            detect_stalls(stream, "feed", table, checkpoint, timedelta(minutes=10))
        )
    assert collect_sorted_tuples(table.read()) == [("feed", at(20), at(30.5), 630)]
