"""Initial loads and incremental updates of current-state (ODS) tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from keyferry.jobs import routine, update
from keyferry.jobs.change_feed import TABLE_VERSION, read_change_feed
from keyferry.model import ARRIVED_AT, TableKey
from keyferry.operators.batches import read_batch, high_watermark
from keyferry.operators.merge import count_outcomes
from keyferry.operators.schema import conform_to_schema, evolve_schema
from keyferry.plans.workspace import (
    ACCOUNT,
    FEEDS,
    ODS_DATABASE,
    RUN_TIME,
    Workspace,
    create_small_dataframe,
)
from keyferry.sources.tables import StoredTable

_RUN_LOG_COLUMNS = (
    "job_id bigint, run_no int, outcome string, watermark timestamp_ntz,"
    " batch_rows bigint, ods_rows bigint"
)


def ods_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge the changes since the last run into the account table.

    A single merge deletes rows whose key changed, updates stale rows and inserts new keys.
    """
    return _run_configured_job(
        Workspace(spark, data_dir, output_dir), "account", run_time
    )


def ods_update_composite_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the stock table, which has a two-column composite key and an evolving schema.

    The source drops one column, adds one and widens one. If no changes are pending, nothing is
    written and only the returned DataFrame has the new schema.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("stock")
    routine.run_job(workspace.lake(), workspace.job("stock"), run_time)
    return conform_to_schema(
        table.read(), evolve_schema(table.read(), workspace.changes("stock"))
    )


def ods_follow_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the stock table to the new source schema so the next run avoids a rewrite."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("stock")
    update.follow_layout(table, workspace.changes("stock"))
    return table.read()


def ods_update_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the policy table, whose key bit is beyond the first 64 bits of the change mask."""
    return _run_configured_job(
        Workspace(spark, data_dir, output_dir), "policy", run_time
    )


def ods_update_by_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the account table using the latest applied arrival time as the watermark.

    Unlike a run-time watermark, this picks up changes that arrived during the previous run.
    Batches overlap as a result, so null-key changes are skipped to avoid reinserting them on
    every run.
    """
    options = update.UpdateOptions(watermark_column=ARRIVED_AT, require_keys=True)
    return _run_configured_job(
        Workspace(spark, data_dir, output_dir), "account", run_time, options
    )


def ods_update_compare_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the account table, detecting key changes even if the mask is wrong or missing."""
    options = update.UpdateOptions(compare_keys=True)
    return _run_configured_job(
        Workspace(spark, data_dir, output_dir), "account", run_time, options
    )


def ods_update_plain_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert into the account table with no deletes, as for a source without change partitions."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("account")
    update.update_table(
        table, workspace.changes("account"), TableKey(ACCOUNT.columns), run_time
    )
    return table.read()


def ods_first_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Create the account table from its full load and all changes, at the path later runs use."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table(f"{ODS_DATABASE}/account")
    key = workspace.layout("account").key(ACCOUNT.columns)
    full_load = workspace.load("account_full_load")
    update.create_table(
        table, full_load, read_batch(workspace.changes("account")), key, run_time
    )
    return table.read()


def ods_run_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = (RUN_TIME, RUN_TIME + timedelta(days=1)),
) -> DataFrame:
    """Run every configured job once per run time, then write and return the run log."""
    workspace = Workspace(spark, data_dir, output_dir)
    for feed in FEEDS:
        workspace.ods(feed)
    lake, jobs = workspace.lake(), workspace.jobs()
    run_log = [
        (
            job_id,
            run_no,
            report.outcome,
            report.watermark,
            report.batch_rows,
            report.table_rows,
        )
        for run_no, run_time in enumerate(run_times, start=1)
        for job_id, report in routine.run_jobs(lake, jobs, run_time).items()
    ]
    return workspace.store(
        "run_log", create_small_dataframe(spark, run_log, _RUN_LOG_COLUMNS)
    )


def ods_update_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Test recovery by interrupting an update between write and commit, then retrying it.

    The two attempts share only the table directory. Raises `RuntimeError` if the interrupted
    attempt made any change visible to readers.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    changes = workspace.changes("account")
    table = workspace.ods("account")
    initial_version = table.version()

    def abort(_written_df: DataFrame) -> None:
        raise InterruptedError("stopped for the recovery drill")

    with suppress(InterruptedError):
        update.update_table(
            StoredTable(spark, table.path, audit=abort), changes, ACCOUNT, run_time
        )
    if table.version() != initial_version:
        raise RuntimeError("the stopped attempt has changed the table")
    update.update_table(table, changes, ACCOUNT, run_time)
    return table.read()


def ods_daily_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the account table, committing one run per arrival date."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("account")
    update.backfill_daily(table, workspace.changes("account"), ACCOUNT)
    return table.read()


def ods_replay_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Replay the account changes, by default from the beginning, to recover missed changes."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("account")
    update.replay_history(table, workspace.changes("account"), ACCOUNT, run_time, since)
    return table.read()


def ods_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the account table and return the run's change feed for downstream tables."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("account")
    initial_version = table.version().number
    options = update.UpdateOptions(publish_feed=True)
    update.update_table(table, workspace.changes("account"), ACCOUNT, run_time, options)
    return read_change_feed(table, after_version=initial_version).drop(TABLE_VERSION)


def ods_update_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the pending account batch by merge outcome, without modifying any table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.load("account_ods")
    batch = read_batch(workspace.changes("account"), high_watermark(target))
    return count_outcomes(target, batch.rows, ACCOUNT)


def _run_configured_job(
    workspace: Workspace,
    feed: str,
    run_time: datetime,
    options: update.UpdateOptions = update.DEFAULT_OPTIONS,
) -> DataFrame:
    table = workspace.ods(feed)
    routine.run_job(workspace.lake(), workspace.job(feed), run_time, options)
    return table.read()
