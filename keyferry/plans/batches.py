"""Individual pipeline steps, for inspecting a batch without applying it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyferry.functions.times import timestamp_literal
from keyferry.model import ARRIVED_AT, TableKey
from keyferry.operators import effects, key_changes, schema
from keyferry.operators.batches import changes_since, high_watermark, with_run_timestamp
from keyferry.operators.monitoring import summarize_pending_batch
from keyferry.plans.workspace import (
    ACCOUNT,
    POLICY,
    RUN_TIME,
    Workspace,
    union_feed_reports,
)


def pending_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's watermark and its pending batch's size, widest mask and key changes."""
    workspace = Workspace(spark, data_dir)
    return union_feed_reports(
        lambda feed, key: summarize_pending_batch(
            workspace.load(f"{feed}_ods"), workspace.changes(feed), key
        )
    )


def soft_drop_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the columns the next run will add or soft-drop per table, with non-null counts."""
    workspace = Workspace(spark, data_dir)
    return union_feed_reports(
        lambda feed, _key: schema.compare_columns(
            workspace.load(f"{feed}_ods"), workspace.load(f"{feed}_changes")
        )
    )


def changes_since_watermark(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the account changes since the arrival-time watermark, with the run timestamp added.

    `before_last_stamp` flags the rows that a watermark on run timestamps would skip.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.load("account_ods")
    batch = changes_since(
        workspace.changes("account"), high_watermark(target, ARRIVED_AT)
    )
    is_skipped = col(ARRIVED_AT) < timestamp_literal(high_watermark(target))
    return with_run_timestamp(batch, run_time).withColumn(
        "before_last_stamp", is_skipped.eqNullSafe(True)
    )


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the full account change log to the latest image per key, ready to merge."""
    return effects.final_images(Workspace(spark, data_dir).changes("account"), ACCOUNT)


def key_changing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy updates whose mask flags the key's ordinal in the current manifest."""
    workspace = Workspace(spark, data_dir)
    key = workspace.layout("policy").key(POLICY.columns)
    return key_changes.filter_key_changing_updates(workspace.changes("policy"), key)


def earliest_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest key change per old account ID. Older target rows are obsolete."""
    before_images = key_changes.find_moves(
        Workspace(spark, data_dir).changes("account"), ACCOUNT
    )
    return effects.get_earliest_before_images(before_images, ACCOUNT)


def remove_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account log's key changes ('before_image') and remaining rows ('retained')."""
    workspace = Workspace(spark, data_dir)
    layout = workspace.layout("account")
    key = (
        layout.key(ACCOUNT.columns)
        if layout.has_partitions
        else TableKey(ACCOUNT.columns)
    )
    before_images, retained = key_changes.remove_changed_keys(
        workspace.changes("account"), key
    )
    return before_images.select(lit("before_image").alias("result_set"), "*").union(
        retained.select(lit("retained"), "*")
    )
