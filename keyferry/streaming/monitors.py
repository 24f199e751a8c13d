"""Monitoring jobs for the change stream.

Their state grows with elapsed time rather than row count; run them with `SMALL_STATE_SETTINGS`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when
from pyspark.sql.streaming import DataStreamWriter

from keyferry.functions.changes import change_time, operation_is
from keyferry.functions.times import hour_start, timestamp_literal, seconds_between
from keyferry.model import ARRIVED_AT, COMMITTED_AT, LOADED_AT, OPERATION, OPERATIONS
from keyferry.sources.tables import RowFilter, StoredTable
from keyferry.streaming.increments import for_each_increment, vacuum_and_compact

VOLUME_COLUMNS = (OPERATION, COMMITTED_AT, LOADED_AT, ARRIVED_AT)


def count_hourly_volume(
    changes_df: DataFrame, table: StoredTable, checkpoint_path: str
) -> DataStreamWriter:
    """Maintain row counts by event-time hour and operation. Late rows update their own hour."""
    operation = when(operation_is(*OPERATIONS), col(OPERATION)).otherwise("other")
    counts_df = changes_df.groupBy(
        hour_start(change_time()).alias("hour_start"), operation.alias("operation")
    ).agg(count("*").alias("row_count"), F.max(ARRIVED_AT).alias("last_arrival"))
    return _write_aggregate_to_table(counts_df, lambda df: df, table, checkpoint_path)


def detect_stalls(
    arrivals_df: DataFrame,
    feed_column: str,
    table: StoredTable,
    checkpoint_path: str,
    max_gap: timedelta = timedelta(minutes=60),
) -> DataStreamWriter:
    """Record the gaps between a feed's consecutive arrivals that exceed `max_gap`.

    Arrivals are grouped into time buckets no longer than `max_gap`, so a stall cannot fall within
    a single bucket. The state therefore only needs the first and last arrival of each bucket.
    """
    if max_gap < timedelta(seconds=1):
        raise ValueError("the tolerated silence must be at least one second")
    arrival_seconds = seconds_between(timestamp_literal(datetime.min), col(ARRIVED_AT))
    bucket_start = arrival_seconds - arrival_seconds % (max_gap // timedelta(seconds=1))
    buckets_df = arrivals_df.groupBy(feed_column, bucket_start.alias("slot")).agg(
        F.min(ARRIVED_AT).alias("resumed_at"), F.max(ARRIVED_AT).alias("last")
    )

    def find_stalls(batch_df: DataFrame) -> DataFrame:
        previous_arrival = lag("last").over(
            Window.partitionBy(feed_column).orderBy("slot")
        )
        stalled_at = col("stalled_at")
        resumed_at = col("resumed_at")
        gaps_df = batch_df.select(
            feed_column, previous_arrival.alias("stalled_at"), "resumed_at"
        )
        return gaps_df.filter(resumed_at - stalled_at > lit(max_gap)).withColumn(
            "silent_seconds", seconds_between(stalled_at, resumed_at)
        )

    return _write_aggregate_to_table(buckets_df, find_stalls, table, checkpoint_path)


def _write_aggregate_to_table(
    aggregate_df: DataFrame,
    transform: RowFilter,
    table: StoredTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Overwrite the table with the transformed full aggregate, so that retries are idempotent."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch_df), increment=batch_id)
        vacuum_and_compact(table)

    table.create_if_missing(transform(aggregate_df).schema)
    return for_each_increment(
        aggregate_df, checkpoint_path, write_batch, output_mode="complete"
    )
