"""Read incremental batches from a raw change table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keyferry.functions.times import timestamp_literal
from keyferry.model import ARRIVAL_DATE, ARRIVED_AT, LANDED_ORDER, SEQUENCE, STAMPED_AT
from keyferry.operators.per_key import semi_join_keys
from keyferry.operators.schema import find_dropped_columns
from keyferry.sources.raw import normalize_timestamps
from keyferry.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class Batch:
    """A set of changes applied together, with its row count and starting watermark.

    Attributes:
        dropped: Columns that were dropped from the source but are still present in `rows`.
        key_updates: Sequences of the key-changing updates, for when a single set of ordinals
            cannot identify them.
    """

    rows: DataFrame
    size: int
    watermark: datetime | None = None
    dropped: tuple[str, ...] = ()
    key_updates: DataFrame | None = None

    def limited_to(self, columns: Collection[str]) -> Batch:
        """Return a copy of this batch with source columns not in `columns` marked as dropped."""
        batch_cols = self.rows.drop(LANDED_ORDER).columns
        return replace(self, dropped=tuple(find_dropped_columns(batch_cols, columns)))


def high_watermark(target: DataFrame, column: str = STAMPED_AT) -> datetime | None:
    """Return the maximum timestamp in a target column, or None if there is none.

    `STAMPED_AT` gives the time of the last run. `ARRIVED_AT` gives the latest applied arrival
    time, so resuming from it also picks up rows that arrived while that run was in progress.
    """
    return normalize_timestamps(target).agg(F.max(column)).first()[0]


def next_watermark(last_processed: datetime | None) -> datetime | None:
    """Return the starting watermark for the next batch, immediately after `last_processed`."""
    return last_processed and last_processed + timedelta(microseconds=1)


def changes_since(changes: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the changes that arrived at or after the watermark, or all changes if it is None.

    If the raw table is partitioned by `ARRIVAL_DATE`, earlier partitions are pruned.
    """
    if watermark is None:
        return changes
    if ARRIVAL_DATE in changes.columns:
        changes = changes.filter(col(ARRIVAL_DATE) >= watermark.date())
    return changes.filter(col(ARRIVED_AT) >= timestamp_literal(watermark))


def changes_before(changes: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the changes that arrived before the watermark, which `changes_since` excludes."""
    return changes.filter(col(ARRIVED_AT) < timestamp_literal(watermark))


def read_batch(changes: DataFrame, watermark: datetime | None = None) -> Batch:
    """Return `changes_since` as a batch that scans only the files containing its rows.

    A raw table holds the full history and a batch is read several times, but Spark cannot push
    filters on timezone-naive timestamps down to Parquet. Instead, the scan that counts the batch
    also collects its file names for file pruning.
    """
    batch_df = changes_since(changes, watermark).drop(ARRIVAL_DATE)
    if watermark is None:
        return Batch(batch_df, batch_df.count())
    try:
        file_name = batch_df.metadataColumn("_metadata").file_name
    except AnalysisException:
        return Batch(batch_df, batch_df.count(), watermark)
    rows_per_file = dict(batch_df.groupBy(file_name).count().collect())
    return Batch(
        batch_df.filter(file_name.isin(*rows_per_file)),
        sum(rows_per_file.values()),
        watermark,
    )


def find_overlapping_history(
    history: DataFrame, incoming: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Find the rows in a large history that share a sequence with incoming rows.

    Sequences increase over time, so only late or redelivered rows can overlap. Their sequences
    are materialized first. If there are few, Spark can broadcast them instead of shuffling the
    history. Parquet statistics let it skip all history before the lowest incoming sequence.
    """
    min_sequence = incoming.agg(F.min(SEQUENCE)).first()[0]
    recent = history.filter(col(SEQUENCE) >= lit(min_sequence))
    late = incoming.filter(col(SEQUENCE) <= recent.agg(F.max(SEQUENCE)).scalar())
    return semi_join_keys(
        recent, scratch.materialize(late.select(SEQUENCE).distinct()), [SEQUENCE]
    )


def with_arrival_date(changes: DataFrame) -> DataFrame:
    """Add `ARRIVAL_DATE`, the partition column for raw tables."""
    return changes.withColumn(ARRIVAL_DATE, col(ARRIVED_AT).cast("date"))


def with_run_timestamp(df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Set `STAMPED_AT` to the run timestamp, which is the same for every row the run writes."""
    return df.withColumn(STAMPED_AT, timestamp_literal(run_time))
