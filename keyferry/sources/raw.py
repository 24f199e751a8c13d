"""Readers for raw change tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from keyferry.functions.names import normalize_name
from keyferry.functions.times import to_utc_ntz, parse_iso_timestamp, parse_timestamp
from keyferry.model import (
    ARRIVED_AT,
    COMMITTED_AT,
    CORRUPT_RECORD,
    DEFAULT_FORMAT,
    LANDED_ORDER,
    LINE_COLUMNS,
    LOADED_AT,
    STAMPED_AT,
    FeedFormat,
    LayoutError,
)
from keyferry.sources.tables import StoredTable

_TIME_COLUMNS = (COMMITTED_AT, LOADED_AT, ARRIVED_AT, STAMPED_AT)


def open_raw_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a `StoredTable` for a loader to write to, partitioned by arrival date."""
    return StoredTable(spark, path, partition_by=col(ARRIVED_AT).cast("date"))


def is_raw_table(table: StoredTable) -> bool:
    """Return whether a loader has populated the table with change records."""
    version = table.version()
    return "from_landed_lines" in version.notes and ARRIVED_AT in version.schema.names


def read_raw(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    since: datetime | None = None,
    order_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a raw folder with schema merging and normalized column names.

    The path may also point to a `StoredTable`. If a landing job populates that table, corrupt
    records and line provenance columns are dropped.

    Args:
        since: The earliest arrival time needed. Earlier date partitions are pruned from tables
            written through `open_raw_table`.
        order_columns: If given, the columns used to build `LANDED_ORDER` for landed lines.
    """
    table = StoredTable(spark, path)
    if not table.exists():
        return normalize_columns(spark.read.load(path, file_format, mergeSchema=True))
    if not table.version().notes.get("from_landed_lines"):
        return normalize_columns(table.read())
    start_date = (since or datetime.min).date().isoformat()
    df = table.partitions(lambda arrival_date: arrival_date >= start_date).rows
    if CORRUPT_RECORD in df.columns:
        df = df.filter(col(CORRUPT_RECORD).isNull())
    if order_columns:
        df = df.select(struct(*order_columns).alias(LANDED_ORDER), "*")
    return df.drop(*LINE_COLUMNS, CORRUPT_RECORD)


def read_changes(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    feed_format: FeedFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read a change table with `read_raw` and normalize its timestamps, as the operators expect."""
    return normalize_timestamps(read_raw(spark, path, file_format), feed_format)


def standardize(df: DataFrame, feed_format: FeedFormat = DEFAULT_FORMAT) -> DataFrame:
    """Normalize the column names and timestamps of changes or stored rows from other sources."""
    return normalize_timestamps(normalize_columns(df), feed_format)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raise `LayoutError` if the normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise LayoutError(f"several columns would be named {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def normalize_timestamps(
    df: DataFrame, feed_format: FeedFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Convert string and timezone-aware replication timestamps to `timestamp_ntz` in UTC.

    The commit time comes from the source and becomes null if malformed, so that the load time is
    used as a fallback. The data lake writes the other timestamps itself, so they must be valid.
    """
    parse_commit_time = (
        parse_iso_timestamp if feed_format.iso_times else parse_timestamp
    )
    dtypes, converted_cols = dict(df.dtypes), {}
    for name in _TIME_COLUMNS:
        column = col(name)
        if dtypes.get(name) == "timestamp":
            converted_cols[name] = to_utc_ntz(column)
        elif dtypes.get(name) == "string" and name == COMMITTED_AT:
            converted_cols[name] = parse_commit_time(column)
        elif dtypes.get(name) == "string":
            converted_cols[name] = coalesce(
                parse_iso_timestamp(column), column.cast("timestamp_ntz")
            )
    return df.withColumns(converted_cols) if converted_cols else df
