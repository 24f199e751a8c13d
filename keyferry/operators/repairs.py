"""Compute repairs and cleanups for current-state tables and raw change logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from keyferry.functions.changes import change_time, is_tombstone, all_not_null
from keyferry.functions.times import timestamp_literal
from keyferry.model import (
    DELETE,
    LOADED_AT,
    OPERATION,
    SEQUENCE,
    STAMPED_AT,
    TableKey,
    value_columns,
)
from keyferry.operators.batches import high_watermark, with_run_timestamp
from keyferry.operators.merge import OBSOLETE_BEFORE
from keyferry.operators.per_key import max_row_per_key, repeat_rows, semi_join_keys
from keyferry.operators.schema import conform_to_schema


def get_latest_rows(target: DataFrame, key: TableKey) -> DataFrame:
    """Return the latest row per fully non-null key. `removed_rows` counts the key's other rows."""
    timestamped = target.filter(all_not_null(key.columns)).withColumn(
        "_at", change_time()
    )
    latest = max_row_per_key(
        timestamped, key.columns, ["_at", SEQUENCE], removed_rows=count("*") - 1
    )
    return latest.drop("_at")


def get_latest_for_duplicate_keys(target: DataFrame, key: TableKey) -> DataFrame:
    """Apply `get_latest_rows` to duplicate keys only. Unique keys are counted but not ranked."""
    duplicate_keys = target.groupBy(*key.columns).count().filter(col("count") > 1)
    return get_latest_rows(semi_join_keys(target, duplicate_keys, key.columns), key)


def find_surplus_rows(
    target: DataFrame, retained_rows: DataFrame, key: TableKey
) -> DataFrame:
    """Return the duplicate and null-key rows to remove from the target, each with a `reason`."""
    candidates = semi_join_keys(target, retained_rows, key.columns)
    signed_counts = candidates.withColumn("_copies", lit(1)).unionByName(
        retained_rows.select(*target.columns).withColumn("_copies", lit(-1))
    )
    surplus_counts = signed_counts.groupBy(*target.columns).agg(
        F.sum("_copies").alias("_copies")
    )
    duplicates = repeat_rows(surplus_counts, "_copies", target.columns)
    null_key_rows = target.filter(~all_not_null(key.columns)).withColumn(
        "reason", lit("null_key")
    )
    return duplicates.withColumn("reason", lit("repeated_key")).union(null_key_rows)


def find_expired_tombstones(
    target: DataFrame, key: TableKey, retention_date: datetime
) -> DataFrame:
    """Return the time of each key's latest expired tombstone, as `OBSOLETE_BEFORE`."""
    expired = target.filter(is_expired_tombstone(retention_date))
    return expired.groupBy(*key.columns).agg(
        F.max(change_time()).alias(OBSOLETE_BEFORE)
    )


def is_expired_tombstone(retention_date: datetime) -> Column:
    """Return whether the row is a tombstone strictly older than `retention_date`. Never null."""
    return is_tombstone() & (
        change_time() < timestamp_literal(retention_date)
    ).eqNullSafe(True)


def compute_resync_fixes(
    target: DataFrame, extract: DataFrame, key: TableKey
) -> DataFrame:
    """Return the correct row and its `action` for each out-of-sync or duplicated target key.

    'loaded' uses the extract's row, and 'tombstoned' soft-deletes a row no longer in the source.
    'kept' retains the latest duplicate if it matches the extract or is newer than it. Changed rows
    are timestamped with the table's current watermark so that no pending change is skipped.
    """
    watermark = high_watermark(target)
    extracted_at = high_watermark(extract, LOADED_AT)
    values = struct(*value_columns(extract.columns, key))
    tombstone_fields = {
        OPERATION: lit(DELETE),
        STAMPED_AT: timestamp_literal(watermark),
    }
    latest_target = get_latest_rows(target, key).select(
        *key.columns,
        struct(*target.columns).alias("_stored"),
        when(~is_tombstone(), values).alias("_live_values"),
        (change_time() > timestamp_literal(extracted_at)).alias("_is_newer"),
        "removed_rows",
    )
    source = conform_to_schema(
        with_run_timestamp(extract, watermark), target.schema
    ).select(
        *key.columns,
        struct(*target.columns).alias("_source"),
        values.alias("_source_values"),
    )
    is_current = col("_is_newer") | col("_live_values").eqNullSafe(
        col("_source_values")
    )
    in_source = col("_source").isNotNull()
    action = when(is_current, "kept").when(in_source, "loaded").otherwise("tombstoned")
    tombstone = col("_stored")
    for name, value in tombstone_fields.items():
        tombstone = tombstone.withField(name, value)
    row = (
        when(is_current, col("_stored"))
        .when(in_source, col("_source"))
        .otherwise(tombstone)
    )
    return (
        latest_target.join(source, list(key.columns), "full")
        .filter((action != "kept") | (col("removed_rows") > 0))
        .select(inline(array(row)), action.alias("action"))
    )
