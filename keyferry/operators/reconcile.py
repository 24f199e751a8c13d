"""Reconcile a current-state table against its source and its change log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from keyferry.functions.changes import (
    change_time,
    exact_sum,
    is_data_change,
    concat_matching_labels,
    all_not_null,
    operation_is,
)
from keyferry.functions.masks import mask_from_conditions
from keyferry.model import (
    BEFORE,
    DELETE,
    INSERT,
    MASK,
    OPERATION,
    SEQUENCE,
    UPDATE,
    TableKey,
    source_columns,
    value_columns,
)
from keyferry.operators.effects import get_final_images
from keyferry.operators.key_changes import find_moves
from keyferry.operators.merge import OBSOLETE_BEFORE, live_rows, find_obsolete_rows


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: TableKey, ordinals: Mapping[str, int]
) -> DataFrame:
    """Return the CDC rows, with change masks and before-images, between two full snapshots.

    Args:
        ordinals: The manifest ordinal of every source column.
    """
    value_cols = value_columns(new_df.columns, key)
    joined = _pack_values(old_df, key, value_cols, "_old").join(
        _pack_values(new_df, key, value_cols, "_new"), list(key.columns), "full"
    )
    old_row, new_row = col("_old"), col("_new")
    is_insert = old_row.isNull()
    is_delete = new_row.isNull()
    mask_conditions = {
        ordinals[name]: is_insert | is_delete for name in key.columns
    } | {
        ordinals[name]: is_insert
        | (~is_delete & ~old_row[name].eqNullSafe(new_row[name]))
        for name in value_cols
    }

    def build_image(operation: Column, row: Column) -> Column:
        return struct(operation.alias(OPERATION), row.alias("_values"))

    images = array(
        build_image(when(is_delete, DELETE).otherwise(BEFORE), old_row),
        build_image(when(is_insert, INSERT).otherwise(UPDATE), new_row),
    )
    return (
        joined.filter(~old_row.eqNullSafe(new_row))
        .select(
            *key.columns,
            mask_from_conditions(mask_conditions).alias(MASK),
            inline(images),
        )
        .filter(col("_values").isNotNull())
        .select("*", "_values.*")
        .select(OPERATION, MASK, *source_columns(new_df.columns))
    )


def reconcile_rows(target: DataFrame, extract: DataFrame, key: TableKey) -> DataFrame:
    """Return the keys where the live target rows differ from a full source extract.

    The finding is the first of 'extra', 'missing', 'repeated' or 'different' that applies.
    """
    value_cols = value_columns(extract.columns, key)
    target_by_key = (
        live_rows(target)
        .groupBy(*key.columns)
        .agg(count("*").alias("live_rows"), F.min(struct(*value_cols)).alias("_stored"))
    )
    joined = target_by_key.join(
        _pack_values(extract, key, value_cols, "_source"), list(key.columns), "full"
    )
    target_row = col("_stored")
    source_row = col("_source")
    finding = (
        when(source_row.isNull(), "extra")
        .when(target_row.isNull(), "missing")
        .when(col("live_rows") > 1, "repeated")
        .when(target_row != source_row, "different")
    )
    differing_columns = concat_matching_labels(
        {name: ~target_row[name].eqNullSafe(source_row[name]) for name in value_cols}
    )
    return joined.filter(finding.isNotNull()).select(
        *key.columns,
        finding.alias("finding"),
        zeroifnull("live_rows").alias("live_rows"),
        when(finding == "different", differing_columns).alias("differing_columns"),
    )


def find_orphan_references(
    children: DataFrame,
    parents: DataFrame,
    parent_changes: DataFrame,
    key: TableKey,
    amount_col: str,
) -> DataFrame:
    """Return the foreign keys in live child rows that have no live parent row.

    The `cause` comes from the key's latest event in the parent feed: 'not_applied' for an insert
    or update, 'deleted' for a delete, 'key_changed' for a key change, or 'unknown' if there is no
    event. Also returns that event's `last_seq`, the `child_rows` count and their `total` amount.
    """
    keys = list(key.columns)
    live_children = live_rows(children).filter(all_not_null(key.columns))
    referenced_keys = live_children.groupBy(*keys).agg(
        count("*").alias("child_rows"),
        exact_sum(live_children, amount_col).alias("total"),
    )
    orphans = referenced_keys.join(
        live_rows(parents).select(*keys).distinct(), keys, "left_anti"
    )

    events = parent_changes.filter(is_data_change()).unionByName(
        find_moves(parent_changes, key)
    )
    is_upsert = operation_is(INSERT, UPDATE)
    is_delete = operation_is(DELETE)
    event = struct(SEQUENCE, is_upsert.alias("writes"), is_delete.alias("deletes"))
    latest_events = (
        events.filter(all_not_null([SEQUENCE]))
        .groupBy(*keys)
        .agg(F.max(event).alias("_last"))
    )
    latest_event = col("_last")
    cause = (
        when(latest_event.isNull(), "unknown")
        .when(latest_event.writes, "not_applied")
        .when(latest_event.deletes, "deleted")
        .otherwise("key_changed")
    )
    return orphans.join(latest_events, keys, "left").select(
        *keys,
        cause.alias("cause"),
        latest_event[SEQUENCE].alias("last_seq"),
        "child_rows",
        "total",
    )


def reconcile_totals(
    target: DataFrame, extract: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Compare source and target counts and exact totals, per group and overall (`is_overall`)."""
    combined = extract.select(
        group_col, amount_col, lit(True).alias("_in_source")
    ).union(live_rows(target).select(group_col, amount_col, lit(False)))
    in_source = col("_in_source")
    per_group = combined.groupBy(group_col).agg(
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("ods_rows"),
        exact_sum(combined, amount_col, in_source).alias("source_total"),
        exact_sum(combined, amount_col, ~in_source).alias("ods_total"),
    )
    # Unlike a rollup, this returns the overall row even when both inputs are empty.
    metric_cols = [name for name in per_group.columns if name != group_col]
    overall = per_group.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )
    metrics_match = (col("source_rows") == col("ods_rows")) & (
        col("source_total") == col("ods_total")
    )
    return (
        per_group.withColumn("is_overall", lit(False))
        .unionByName(
            overall.withColumn("is_overall", lit(True)), allowMissingColumns=True
        )
        .withColumn("agrees", metrics_match)
    )


def last_moves(applied_changes: DataFrame, key: TableKey) -> DataFrame:
    """Return the time of the latest key change for each old key, as `OBSOLETE_BEFORE`."""
    key_changes = find_moves(applied_changes, key)
    return key_changes.groupBy(*key.columns).agg(
        F.max(change_time()).alias(OBSOLETE_BEFORE)
    )


def find_stale_keys(
    target: DataFrame, key_changes: DataFrame, key: TableKey
) -> DataFrame:
    """Return the keys that still have rows older than their key change in `last_moves`.

    Rows at or after the key change are not stale, since the key may have been reused.
    """
    return (
        find_obsolete_rows(target, key_changes, key)
        .groupBy(*key.columns)
        .agg(
            count("*").alias("stale_rows"),
            F.max(change_time()).alias("row_time"),
            F.max(OBSOLETE_BEFORE).alias("moved_at"),
        )
    )


def find_missed_changes(
    target: DataFrame, effects: DataFrame, key: TableKey
) -> DataFrame:
    """Return the keys whose final image in `effects` should be in the target but never arrived."""
    expected = get_final_images(effects).filter(all_not_null(key.columns))
    target_by_key = target.groupBy(*key.columns).agg(
        F.max(change_time()).alias("ods_time")
    )
    target_time = col("ods_time")
    finding = when(target_time.isNull(), "absent").when(
        target_time < change_time(), "outdated"
    )
    return (
        expected.join(target_by_key, list(key.columns), "left")
        .filter(finding.isNotNull())
        .select(
            *key.columns,
            finding.alias("finding"),
            SEQUENCE,
            OPERATION,
            change_time().alias("change_time"),
            "ods_time",
        )
    )


def _pack_values(
    df: DataFrame, key: TableKey, value_cols: Sequence[str], alias: str
) -> DataFrame:
    return df.select(*key.columns, struct(*value_cols).alias(alias))
