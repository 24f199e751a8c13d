"""Repair and cleanup jobs for stored tables. Each rewrites only the affected files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keyferry.functions.changes import all_not_null
from keyferry.functions.times import timestamp_literal
from keyferry.model import ARRIVED_AT, TableKey
from keyferry.operators import lineage, reconcile, repairs
from keyferry.operators.audits import with_validation_errors
from keyferry.operators.batches import Batch, changes_before, high_watermark
from keyferry.operators.effects import compute_batch_effects, get_final_images
from keyferry.operators.merge import delete_obsolete_keys, find_obsolete_rows
from keyferry.operators.per_key import semi_join_keys, anti_join_keys
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import StoredTable


def split_valid_changes(
    changes: DataFrame, key: TableKey, valid_table: StoredTable, quarantine: StoredTable
) -> None:
    """Write valid changes to `valid_table` and the rest, with their `problems`, to `quarantine`."""
    validated = with_validation_errors(changes, key)
    is_valid = col("problems") == ""
    quarantine.replace(validated.filter(~is_valid))
    valid_table.replace(validated.filter(is_valid).drop("problems"))


def purge_tombstones(
    table: StoredTable, key: TableKey, retention_date: datetime
) -> None:
    """Delete tombstones older than `retention_date`, along with the older rows they supersede.

    Otherwise, purging the tombstone of a duplicate key would resurrect its deleted row.
    """
    is_expired = repairs.is_expired_tombstone(retention_date)
    tombstones = repairs.find_expired_tombstones(table.read(), key, retention_date)

    def find_rows_to_purge(df: DataFrame) -> DataFrame:
        return df.filter(is_expired).union(
            find_obsolete_rows(df, tombstones, key).select(*df.columns)
        )

    subset = table.part_with(find_rows_to_purge)
    table.replace_part(
        subset, delete_obsolete_keys(subset.rows.filter(~is_expired), tombstones, key)
    )


def remove_stale_rows(
    table: StoredTable, changes: DataFrame, key: TableKey
) -> DataFrame:
    """Delete stale rows that earlier runs left behind after key changes, and return their keys."""
    target = table.read()
    applied = changes_before(changes, high_watermark(target))
    key_changes = ScratchFolder(table.spark, "moves").materialize(
        reconcile.last_moves(applied, key)
    )
    subset = table.part_with(lambda df: find_obsolete_rows(df, key_changes, key))
    table.replace_part(subset, delete_obsolete_keys(subset.rows, key_changes, key))
    return reconcile.find_stale_keys(subset.rows, key_changes, key)


def repair_duplicates(
    table: StoredTable, key: TableKey, quarantine: StoredTable
) -> DataFrame:
    """Deduplicate the table by key, and return the duplicate keys with their `removed_rows`.

    Surplus rows and rows with a null key column are quarantined first, so an interrupted run
    loses no data. A retry does not quarantine them again.
    """
    snapshot = table.whole()
    latest = repairs.get_latest_for_duplicate_keys(snapshot.rows, key)
    latest = ScratchFolder(table.spark, "survivors").materialize(latest)
    source = f"{table.path}@{snapshot.version.number}"
    if quarantine.version().notes.get("last_source") != source:
        quarantine.append(
            repairs.find_surplus_rows(snapshot.rows, latest, key), last_source=source
        )
    _replace_rows_by_key(table, latest, key)
    return latest.select(*key.columns, "removed_rows")


def resync_from_extract(
    table: StoredTable, extract: DataFrame, key: TableKey
) -> DataFrame:
    """Resync a table from a full source extract; return the corrected keys with their `action`."""
    fixes = repairs.compute_resync_fixes(table.read(), extract, key)
    fixes = ScratchFolder(table.spark, "fixes").materialize(fixes)
    _replace_rows_by_key(table, fixes, key)
    return fixes.select(*key.columns, "action")


def compact_raw_log(change_log: StoredTable, key: TableKey, cutoff: datetime) -> None:
    """Compact the change log entries that arrived before `cutoff` to one row image per key."""
    is_old = (col(ARRIVED_AT) < timestamp_literal(cutoff)).eqNullSafe(True)
    subset = change_log.part_with(lambda df: df.filter(is_old))
    old_changes = subset.rows.filter(is_old)
    with ScratchFolder(change_log.spark, "old-history") as scratch:
        effects = compute_batch_effects(
            Batch(old_changes, old_changes.count()), key, scratch
        )
        change_log.replace_part(
            subset, get_final_images(effects).union(subset.rows.filter(~is_old))
        )


def rekey_children(
    table: StoredTable,
    foreign_key: Sequence[str],
    parent_changes: DataFrame,
    parent_key: TableKey,
) -> DataFrame:
    """Update a child table's foreign key to reference the current parent keys.

    Each stored foreign key is resolved as of its row's timestamp, which this job leaves unchanged.
    Run it only on a table as the routine maintains it, not on one that was already rekeyed.

    Returns every row as now stored, with `hops` and the previous foreign key as `old_` columns.
    """
    children = table.read()
    with ScratchFolder(table.spark, "lineage") as scratch:
        key_mapping = lineage.moved_parents(
            children, foreign_key, parent_changes, parent_key, scratch
        )
        key_mapping = ScratchFolder(table.spark, "moved-parents").materialize(
            key_mapping
        )

    def rekey(df: DataFrame) -> DataFrame:
        return lineage.with_current_parent(df, foreign_key, key_mapping)

    subset = table.part_with(lambda df: rekey(df).filter(col("hops") > 0))
    table.replace_part(subset, rekey(subset.rows).drop("hops"))
    return rekey(
        children.withColumns({f"old_{name}": col(name) for name in foreign_key})
    )


def _replace_rows_by_key(table: StoredTable, updates: DataFrame, key: TableKey) -> None:
    """Upsert `updates`, replacing all rows with the same key; drop rows with a null key column."""
    has_key = all_not_null(key.columns)
    subset = table.part_with(
        lambda target: semi_join_keys(target, updates, key.columns).union(
            target.filter(~has_key)
        )
    )
    unchanged = anti_join_keys(subset.rows.filter(has_key), updates, key.columns)
    table.replace_part(subset, unchanged.union(updates.select(*unchanged.columns)))
