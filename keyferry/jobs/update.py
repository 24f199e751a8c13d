"""Create and update a stored current-state table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keyferry.functions.changes import all_not_null
from keyferry.jobs.change_feed import store_change_feed
from keyferry.model import (
    ARRIVAL_DATE,
    ARRIVED_AT,
    COMMITTED_AT,
    LANDED_ORDER,
    LOADED_AT,
    STAMPED_AT,
    TableKey,
    require_columns,
)
from keyferry.operators import merge
from keyferry.operators.batches import (
    Batch,
    changes_since,
    read_batch,
    high_watermark,
    next_watermark,
    with_arrival_date,
)
from keyferry.operators.effects import compute_batch_effects, get_final_images
from keyferry.operators.schema import (
    conform_to_schema,
    find_dropped_columns,
    evolve_schema,
    soft_drop_columns,
)
from keyferry.operators.timeline import fits_in_one_task
from keyferry.sources.raw import normalize_timestamps
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import FILE, FileSubset, StoredTable

_NEXT_ARRIVAL = "next_arrival"


@dataclass(frozen=True)
class UpdateOptions:
    """Settings that stay the same across runs.

    Attributes:
        watermark_column: The table column whose maximum is the next batch's watermark. If None,
            each batch's end is recorded in the table metadata, so batches never overlap.
        protect: Table columns that keep their values even when missing from the feed.
        require_keys: Skip changes with a null key column, which every run would reinsert.
        compare_keys: Detect key changes by comparing before- and after-image keys instead of
            using change masks.
        masks_by_file: For a raw table loaded from landed files, decode each mask with its own
            file's manifest, and take the layout from the latest readable change manifest.
        publish_feed: Also write each run's change feed, for `read_change_feed`.
    """

    watermark_column: str | None = STAMPED_AT
    protect: tuple[str, ...] = ()
    require_keys: bool = False
    compare_keys: bool = False
    masks_by_file: bool = False
    publish_feed: bool = False


DEFAULT_OPTIONS = UpdateOptions()


def table_watermark(
    table: StoredTable, options: UpdateOptions = DEFAULT_OPTIONS
) -> datetime | None:
    """Return the watermark for the next batch, or None if the table is empty or does not exist."""
    version = table.version()
    if options.watermark_column is None and version.notes.get(_NEXT_ARRIVAL):
        return datetime.fromisoformat(version.notes[_NEXT_ARRIVAL])
    column = options.watermark_column or STAMPED_AT
    return high_watermark(table.read(), column) if version.number else None


def get_pending_batch(
    table: StoredTable, changes: DataFrame, options: UpdateOptions = DEFAULT_OPTIONS
) -> Batch:
    """Return the batch of changes not yet applied to the table."""
    return read_batch(changes, table_watermark(table, options))


def create_table(
    table: StoredTable,
    full_load: DataFrame | None,
    batch: Batch,
    key: TableKey,
    run_time: datetime,
    options: UpdateOptions = DEFAULT_OPTIONS,
    **notes: Any,
) -> None:
    """Run the initial load: apply the batch to the full load, if any, and write the result."""
    if table.exists():
        raise FileExistsError(f"there already is a table at {table.path}")
    with ScratchFolder(table.spark, "first-load") as scratch:
        effects = _compute_net_changes(batch, key, options, scratch).drop(
            *batch.dropped
        )
        initial_state = merge.build_initial_state(full_load, batch.rows, key, run_time)
        outcomes = merge.compute_key_outcomes(
            initial_state, effects, key, options.protect
        )
        merge_scratch = _scratch_if_large(batch, scratch)
        merged = merge.apply_effects(
            initial_state, effects, outcomes, key, run_time, merge_scratch
        )
        table.create(merged, **notes, **_watermark_metadata(batch, options))


def merge_batch(
    table: StoredTable,
    batch: Batch,
    key: TableKey,
    run_time: datetime,
    options: UpdateOptions = DEFAULT_OPTIONS,
    **notes: Any,
) -> None:
    """Commit a batch's deletes, updates, inserts and schema changes as one new table version.

    The watermark is stored with the rows, so it advances if and only if all of them are committed.
    An interrupted run is safe to retry.
    """
    require_columns(
        table.read().columns, [*key.columns, COMMITTED_AT, LOADED_AT], table.path
    )
    with ScratchFolder(table.spark, "merge") as scratch:
        effects = _compute_net_changes(batch, key, options, scratch)
        schema = evolve_schema(
            normalize_timestamps(table.read()), get_final_images(effects)
        )
        effects = effects.drop(*batch.dropped)
        subset, outcomes = _plan_rewrite(table, schema, effects, key, options, scratch)
        target = conform_to_schema(normalize_timestamps(subset.rows), schema)
        if options.publish_feed:
            feed = merge.build_change_feed(target, effects, outcomes, key, run_time)
            notes |= store_change_feed(table, feed)
        merge_scratch = _scratch_if_large(batch, scratch)
        merged = merge.apply_effects(
            target, effects, outcomes, key, run_time, merge_scratch
        )
        table.replace_part(
            subset, merged, **notes, **_watermark_metadata(batch, options)
        )


def update_table(
    table: StoredTable,
    changes: DataFrame,
    key: TableKey,
    run_time: datetime,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> bool:
    """Apply the changes since the watermark. Return False without writing if there are none."""
    return _merge_and_compact(
        table, get_pending_batch(table, changes, options), key, run_time, options
    )


def replay_history(
    table: StoredTable,
    changes: DataFrame,
    key: TableKey,
    run_time: datetime,
    since: datetime | None = None,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> bool:
    """Apply the changes from `since` onward (all by default), ignoring the table's watermark.

    This recovers changes that earlier runs missed. Up-to-date rows keep their timestamp.
    """
    return _merge_and_compact(table, read_batch(changes, since), key, run_time, options)


def backfill_daily(
    table: StoredTable,
    changes: DataFrame,
    key: TableKey,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> list[date]:
    """Backfill pending changes as the daily runs would have, and return the arrival dates applied.

    Each run starts at the stored watermark, reads one day's arrivals and uses the following
    midnight as its run time. Pass complete days only, as late arrivals on the last day would
    fall behind the watermark. The raw table is read once, to partition the backlog by day.
    """
    pending = with_arrival_date(changes_since(changes, table_watermark(table, options)))
    with ScratchFolder(table.spark, "backlog") as scratch:
        backlog = scratch.materialize(pending, partition_by=[ARRIVAL_DATE])
        counts_by_day = dict(
            sorted(backlog.groupBy(ARRIVAL_DATE).count().dropna().collect())
        )
        for day, row_count in counts_by_day.items():
            watermark = table_watermark(table, options)
            daily_changes = changes_since(
                backlog.filter(col(ARRIVAL_DATE) == day), watermark
            )
            midnight = datetime.combine(day + timedelta(days=1), time.min)
            batch = Batch(daily_changes.drop(ARRIVAL_DATE), row_count, watermark)
            merge_batch(table, batch, key, midnight, options)
    if counts_by_day:
        table.compact()
    return list(counts_by_day)


def follow_layout(
    table: StoredTable, changes: DataFrame, options: UpdateOptions = DEFAULT_OPTIONS
) -> bool:
    """Drop, add and widen columns as the next batch would, without applying any row changes.

    Returns False without writing if the table already matches the feed's schema.
    """
    target = normalize_timestamps(table.read())
    schema = evolve_schema(target, changes.drop(ARRIVAL_DATE, LANDED_ORDER))
    dropped = find_dropped_columns(target.columns, changes.columns, options.protect)
    evolved = conform_to_schema(soft_drop_columns(target, dropped), schema)
    if (
        evolved.dtypes == target.dtypes
        and target.dropna(how="all", subset=dropped).isEmpty()
    ):
        return False
    table.replace(evolved)
    return True


def _compute_net_changes(
    batch: Batch, key: TableKey, options: UpdateOptions, scratch: ScratchFolder
) -> DataFrame:
    effects = compute_batch_effects(
        batch, key, scratch, compare_keys=options.compare_keys
    )
    return (
        effects.filter(all_not_null(key.columns)) if options.require_keys else effects
    )


def _scratch_if_large(batch: Batch, scratch: ScratchFolder) -> ScratchFolder | None:
    """Return `scratch` for large batches only; small ones are faster to shuffle than materialize."""
    return None if fits_in_one_task(batch.rows.sparkSession, batch.size) else scratch


def _merge_and_compact(
    table: StoredTable,
    batch: Batch,
    key: TableKey,
    run_time: datetime,
    options: UpdateOptions,
) -> bool:
    if not batch.size:
        return False
    merge_batch(table, batch, key, run_time, options)
    table.compact()
    return True


def _plan_rewrite(
    table: StoredTable,
    schema: StructType,
    effects: DataFrame,
    key: TableKey,
    options: UpdateOptions,
    scratch: ScratchFolder,
) -> tuple[FileSubset, DataFrame]:
    """Find the files to rewrite and each batch key's merge outcome in one column-pruned scan.

    A file is rewritten if one of its rows is removed or replaced, or if it still has a value in
    a dropped column.
    """
    snapshot = table.whole()
    has_type_change = any(
        schema[field.name].dataType != field.dataType for field in snapshot.rows.schema
    )
    if has_type_change or table.is_rewritten_whole():
        return snapshot, merge.compute_key_outcomes(
            normalize_timestamps(snapshot.rows), effects, key, options.protect
        )
    rows_with_files = table.read_with_files()
    outcomes = scratch.materialize(
        merge.compute_row_outcomes(rows_with_files, effects, key, options.protect, FILE)
    )
    affected_files = outcomes.select(FILE).dropna()
    if dropped := find_dropped_columns(
        snapshot.rows.columns, effects.columns, options.protect
    ):
        affected_files = affected_files.union(
            rows_with_files.dropna(how="all", subset=dropped).select(FILE)
        )
    return table.part_named(affected_files), merge.aggregate_row_outcomes(
        outcomes.drop(FILE)
    )


def _watermark_metadata(batch: Batch, options: UpdateOptions) -> dict[str, str | None]:
    """Return metadata that records the next watermark, or clears it if a watermark column is set."""
    if options.watermark_column:
        return {_NEXT_ARRIVAL: None}
    next_arrival = (
        next_watermark(high_watermark(batch.rows, ARRIVED_AT)) or batch.watermark
    )
    return {_NEXT_ARRIVAL: (next_arrival or datetime.min).isoformat()}
