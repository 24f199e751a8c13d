"""Merge a batch of changes into a current-state table.

The batch is first reduced to one effect per key (see `effects`): when the key was first vacated,
if ever, and its final image, if any. The effects are then applied to the target:

1. rows older than the time their key was vacated are deleted;
2. remaining rows older than their key's final image are replaced by it;
3. a final image whose key has no remaining row is inserted.

A source delete is treated like any other image and stored as a tombstone. Null keys form one
group in the batch but match nothing in the target, so their final image is always inserted.

The target is scanned twice. The first scan reads its keys and timestamps to compute the outcome
for each key in the batch, which determines the updates, the inserts and the files to rewrite.
The second reads all columns to carry over the unchanged rows.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, when, zeroifnull

from keyferry.functions.changes import (
    change_time,
    is_data_change,
    is_tombstone,
    all_not_null,
)
from keyferry.functions.times import timestamp_literal
from keyferry.model import (
    ARRIVAL_DATE,
    COMMITTED_AT,
    LANDED_ORDER,
    LOADED_AT,
    OPERATION,
    TableKey,
    require_columns,
)
from keyferry.operators.batches import read_batch, with_run_timestamp
from keyferry.operators.effects import (
    MOVED_AT,
    compute_batch_effects,
    get_final_images,
    has_image,
    compute_ordered_effects,
)
from keyferry.operators.key_changes import (
    IS_MOVE,
    SUPERSEDED,
    find_moves,
    nullify_non_key_columns,
)
from keyferry.operators.per_key import max_row_per_key, join_per_key, repeat_rows
from keyferry.operators.schema import (
    conform_to_schema,
    find_dropped_columns,
    evolve_schema,
    soft_drop_columns,
)
from keyferry.sources.raw import normalize_timestamps
from keyferry.sources.scratch import ScratchFolder

OBSOLETE_BEFORE = "_obsolete_before"
CHANGE_TYPE = "change_type"

_STORED_AT = "_stored_at"
_DELETED = "_deleted"
_REPLACED = "_replaced"
_REMAINING = "_remaining"


def apply_changes(
    target: DataFrame,
    batch: DataFrame,
    key: TableKey,
    run_time: datetime,
    protect: Collection[str] = (),
) -> DataFrame:
    """Run the full merge on plain DataFrames and return the updated target.

    The batch's effects are materialized eagerly to a scratch folder that the result reads from.

    Args:
        protect: Target columns that keep their values even though they are missing from the feed.
    """
    require_columns(
        target.columns, [*key.columns, COMMITTED_AT, LOADED_AT], "the target"
    )
    target = normalize_timestamps(target)
    batch = normalize_timestamps(batch)
    effects = compute_batch_effects(
        read_batch(batch), key, ScratchFolder(batch.sparkSession, "effects")
    )
    outcomes = compute_key_outcomes(target, effects, key, protect)
    return apply_effects(target, effects, outcomes, key, run_time)


def upsert_newer(
    target: DataFrame, batch: DataFrame, key: TableKey, run_time: datetime
) -> DataFrame:
    """Run `apply_changes` without key change handling: masks are ignored and no row is removed."""
    return apply_changes(target, batch, TableKey(key.columns), run_time)


def bootstrap(
    full_load: DataFrame | None, changes: DataFrame, key: TableKey, run_time: datetime
) -> DataFrame:
    """Build a new current-state DataFrame by applying all changes to the full load, if any."""
    full_load = full_load and normalize_timestamps(full_load)
    changes = normalize_timestamps(changes)
    initial_state = build_initial_state(
        full_load, changes.drop(ARRIVAL_DATE), key, run_time
    )
    return apply_changes(initial_state, changes, key, run_time)


def build_initial_state(
    full_load: DataFrame | None, changes: DataFrame, key: TableKey, run_time: datetime
) -> DataFrame:
    """Build the initial current-state table from the full load, if any, with null CDC headers.

    A full load read from landed files is deduplicated to the last line per key, and its rows with
    a null key column are dropped.
    """
    if full_load is None:
        full_load = changes.limit(0)
    elif LANDED_ORDER in full_load.columns:
        valid_rows = full_load.filter(all_not_null(key.columns))
        full_load = max_row_per_key(valid_rows, key.columns, [LANDED_ORDER])
    timestamped = with_run_timestamp(full_load, run_time)
    return conform_to_schema(timestamped, evolve_schema(timestamped, changes)).drop(
        LANDED_ORDER
    )


def live_rows(target: DataFrame) -> DataFrame:
    """Filter out the tombstones from a current-state table."""
    return target.filter(~is_tombstone())


def delete_obsolete_keys(
    target: DataFrame, cutoffs: DataFrame, key: TableKey
) -> DataFrame:
    """Remove the rows strictly older than their key's `OBSOLETE_BEFORE` in `cutoffs`."""
    return join_per_key(target, cutoffs, key.columns, "left_anti", _is_obsolete())


def find_obsolete_rows(
    target: DataFrame, cutoffs: DataFrame, key: TableKey
) -> DataFrame:
    """Return the rows that `delete_obsolete_keys` removes, joined with their key's cutoffs."""
    return join_per_key(target, cutoffs, key.columns, "inner", _is_obsolete())


def compute_key_outcomes(
    target: DataFrame, effects: DataFrame, key: TableKey, protect: Collection[str] = ()
) -> DataFrame:
    """Count the deleted, replaced and remaining target rows for each key present in both inputs."""
    return aggregate_row_outcomes(compute_row_outcomes(target, effects, key, protect))


def compute_row_outcomes(
    target: DataFrame,
    effects: DataFrame,
    key: TableKey,
    protect: Collection[str] = (),
    origin_column: str | None = None,
) -> DataFrame:
    """Return the key and the deleted and replaced flags of each target row matching an effect.

    Args:
        protect: Target columns that an image inherits from the row it replaces.
        origin_column: An optional target column to include. Its value is kept for deleted or
            replaced rows and is null otherwise.
    """
    protected_names = {name.lower() for name in protect}
    target_only_columns = find_dropped_columns(target.columns, effects.columns)
    preserved_columns = [
        name for name in target_only_columns if name.lower() in protected_names
    ]
    # A target row without any timestamp is never considered older than a change.
    timestamped = target.withColumn(
        _STORED_AT, coalesce(change_time(), timestamp_literal(datetime.max))
    )
    is_deleted = (col(_STORED_AT) < col(MOVED_AT)).eqNullSafe(True)
    is_obsolete = col(_STORED_AT) < col(OBSOLETE_BEFORE)
    return join_per_key(
        timestamped, _get_delete_cutoffs(effects, key), key.columns
    ).select(
        *key.columns,
        *preserved_columns,
        is_deleted.alias(_DELETED),
        (is_obsolete & ~is_deleted).alias(_REPLACED),
        *(
            [when(is_obsolete, col(origin_column)).alias(origin_column)]
            if origin_column
            else []
        ),
    )


def aggregate_row_outcomes(row_outcomes: DataFrame) -> DataFrame:
    """Aggregate `compute_row_outcomes` output, without an origin column, into per-key counts."""
    return row_outcomes.groupBy(*row_outcomes.drop(_DELETED, _REPLACED).columns).agg(
        count_if(_DELETED).alias(_DELETED),
        count_if(_REPLACED).alias(_REPLACED),
        count_if(~col(_DELETED)).alias(_REMAINING),
    )


def apply_effects(
    target: DataFrame,
    effects: DataFrame,
    outcomes: DataFrame,
    key: TableKey,
    run_time: datetime,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Apply the deletes, updates and inserts to the target, evolving the schema to fit both sides.

    Full target rows are joined to just one cutoff per key, which Spark can often broadcast. The
    target may be any subset of the table that contains all rows deleted or replaced according to
    `compute_key_outcomes`.

    Args:
        scratch: Recommended for large batches. Nearly every image is written exactly once, so
            only the outcomes of the exceptions are materialized here. As long as those are few,
            no images are shuffled.
    """
    max_copies = None
    if scratch is not None:
        outcomes = scratch.materialize(_filter_non_default_outcomes(outcomes, key))
        max_copies = outcomes.agg(F.max(_REPLACED)).first()[0] or 1
    upserts = _build_upsert_rows(effects, outcomes, key, run_time, max_copies).drop(
        CHANGE_TYPE
    )
    unchanged = delete_obsolete_keys(target, _get_delete_cutoffs(effects, key), key)
    dropped_columns = find_dropped_columns(target.columns, upserts.columns)
    schema = evolve_schema(target, upserts)
    return conform_to_schema(
        soft_drop_columns(unchanged, dropped_columns), schema
    ).union(conform_to_schema(upserts, schema))


def build_change_feed(
    target: DataFrame,
    effects: DataFrame,
    outcomes: DataFrame,
    key: TableKey,
    run_time: datetime,
) -> DataFrame:
    """Build the row-level change feed that results from applying the effects to the target.

    `CHANGE_TYPE` is 'delete' or 'update_before' for deleted or replaced target rows, and
    'update_after' or 'insert' for upserted rows.
    """
    is_deleted = change_time() < col(MOVED_AT)
    obsolete_rows = find_obsolete_rows(
        target, _get_delete_cutoffs(effects, key), key
    ).select(
        when(is_deleted, "delete").otherwise("update_before").alias(CHANGE_TYPE),
        *target.columns,
    )
    upserts = _build_upsert_rows(effects, outcomes, key, run_time)
    schema = evolve_schema(obsolete_rows, upserts)
    return conform_to_schema(obsolete_rows, schema).union(
        conform_to_schema(upserts, schema)
    )


def count_outcomes(target: DataFrame, batch: DataFrame, key: TableKey) -> DataFrame:
    """Dry-run the merge and return seven rows of outcome and row_count.

    Each batch row is 'ignored' (no image), 'superseded' (its key was vacated), 'outranked' (not
    the final image), 'inserted', 'updated' or 'not_newer'. 'ods_deleted' counts target rows.
    """
    key_only_batch = nullify_non_key_columns(batch, key)
    is_change = ~col(IS_MOVE)
    is_superseded = col(SUPERSEDED)
    image_counts = {
        "_superseded_images": count_if(is_change & is_superseded),
        "_standing_images": count_if(is_change & ~is_superseded),
    }
    effects = compute_ordered_effects(
        key_only_batch,
        find_moves(key_only_batch, key),
        key.columns,
        spread=batch,
        **image_counts,
    )
    effects = ScratchFolder(batch.sparkSession, "dry-run").materialize(
        effects.select(
            *key.columns, OPERATION, COMMITTED_AT, LOADED_AT, MOVED_AT, *image_counts
        )
    )
    final_image_count = has_image().cast("long")
    count_exprs = {
        "superseded": col("_superseded_images"),
        "outranked": col("_standing_images") - final_image_count,
        "inserted": when(_has_no_remaining_rows(), final_image_count),
        "updated": when(col(_REPLACED) > 0, final_image_count),
        "not_newer": when(
            ~_has_no_remaining_rows() & (col(_REPLACED) == 0), final_image_count
        ),
        "ods_deleted": col(_DELETED),
    }
    counts_per_key = effects.join(
        compute_key_outcomes(target, effects, key), list(key.columns), "left"
    ).select(*(count.alias(outcome) for outcome, count in count_exprs.items()))
    ignored = batch.agg(count_if(~is_data_change().eqNullSafe(True)).alias("ignored"))
    outcome_names = ["ignored", *count_exprs]
    totals = ignored.unionByName(counts_per_key, allowMissingColumns=True).agg(
        *(zeroifnull(F.sum(outcome)).alias(outcome) for outcome in outcome_names)
    )
    return totals.unpivot([], outcome_names, "outcome", "row_count")


def _get_delete_cutoffs(effects: DataFrame, key: TableKey) -> DataFrame:
    cutoff = greatest(MOVED_AT, change_time())
    return effects.select(*key.columns, MOVED_AT, cutoff.alias(OBSOLETE_BEFORE))


def _filter_non_default_outcomes(outcomes: DataFrame, key: TableKey) -> DataFrame:
    """Keep the outcomes that cause an image to be written differently from a plain insert."""
    if outcomes.drop(*key.columns, _DELETED, _REPLACED, _REMAINING).columns:
        return outcomes
    return outcomes.filter(~_has_no_remaining_rows() & (col(_REPLACED) != 1))


def _build_upsert_rows(
    effects: DataFrame,
    outcomes: DataFrame,
    key: TableKey,
    run_time: datetime,
    max_copies: int | None = None,
) -> DataFrame:
    """Emit each final image once if its key has no remaining rows, else once per replaced row."""
    upsert_columns = {
        CHANGE_TYPE: when(_has_no_remaining_rows(), "insert").otherwise("update_after"),
        "_copies": when(_has_no_remaining_rows(), 1).otherwise(col(_REPLACED)),
    }
    images = (
        get_final_images(effects)
        .join(outcomes, list(key.columns), "left")
        .withColumns(upsert_columns)
    )
    images = images.drop(_DELETED, _REPLACED, _REMAINING)
    return with_run_timestamp(
        repeat_rows(images, "_copies", key.columns, max_copies), run_time
    )


def _is_obsolete() -> Column:
    return change_time() < col(OBSOLETE_BEFORE)


def _has_no_remaining_rows() -> Column:
    return zeroifnull(_REMAINING) == 0
