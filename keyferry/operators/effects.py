"""Reduce a batch of changes to one net effect per key.

An effect consists of the key's final image, with the batch's columns, and `MOVED_AT`, the time of
the first move (primary key change) away from the key. If rows only moved away from a key, its
image columns are null. The final image is the highest-ranked insert, update or delete that is not
superseded by a move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from keyferry.functions.changes import (
    change_position,
    change_time,
    is_before_image,
    is_data_change,
    all_not_null,
    supersedes,
)
from keyferry.functions.times import timestamp_literal
from keyferry.model import (
    COMMITTED_AT,
    HEADER_COLUMNS,
    LANDED_ORDER,
    LOADED_AT,
    OPERATION,
    SEQUENCE,
    TableKey,
    require_columns,
)
from keyferry.operators.batches import Batch
from keyferry.operators.key_changes import (
    IS_MOVE,
    SUPERSEDED,
    before_images,
    flag_superseded,
    filter_key_changing_updates,
    find_key_changes_by_value,
    nullify_non_key_columns,
)
from keyferry.operators.per_key import (
    max_row_per_key,
    join_per_key,
    min_row_per_key,
    ranking_struct,
    semi_join_keys,
)
from keyferry.operators.timeline import fits_in_one_task
from keyferry.sources.scratch import ScratchFolder

# Columns used to rank the changes of a key. There is no fallback to the load time here.
RANK_COLUMNS = (COMMITTED_AT, SEQUENCE)

MOVED_AT = "_left_at"

_IS_RESOLVED = "_is_clear"
_LAST_MOVE = "_last_move"


def final_images(changes: DataFrame, key: TableKey) -> DataFrame:
    """Return the highest-ranked insert, update or delete per key, without following key changes."""
    return max_row_per_key(changes.filter(is_data_change()), key.columns, RANK_COLUMNS)


def get_earliest_before_images(moves: DataFrame, key: TableKey) -> DataFrame:
    """Return the lowest-ranked before-image per key: the row's state before its first move."""
    return min_row_per_key(moves.filter(is_before_image()), key.columns, RANK_COLUMNS)


def has_image() -> Column:
    """Return whether an effect includes a final image."""
    return col(OPERATION).isNotNull()


def get_final_images(effects: DataFrame) -> DataFrame:
    """Extract the final images from the effects as plain change rows."""
    return effects.filter(has_image()).drop(MOVED_AT)


def compute_batch_effects(
    batch: Batch, key: TableKey, scratch: ScratchFolder, *, compare_keys: bool = False
) -> DataFrame:
    """Compute the effects of a batch once and materialize them in the scratch folder.

    Args:
        compare_keys: Detect key changes by comparing before and after keys instead of using masks.
    """
    require_columns(
        batch.rows.columns, [*key.columns, *HEADER_COLUMNS, LOADED_AT], "the batch"
    )
    key_updates = batch.key_updates
    if compare_keys:
        key_updates = find_key_changes_by_value(batch.rows, key)
    elif key_updates is None and key.ordinals:
        key_updates = filter_key_changing_updates(batch.rows, key).select(SEQUENCE)
    return _compute_effects_with_scratch(batch, key_updates, key, scratch).drop(
        LANDED_ORDER
    )


def compute_ordered_effects(
    changes: DataFrame,
    moves: DataFrame,
    keys: Sequence[str],
    spread: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Compute the effects of a batch with the given moves by sorting each key's changes.

    Args:
        spread: Passed through to `flag_superseded`.
        aggregates: Additional per-key aggregations over the output of `flag_superseded`.
    """
    row_struct = ranking_struct(changes.columns, keys, RANK_COLUMNS)
    is_move = col(IS_MOVE)
    aggregated = (
        flag_superseded(changes.filter(is_data_change()), moves, keys, spread)
        .groupBy(*keys)
        .agg(
            F.max(when(~is_move & ~col(SUPERSEDED), row_struct)).alias("_image"),
            F.min(when(is_move, row_struct)).alias("_first_move"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    moved_at = change_time("_first_move").alias(MOVED_AT)
    return aggregated.select(*_image_columns(changes, keys), moved_at, *aggregates)


def _compute_effects_with_scratch(
    batch: Batch, key_updates: DataFrame | None, key: TableKey, scratch: ScratchFolder
) -> DataFrame:
    changes = batch.rows
    if key_updates is None:
        return scratch.materialize(
            final_images(changes, key).withColumn(MOVED_AT, timestamp_literal(None))
        )
    keys_only = nullify_non_key_columns(changes, key)
    if fits_in_one_task(changes.sparkSession, batch.size):
        return scratch.materialize(
            compute_ordered_effects(
                changes, before_images(keys_only, key_updates), key.columns
            )
        )
    # Materialize each small join input first, so Spark knows its size when planning the next join.
    moves = scratch.materialize(
        before_images(keys_only, scratch.materialize(key_updates))
    )
    return _compute_large_batch_effects(
        changes.filter(is_data_change()), moves, key.columns, scratch
    )


def _compute_large_batch_effects(
    images: DataFrame, moves: DataFrame, keys: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Compute the same result as `compute_ordered_effects` with far less shuffling.

    For almost every key, a few max aggregates show that either its highest-ranked image is final
    or all its images are superseded. These use map-side aggregation, so only one row per task and
    key is shuffled. Changes are sorted only for the keys that remain unresolved.
    """
    candidates = scratch.materialize(_aggregate_effects(images, moves, keys))
    resolved = candidates.filter(_IS_RESOLVED).select(*images.columns, MOVED_AT)
    unresolved_keys = scratch.materialize(
        candidates.filter(~col(_IS_RESOLVED)).select(*keys, _LAST_MOVE)
    )
    if unresolved_keys.isEmpty():
        return resolved

    may_be_final = ~supersedes(col(_LAST_MOVE), change_position(images))
    unresolved_images = scratch.materialize(
        join_per_key(images, unresolved_keys, keys, "left_semi", may_be_final)
    )
    unresolved_moves = semi_join_keys(moves, unresolved_keys, keys)
    remaining_effects = compute_ordered_effects(
        unresolved_images, unresolved_moves, keys, spread=unresolved_images.union(moves)
    )
    return resolved.union(scratch.materialize(remaining_effects))


def _aggregate_effects(
    images: DataFrame, moves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's candidate effect (valid if `_IS_RESOLVED`) and last move position."""
    is_move = is_before_image()
    row_struct = ranking_struct(images.columns, keys, RANK_COLUMNS)
    position = change_position(images)

    def upper_bound(condition: Column) -> Column:
        return struct(
            F.max(when(condition, position.sequence)).alias("sequence"),
            F.max(when(condition, position.time)).alias("time"),
        )

    aggregated = (
        images.union(moves.filter(all_not_null(keys)))
        .groupBy(*keys)
        .agg(
            F.max(when(~is_move, row_struct)).alias("_top"),
            F.min(when(is_move, row_struct)).alias("_first_move"),
            F.max(when(is_move, position)).alias(_LAST_MOVE),
            upper_bound(~is_move).alias("_all_images"),
            upper_bound(is_move).alias("_all_moves"),
        )
    )
    top_is_final = ~supersedes(col("_all_moves"), change_position(images, "_top"))
    all_superseded = supersedes(col(_LAST_MOVE), col("_all_images"))
    return aggregated.withColumn("_image", when(top_is_final, col("_top"))).select(
        *_image_columns(images, keys),
        change_time("_first_move").alias(MOVED_AT),
        _LAST_MOVE,
        (top_is_final | all_superseded).alias(_IS_RESOLVED),
    )


def _image_columns(changes: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name if name in keys else f"_image.{name}" for name in changes.columns]
