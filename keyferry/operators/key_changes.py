"""Detect and handle updates that change the primary key.

Such an update arrives as a before-image under the old key and an update under the new one.
A plain upsert would insert the new key and leave a stale row under the old one indefinitely.
This module calls that before-image a "move": it marks the old key as vacated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from keyferry.functions.changes import (
    change_position,
    change_time,
    changes_key,
    is_before_image,
    all_not_null,
    operation_is,
    sequence_or_zero,
    supersedes,
)
from keyferry.functions.masks import is_bit_set
from keyferry.model import (
    BEFORE,
    COMMITTED_AT,
    LOADED_AT,
    MASK,
    SEQUENCE,
    UPDATE,
    TableKey,
    value_columns,
)
from keyferry.operators.per_key import semi_join_keys
from keyferry.operators.timeline import Timeline, later
from keyferry.sources.scratch import ScratchFolder

IS_MOVE = "_is_move"
SUPERSEDED = "_superseded"

# Up to this many moves per key, joining changes to moves is cheaper than sorting the changes.
_MAX_MOVES_TO_JOIN = 32


def filter_key_changing_updates(changes: DataFrame, key: TableKey) -> DataFrame:
    """Return the updates whose change mask flags at least one key column."""
    return changes.filter(changes_key(key))


def find_key_changes_by_value(changes: DataFrame, key: TableKey) -> DataFrame:
    """Return the sequences of updates whose key differs from that of their before-image.

    This ignores the change mask, so it works even if masks are wrong or the key's ordinal has
    shifted, but it shuffles the keys of all updates. Conflicting duplicates resolve to the
    smallest key, compared as a struct.
    """
    key_struct = struct(*key.columns)
    images = changes.filter(
        operation_is(UPDATE, BEFORE) & all_not_null([SEQUENCE, *key.columns])
    )
    key_pairs = images.groupBy(SEQUENCE).agg(
        F.min(when(is_before_image(), key_struct)).alias("old"),
        F.min(when(~is_before_image(), key_struct)).alias("new"),
    )
    return key_pairs.filter(col("old") != col("new")).select(SEQUENCE)


def before_images(
    changes: DataFrame, updates: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the before-images that share a sequence with an update, without join fan-out.

    Args:
        within: Additional join keys for pairing before-images with updates, such as a batch
            number.
    """
    join_keys = [*within, SEQUENCE]
    update_keys = updates.select(*join_keys).distinct()
    return semi_join_keys(changes.filter(is_before_image()), update_keys, join_keys)


def find_moves(changes: DataFrame, key: TableKey) -> DataFrame:
    """Return the before-images of key-changing updates."""
    return before_images(changes, filter_key_changing_updates(changes, key))


def find_key_only_moves(changes: DataFrame, key: TableKey) -> DataFrame:
    """Like `find_moves`, for callers that need only the old key and when it was vacated.

    Before-images make up nearly half of a feed, so non-key columns are nulled before the shuffle.
    """
    return before_images(
        nullify_non_key_columns(changes, key), filter_key_changing_updates(changes, key)
    )


def nullify_non_key_columns(changes: DataFrame, key: TableKey) -> DataFrame:
    """Set the non-key source columns to null.

    Rows without a commit time keep their values, which determine which duplicate's load time
    is used.
    """
    non_key_columns = set(value_columns(changes.columns, key))
    return changes.selectExpr(
        *(
            (
                f"if({COMMITTED_AT} is null, `{name}`, null) as `{name}`"
                if name in non_key_columns
                else f"`{name}`"
            )
            for name in changes.columns
        )
    )


def flag_superseded(
    changes: DataFrame, moves: DataFrame, keys: Sequence[str], spread: DataFrame | None
) -> DataFrame:
    """Union the changes with the moves and add the `IS_MOVE` and `SUPERSEDED` flags.

    A change is superseded if a move for its key has a greater sequence and an equal or later
    timestamp, meaning the row has since vacated that key. Only the latest timestamp among moves
    with a greater sequence is needed, which avoids a pairwise join of changes and moves.

    Args:
        spread: The stored rows that both inputs derive from, sampled to detect hot keys. Pass
            None if the input is known to be small.
    """
    combined = changes.withColumn(IS_MOVE, lit(False)).unionByName(
        moves.filter(all_not_null(keys)).withColumn(IS_MOVE, lit(True)),
        allowMissingColumns=True,
    )
    order = sequence_or_zero(changes)
    if spread is None:
        timeline = Timeline(tuple(keys), "_order")
    else:
        timeline = Timeline.measure(spread.withColumn("_order", order), keys, "_order")
    annotated = timeline.annotate(
        combined.withColumn("_order", order),
        tie=~col(IS_MOVE),
        _left_at=later(F.max, when(col(IS_MOVE), change_time())),
    )
    is_superseded = (change_time() <= col("_left_at")).eqNullSafe(True)
    return annotated.select(*combined.columns, is_superseded.alias(SUPERSEDED))


def drop_superseded_keys(
    changes: DataFrame, moves: DataFrame, key: TableKey
) -> DataFrame:
    """Drop changes superseded by a move, without deduplicating. Null keys are always kept.

    Only moves that are not themselves superseded matter. Unless the source clock went backwards,
    there is one per key, so an anti join suffices and the changes need no sorting. These moves
    are materialized eagerly to a scratch folder that the result reads from.
    """
    keys = key.columns
    scratch = ScratchFolder(changes.sparkSession, "moves")
    distinct_moves = scratch.materialize(
        moves.select(*keys, SEQUENCE, COMMITTED_AT, LOADED_AT).distinct()
    )
    effective_moves = scratch.materialize(
        _filter_not_superseded(distinct_moves, distinct_moves, keys).filter(
            all_not_null(keys)
        )
    )
    if (
        not effective_moves.groupBy(*keys)
        .count()
        .filter(col("count") > _MAX_MOVES_TO_JOIN)
        .isEmpty()
    ):
        return _filter_not_superseded(changes, effective_moves, keys)
    move_positions = effective_moves.select(
        *keys, change_position(effective_moves).alias("_move")
    )
    is_superseded = supersedes(col("_move"), change_position(changes))
    timeline = Timeline.measure(changes, keys, SEQUENCE)
    return timeline.join(changes, move_positions, "left_anti", is_superseded)


def remove_changed_keys(batch: DataFrame, key: TableKey) -> tuple[DataFrame, DataFrame]:
    """Return the batch's moves, and the batch without the changes that they supersede."""
    if not key.ordinals:
        return batch.limit(0), batch
    moves = ScratchFolder(batch.sparkSession, "moves").materialize(
        find_moves(batch, key)
    )
    return moves, drop_superseded_keys(batch, moves, key)


def get_key_change_pairs(changes: DataFrame, key: TableKey) -> DataFrame:
    """Return each distinct key change: its sequence, `old_` and `new_` key columns, and `marked`.

    `marked` is an array of the key column names flagged in the update's change mask.
    """
    marked_columns = [
        when(is_bit_set(col(MASK), ordinal), name)
        for name, ordinal in zip(key.columns, key.ordinals, strict=True)
    ]
    old_keys = find_moves(changes, key).select(
        SEQUENCE, *(col(name).alias(f"old_{name}") for name in key.columns)
    )
    new_keys = filter_key_changing_updates(changes, key).select(
        SEQUENCE,
        *(col(name).alias(f"new_{name}") for name in key.columns),
        array_compact(array(*marked_columns)).alias("marked"),
    )
    return old_keys.distinct().join(new_keys.distinct(), SEQUENCE)


def _filter_not_superseded(
    changes: DataFrame, moves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    flagged = flag_superseded(changes, moves, keys, spread=changes)
    return flagged.filter(~col(IS_MOVE) & ~col(SUPERSEDED)).select(*changes.columns)
