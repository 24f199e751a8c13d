"""Apply several consecutive batches in one pass instead of rewriting the table for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from keyferry.functions.changes import change_time, all_not_null
from keyferry.model import TableKey
from keyferry.operators.effects import MOVED_AT, has_image, compute_ordered_effects


def apply_batches(
    target: DataFrame,
    changes: DataFrame,
    moves: DataFrame,
    key: TableKey,
    batch_column: str,
) -> DataFrame:
    """Return the result of applying the batches in order, with the columns of `changes`.

    Effects are computed for all batches at once, then folded in order over each key's existing
    row. Even a hot key has at most one entry per batch. `batch_column` identifies the batch that
    wrote each row, and is null for unchanged target rows.

    Args:
        target: The existing rows, with at most one per fully non-null key.
        moves: The moves (key changes) in `changes`, paired within each batch.
    """
    effects = compute_ordered_effects(
        changes, moves, [batch_column, *key.columns], spread=changes
    )
    combined = effects.withColumn("_is_row", has_image()).unionByName(
        target.filter(all_not_null(key.columns)).withColumn("_is_row", lit(True)),
        allowMissingColumns=True,
    )
    image = when(col("_is_row"), struct(change_time().alias("_at"), *changes.columns))
    entry = struct(batch_column, MOVED_AT, image.alias("image"))
    # Null keys never match, so group them by batch to keep each batch's image separate.
    null_key_batch = when(~all_not_null(key.columns), col(batch_column))
    histories = combined.groupBy(*key.columns, null_key_batch).agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    def apply_effect(current: Column, effect: Column) -> Column:
        is_stale = current["_at"] < greatest(effect[MOVED_AT], effect.image["_at"])
        return when(current.isNull() | is_stale, effect.image).otherwise(current)

    final_image = aggregate("entries", get("entries", 0).image, apply_effect)
    merged = (
        histories.select(explode(array(final_image)).alias("row"))
        .dropna()
        .select("row.*")
    )
    null_key_rows = target.filter(~all_not_null(key.columns))
    return merged.drop("_at").unionByName(null_key_rows, allowMissingColumns=True)
