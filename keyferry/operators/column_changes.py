"""Column-level change tracking, based on change masks and before/after values.

Throughout this module, `ordinals` maps source column names to their ordinals in the manifest.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    col,
    count,
    explode,
    floor,
    get,
    getbit,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from keyferry.functions.changes import change_time, is_before_image, operation_is
from keyferry.functions.masks import (
    WORD_BITS,
    is_hex,
    is_single_bit_set,
    is_bit_set,
    mask_ordinals,
    mask_value,
    mask_word,
)
from keyferry.model import ARRIVED_AT, BEFORE, MASK, SEQUENCE, UPDATE, TableKey
from keyferry.operators.per_key import ranking_struct


def decode_masks(changes: DataFrame) -> DataFrame:
    """Return each distinct mask with its row count, value and the ordinals of its set bits."""
    mask = col(MASK)
    mask_counts = (
        changes.filter(mask.isNotNull())
        .groupBy(MASK)
        .agg(count("*").alias("row_count"))
    )
    return mask_counts.withColumns(
        {
            "is_hex": is_hex(mask),
            "mask_value": mask_value(mask),
            "ordinals": array_join(mask_ordinals(mask).cast("array<string>"), ","),
        }
    )


def count_column_updates(changes: DataFrame, ordinals: Mapping[str, int]) -> DataFrame:
    """Count the distinct updates that mark each column, and those that mark only that column.

    Duplicates of an update are merged with a bitwise OR, and identical bitsets are counted before
    being exploded per column. Shuffle size therefore does not grow with the number of marked
    columns.
    """
    mask = col(MASK)
    words = [
        mask_word(mask, index)
        for index in range(max(ordinals.values()) // WORD_BITS + 1)
    ]
    bitset_counts = (
        changes.filter(operation_is(UPDATE) & col(SEQUENCE).isNotNull() & is_hex(mask))
        .groupBy(SEQUENCE)
        .agg(
            array(*map(bit_or, words)).alias("marked"),
            array(*(bit_or(when(is_single_bit_set(mask), w)) for w in words)).alias(
                "alone"
            ),
        )
        .groupBy("marked", "alone")
        .count()
    )
    # A zero-count placeholder gives every column an output row, even if the log has no updates.
    placeholder = changes.sparkSession.range(1).select(lit(0).alias("count"))
    ordinal_map = map_from_arrays(lit(list(ordinals)), lit(list(ordinals.values())))

    def count_updates(bitset_col: str) -> Column:
        bit_index = col("ordinal") - 1
        word = get(bitset_col, floor(bit_index / WORD_BITS))
        return zeroifnull(F.sum(col("count") * getbit(word, bit_index % WORD_BITS)))

    return (
        bitset_counts.unionByName(placeholder, allowMissingColumns=True)
        .select(
            "*",
            explode(ordinal_map.cast("map<string,bigint>")).alias(
                "column_name", "ordinal"
            ),
        )
        .groupBy("column_name", "ordinal")
        .agg(
            count_updates("marked").alias("updates"),
            count_updates("alone").alias("sole_updates"),
        )
    )


def join_before_images(changes: DataFrame) -> DataFrame:
    """Pair each sequence's first-delivered update with its before-image, as a `_before` struct."""
    row_struct = ranking_struct(changes.columns, [SEQUENCE], [ARRIVED_AT])
    return (
        changes.filter(operation_is(UPDATE, BEFORE) & col(SEQUENCE).isNotNull())
        .groupBy(SEQUENCE)
        .agg(
            F.min(when(operation_is(UPDATE), row_struct)).alias("_update"),
            F.min(when(is_before_image(), row_struct)).alias("_before"),
        )
        .filter(col("_update").isNotNull())
        .select(SEQUENCE, "_update.*", "_before")
    )


def build_column_change_log(
    changes: DataFrame, key: TableKey, ordinals: Mapping[str, int]
) -> DataFrame:
    """Build an audit log of old and new values as strings, one row per update and marked column."""
    entries = (
        when(
            is_bit_set(col(MASK), ordinal),
            struct(
                lit(name).alias("column_name"),
                col("_before")[name].cast("string").alias("old_value"),
                col(name).cast("string").alias("new_value"),
            ),
        )
        for name, ordinal in ordinals.items()
    )
    return _explode_entries(join_before_images(changes), entries).select(
        SEQUENCE,
        "_entry.column_name",
        *key.columns,
        change_time().alias("change_time"),
        "_entry.old_value",
        "_entry.new_value",
        col("_before").isNotNull().alias("has_before"),
    )


def audit_masks(
    changes: DataFrame, key: TableKey, ordinals: Mapping[str, int]
) -> DataFrame:
    """Find columns where an update's mask is inconsistent with its before and after values.

    An 'unmarked_change' on a key column is a key change that the CDC merge cannot detect by mask.
    """

    def build_mismatch_entry(name: str, ordinal: int) -> Column:
        is_changed = ~col(name).eqNullSafe(col("_before")[name])
        finding = when(is_changed, "unmarked_change").otherwise("marked_unchanged")
        entry = struct(lit(name).alias("column_name"), finding.alias("finding"))
        return when(is_changed != is_bit_set(col(MASK), ordinal), entry)

    paired = join_before_images(changes).filter(
        col("_before").isNotNull() & is_hex(col(MASK))
    )
    entries = (
        build_mismatch_entry(name, ordinal) for name, ordinal in ordinals.items()
    )
    return _explode_entries(paired, entries).select(
        SEQUENCE, "_entry.column_name", *key.columns, "_entry.finding"
    )


def _explode_entries(df: DataFrame, entries: Iterable[Column]) -> DataFrame:
    exploded = df.withColumn("_entry", explode(array(*entries)))
    return exploded.filter(col("_entry").isNotNull())
