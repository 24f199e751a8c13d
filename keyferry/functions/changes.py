"""Predicates and column expressions for interpreting CDC records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when
from pyspark.sql.types import DecimalType, IntegralType

from keyferry.functions.masks import is_any_bit_set
from keyferry.functions.types import MAX_DECIMAL_PRECISION
from keyferry.model import (
    BEFORE,
    COMMITTED_AT,
    DELETE,
    INSERT,
    LOADED_AT,
    MASK,
    OPERATION,
    SEQUENCE,
    SEQUENCE_DIGITS,
    UPDATE,
    TableKey,
)


def change_time(struct_name: str | None = None) -> Column:
    """Return a row's effective time: its source commit time, falling back to its load time.

    Args:
        struct_name: The struct column containing the row. Defaults to the top-level columns.
    """
    return coalesce(_field(struct_name, COMMITTED_AT), _field(struct_name, LOADED_AT))


def operation_is(*operations: str) -> Column:
    """Check whether the operation exactly matches any of `operations`; null if it is null."""
    return col(OPERATION).isin(*operations)


def is_data_change() -> Column:
    """Check whether the row is an insert, update or delete."""
    return operation_is(INSERT, UPDATE, DELETE)


def is_before_image() -> Column:
    """Check whether the row is the before image of an update."""
    return operation_is(BEFORE)


def is_tombstone() -> Column:
    """Check whether a stored row is a delete marker. Never null."""
    return col(OPERATION).eqNullSafe(DELETE)


def changes_key(key: TableKey) -> Column:
    """Check whether the row is an update whose change mask flags a key column."""
    return operation_is(UPDATE) & is_any_bit_set(col(MASK), key.ordinals)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def sequence_or_zero(changes: DataFrame, struct_name: str | None = None) -> Column:
    """Return the sequence number in the feed's data type, replacing null with zero."""
    zero = lit("0" * SEQUENCE_DIGITS).cast(changes.schema[SEQUENCE].dataType)
    return coalesce(_field(struct_name, SEQUENCE), zero)


def change_position(changes: DataFrame, struct_name: str | None = None) -> Column:
    """Return a struct of `sequence` and `time` that orders the changes for a key."""
    sequence = sequence_or_zero(changes, struct_name)
    return struct(sequence.alias("sequence"), change_time(struct_name).alias("time"))


def supersedes(position: Column, other: Column) -> Column:
    """Check whether `position` has a higher sequence than `other` and is no earlier. Never null."""
    return (
        (position.sequence > other.sequence) & (position.time >= other.time)
    ).eqNullSafe(True)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels of all true conditions with commas, in order; '' if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def exact_sum(df: DataFrame, column: str, where: Column | None = None) -> Column:
    """Sum a column, widening exact types to maximum precision at the same scale; 0 if empty."""
    dtype = df.schema[column].dataType
    value = col(column)
    if isinstance(dtype, DecimalType | IntegralType):
        value = value.cast(
            DecimalType(MAX_DECIMAL_PRECISION, getattr(dtype, "scale", 0))
        )
    return coalesce(
        F.sum(value if where is None else when(where, value)), lit(0).cast(dtype)
    )


def _field(struct_name: str | None, name: str) -> str:
    return f"{struct_name}.{name}" if struct_name else name
