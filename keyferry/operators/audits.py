"""Change log audits: malformed rows, redeliveries, unpaired images and invalid transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, get, lit, when

from keyferry.functions.changes import (
    is_before_image,
    is_data_change,
    concat_matching_labels,
    all_not_null,
    operation_is,
)
from keyferry.functions.masks import is_hex, is_any_bit_set
from keyferry.functions.times import seconds_between
from keyferry.model import (
    ARRIVED_AT,
    BEFORE,
    HEADER_COLUMNS,
    LOADED_AT,
    MASK,
    OPERATIONS,
    SEQUENCE,
    SEQUENCE_DIGITS,
    UPDATE,
    TableKey,
    require_columns,
)
from keyferry.operators.history import opens_key
from keyferry.operators.key_changes import find_moves
from keyferry.operators.per_key import min_row_per_key
from keyferry.operators.timeline import Timeline, later, previous

# Transition types, in order of precedence within a single sequence.
_STEP_KINDS = ["open", "change", "close"]
_OPEN, _CHANGE, _CLOSE = range(len(_STEP_KINDS))


def with_validation_errors(changes: DataFrame, key: TableKey) -> DataFrame:
    """Add `problems`, listing why the CDC merge would drop or misapply the row ('' if valid)."""
    require_columns(
        changes.columns, [*key.columns, *HEADER_COLUMNS], "the change table"
    )
    is_valid_sequence = (
        col(SEQUENCE).cast("string").rlike(rf"\A[0-9]{{{SEQUENCE_DIGITS}}}\z")
    )
    rules = {
        "bad_oper": ~operation_is(*OPERATIONS).eqNullSafe(True),
        "null_key": ~all_not_null(key.columns),
        "bad_sequence": ~is_valid_sequence.eqNullSafe(True),
        "bad_mask": operation_is(UPDATE) & ~is_hex(col(MASK)),
    }
    return changes.withColumn("problems", concat_matching_labels(rules))


def deduplicate_deliveries(changes: DataFrame) -> DataFrame:
    """Keep the first delivery of each change, adding a `deliveries` count and `last_arrival`."""
    delivery_cols = [ARRIVED_AT, LOADED_AT]
    content_cols = [name for name in changes.columns if name not in delivery_cols]
    return min_row_per_key(
        changes,
        content_cols,
        delivery_cols,
        deliveries=count("*"),
        last_arrival=F.max(ARRIVED_AT),
    )


def find_unpaired_images(changes: DataFrame, key: TableKey) -> DataFrame:
    """Find sequences that have an update but no before-image, or vice versa.

    If `marks_key` is true, a key change was lost and the row with the old key is orphaned.
    """
    update_images = changes.filter(
        operation_is(UPDATE, BEFORE) & col(SEQUENCE).isNotNull()
    )
    per_sequence = update_images.groupBy(SEQUENCE).agg(
        count_if(is_before_image()).alias("_before_rows"),
        count("*").alias("stored_rows"),
        *(F.min(name).alias(name) for name in key.columns),
        F.min(ARRIVED_AT).alias("first_arrival"),
        bool_or(is_any_bit_set(col(MASK), key.ordinals)).alias("marks_key"),
    )
    before_count = col("_before_rows")
    missing_op = when(before_count == 0, BEFORE).when(
        before_count == col("stored_rows"), UPDATE
    )
    return per_sequence.filter(missing_op.isNotNull()).select(
        SEQUENCE,
        missing_op.alias("missing_oper"),
        "stored_rows",
        *key.columns,
        "first_arrival",
        "marks_key",
    )


def find_invalid_transitions(
    changes: DataFrame, full_load: DataFrame, key: TableKey
) -> DataFrame:
    """Find signs of lost changes: inserts of existing keys, or updates/deletes of absent keys."""
    change_id_cols = [*key.columns, SEQUENCE]
    kind = (
        when(opens_key(key), _OPEN)
        .when(operation_is(UPDATE), _CHANGE)
        .otherwise(_CLOSE)
    )
    transitions = (
        changes.filter(is_data_change())
        .unionByName(find_moves(changes, key))
        .filter(all_not_null(change_id_cols))
        .groupBy(*change_id_cols)
        .agg(F.min(kind).alias("_kind"))
    )
    initial_state = full_load.select(*key.columns, lit(_OPEN).alias("_kind"))
    annotated = Timeline.measure(changes, key.columns, SEQUENCE).annotate(
        transitions.unionByName(initial_state, allowMissingColumns=True),
        _previous=previous(SEQUENCE, "_kind"),
    )
    was_live = (col("_previous._kind") != _CLOSE).eqNullSafe(True)
    invalid = annotated.filter(
        col(SEQUENCE).isNotNull() & (was_live == (col("_kind") == _OPEN))
    )
    return invalid.select(
        *change_id_cols,
        get(lit(_STEP_KINDS), "_kind").alias("step_kind"),
        when(was_live, "already_live").otherwise("not_live").alias("finding"),
        col("_previous")[SEQUENCE].alias("previous_seq"),
    )


def find_late_changes(changes: DataFrame, key: TableKey) -> DataFrame:
    """Find changes that first arrived after a newer one for their key, with the lag in seconds."""
    change_id_cols = [*key.columns, SEQUENCE]
    arrivals = (
        changes.filter(is_data_change() & all_not_null(change_id_cols))
        .groupBy(*change_id_cols)
        .agg(F.min(ARRIVED_AT).alias("first_arrival"))
    )
    first_arrival = col("first_arrival")
    newer_arrival = col("overtaken_at")
    annotated = Timeline.measure(changes, key.columns, SEQUENCE).annotate(
        arrivals, overtaken_at=later(F.min, first_arrival)
    )
    return annotated.filter(newer_arrival < first_arrival).withColumn(
        "late_seconds", seconds_between(newer_arrival, first_arrival)
    )
