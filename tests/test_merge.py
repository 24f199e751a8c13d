"""Tests for merging a CDC batch into a current-state table."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrame

from keyferry import (
    LayoutError,
    TableKey,
    apply_changes,
    bootstrap,
    live_rows,
    standardize,
    upsert_newer,
)
from keyferry.model import MASK, OPERATION, SEQUENCE, STAMPED_AT
from keyferry.operators.batches import read_batch, high_watermark
from keyferry.operators.effects import compute_batch_effects, compute_ordered_effects
from keyferry.operators.key_changes import find_moves, remove_changed_keys
from keyferry.sources.scratch import ScratchFolder
from tests.support import model
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.rows import (
    KEY,
    RUN_TIME,
    at,
    change,
    generate_dirty_changes,
    key_change,
    create_change_log,
    ods,
)

INITIAL_INSERT = change("I", 0, 1, "a")

# Each case is (target rows, change batch, expected (key, operation, value) tuples).
CASES = {
    "a key change takes the row along": (
        [INITIAL_INSERT],
        key_change(1, 1, 2, "b"),
        [(2, "U", "b")],
    ),
    "a chain leaves only its last key": (
        [INITIAL_INSERT],
        key_change(1, 1, 2, "b") + key_change(2, 2, 3, "c"),
        [(3, "U", "c")],
    ),
    "two rows swap keys through a third": (
        [INITIAL_INSERT, change("I", 0, 2, "b")],
        key_change(1, 1, 9, "a") + key_change(2, 2, 1, "b") + key_change(3, 9, 2, "a"),
        [(1, "U", "b"), (2, "U", "a")],
    ),
    "a freed key is used again": (
        [INITIAL_INSERT],
        [*key_change(1, 1, 2, "b"), change("I", 2, 1, "new")],
        [(1, "I", "new"), (2, "U", "b")],
    ),
    "a row is inserted and moved in one batch": (
        [],
        [change("I", 1, 1, "a"), *key_change(2, 1, 2, "b")],
        [(2, "U", "b")],
    ),
    "an update without its before-image leaves the old key": (
        [INITIAL_INSERT],
        key_change(1, 1, 2, "b")[1:],
        [(1, "I", "a"), (2, "U", "b")],
    ),
    "at equal times the stored row stays": (
        [change("U", 1, 1, "a")],
        [change("U", 2, 1, "b", committed=1)],
        [(1, "U", "a")],
    ),
    "a row as new as the move stays": (
        [change("I", 0, 1, "a", committed=1)],
        key_change(1, 1, 2, "b"),
        [(1, "I", "a"), (2, "U", "b")],
    ),
    "only the first move of a key deletes": (
        [change("I", 3, 1, "n")],
        key_change(2, 1, 2, "b") + key_change(4, 1, 5, "m"),
        [(1, "I", "n"), (2, "U", "b"), (5, "U", "m")],
    ),
    "deletes become tombstones, also of unknown keys": (
        [INITIAL_INSERT],
        [change("D", 1, 1, "a"), change("D", 2, 7, "z")],
        [(1, "D", "a"), (7, "D", "z")],
    ),
    "the load time stands in against the table": (
        [INITIAL_INSERT],
        [change("U", 1, 1, "b", committed=None)],
        [(1, "U", "b")],
    ),
    "the load time does not count within the batch": (
        [change("U", 3, 1, "a")],
        [change("U", 4, 1, "b", committed=None), change("U", 2, 1, "c")],
        [(1, "U", "a")],
    ),
    "null keys rank together and match nothing": (
        [change("I", 0, None, "a")],
        [change("I", 1, None, "x"), change("I", 2, None, "y")],
        [(None, "I", "a"), (None, "I", "y")],
    ),
    "each older copy of a repeated key is replaced": (
        [INITIAL_INSERT, INITIAL_INSERT, change("U", 9, 1, "z")],
        [change("U", 1, 1, "b")],
        [(1, "U", "b"), (1, "U", "b"), (1, "U", "z")],
    ),
    "unknown operations are ignored": (
        [INITIAL_INSERT],
        [change(operation, 1, 1, "b") for operation in (None, "", "u", "T")],
        [(1, "I", "a")],
    ),
}


@pytest.mark.parametrize(("stored", "batch", "expected"), CASES.values(), ids=CASES)
def test_merge_semantics(spark, stored, batch, expected):
    result = apply_changes(
        ods(spark, stored), create_change_log(spark, batch), KEY, RUN_TIME
    )
    assert collect_sorted_tuples(result, "id", OPERATION, "value") == expected


def test_sets_run_timestamp_only_on_upserted_rows(spark):
    target = ods(spark, [INITIAL_INSERT, change("I", 0, 2)])
    result = apply_changes(
        target, create_change_log(spark, [change("U", 1, 2)]), KEY, RUN_TIME
    )
    assert collect_sorted_tuples(result, "id", STAMPED_AT) == [
        (1, at(0.5)),
        (2, RUN_TIME),
    ]


def test_detects_partial_composite_key_change_with_mask_over_64_bits(spark):
    key = TableKey(("id", "value"), (5, 130))
    mask = f"{1 << 129:x}"
    batch = create_change_log(
        spark, [change("B", 1, 1, "a", mask=mask), change("U", 1, 1, "b", mask=mask)]
    )
    result = apply_changes(
        ods(spark, [INITIAL_INSERT, change("I", 0, 1, "A")]), batch, key, RUN_TIME
    )
    assert collect_sorted_tuples(result, "id", "value") == [(1, "A"), (1, "b")]


def test_schema_evolution_handles_dropped_added_widened_and_protected_columns(spark):
    target_values = {"amount": 1, "Gone": "x", "audit": "ours"}
    target_rows = [change("I", 0, key, **target_values) for key in (1, 2)]
    target = ods(spark, target_rows, "id bigint, amount int, Gone string, audit string")
    changes = [change("U", 1, key, AMOUNT=2**40, fresh="y") for key in (2, 3)]
    batch = create_change_log(spark, changes, "id bigint, fresh string, AMOUNT bigint")

    result = apply_changes(
        target, batch, KEY, RUN_TIME, protect=["AUDIT", "of_another_table"]
    )
    assert result.columns[:5] == ["id", "amount", "Gone", "audit", "fresh"]
    assert collect_sorted_tuples(result, *result.columns[:5]) == [
        (1, 1, None, "ours", None),
        (2, 2**40, None, "ours", "y"),
        (3, 2**40, None, None, "y"),
    ]


@pytest.mark.parametrize("time_type", ["string", "timestamp_ltz"])
def test_merges_external_data_after_standardization(spark, time_type):
    def to_external_schema(df: DataFrame) -> DataFrame:
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        cast_df = df.withColumns(
            {name: df[name].cast(time_type) for name in timestamp_columns}
        )
        return cast_df.toDF(*map(str.upper, df.columns))

    target = to_external_schema(ods(spark, [INITIAL_INSERT]))
    batch = to_external_schema(create_change_log(spark, key_change(1, 1, 2, "b")))
    result = apply_changes(standardize(target), standardize(batch), KEY, RUN_TIME)
    assert collect_sorted_tuples(result, "id", "value") == [(2, "b")]
    assert high_watermark(result) == RUN_TIME


@pytest.mark.parametrize("column", ["id", MASK])
def test_rejects_batch_missing_key_or_header_column(spark, column):
    with pytest.raises(LayoutError, match=column):
        apply_changes(
            ods(spark, []),
            create_change_log(spark, [INITIAL_INSERT]).drop(column),
            KEY,
            RUN_TIME,
        )


def test_skips_key_change_detection_without_ordinals(spark):
    batch = create_change_log(
        spark, [change("U", 1, 1, "b"), *key_change(2, 1, 2, "c")]
    )
    key_changes, retained = remove_changed_keys(batch, TableKey(KEY.columns))
    assert (key_changes.count(), retained.count()) == (0, 3)
    result = upsert_newer(ods(spark, [INITIAL_INSERT]), batch, KEY, RUN_TIME)
    assert collect_sorted_tuples(result, "id", "value") == [(1, "b"), (2, "c")]


@pytest.mark.parametrize("move_count", [3, 100])
def test_applies_every_key_change_when_commit_times_decrease(spark, sliced, move_count):
    batch = []
    for seq in range(10, 10 * move_count + 1, 10):
        batch += key_change(seq, 1, seq, committed=-seq)
        batch += [change("I", seq - 1, 1, "falls", committed=-seq)]
        batch += [change("I", seq - 2, 1, "stands", committed=1 - seq)]
    _, retained = remove_changed_keys(create_change_log(spark, batch), KEY)
    assert (
        collect_sorted_tuples(retained.filter(f"{OPERATION} = 'I'"), "value")
        == [("stands",)] * move_count
    )


@pytest.mark.parametrize("keys", [4, 60])
def test_dirty_batch_merge_matches_reference_model(spark, sliced, keys):
    target = ods(spark, generate_dirty_changes(seed=1, keys=keys)[::7])
    batch = generate_dirty_changes(seed=2, keys=keys)
    result = apply_changes(
        target, create_change_log(spark, batch).repartition(3), KEY, RUN_TIME
    )
    assert_same_rows(
        collect_rows(result),
        model.apply_batch(collect_rows(target), batch, KEY, RUN_TIME),
    )


@pytest.mark.parametrize("keys", [8, 600])
def test_effects_from_max_aggregation_match_ordered_effects(spark, sliced, keys):
    batch = create_change_log(
        spark, generate_dirty_changes(seed=keys, count=2000, keys=keys)
    )
    with ScratchFolder(spark, "test") as scratch:
        actual = collect_rows(compute_batch_effects(read_batch(batch), KEY, scratch))
    assert_same_rows(
        actual,
        collect_rows(
            compute_ordered_effects(batch, find_moves(batch, KEY), KEY.columns)
        ),
    )


def generate_source_history(seed: int) -> tuple[list[dict], dict[int, str]]:
    """Return the full change feed and final state of a simulated source table that reuses keys."""
    rng = Random(seed)
    feed, source = [], {}
    for seq in range(1, 300):
        key = rng.randrange(20)
        new_key = rng.randrange(20)
        value = str(seq)
        if key not in source:
            feed.append(change("I", seq, key, source.setdefault(key, value)))
        elif new_key not in source:
            feed += key_change(
                seq, key, new_key, source.setdefault(new_key, source.pop(key))
            )
        elif seq % 2:
            feed.append(change("D", seq, key, source.pop(key)))
        else:
            feed += [change("B", seq, key, source[key]), change("U", seq, key, value)]
            source[key] = value
    return feed, source


def test_full_feed_rebuilds_source_regardless_of_batching_or_replay(spark):
    feed, source = generate_source_history(seed=0)
    single_batch_result = bootstrap(
        None, create_change_log(spark, feed[::-1]), KEY, RUN_TIME
    )
    assert collect_sorted_tuples(
        live_rows(single_batch_result), "id", "value"
    ) == sorted(source.items())

    target = ods(spark, [])
    for batch_id in (0, 1, 1, 2):
        batch = create_change_log(
            spark, [row for row in feed if int(row[SEQUENCE]) // 100 == batch_id]
        )
        target = ods(spark, collect_rows(apply_changes(target, batch, KEY, RUN_TIME)))
    assert_same_rows(collect_rows(target), collect_rows(single_batch_result))
