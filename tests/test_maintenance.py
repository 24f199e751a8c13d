"""Tests for the table contents written by repair, cleanup and refresh jobs."""

from __future__ import annotations

from decimal import Decimal

import pytest

from keyferry import LayoutError, StoredTable
from keyferry.jobs import maintenance
from keyferry.jobs.totals import GroupTotals
from keyferry.model import LOADED_AT, OPERATION, SEQUENCE, STAMPED_AT
from keyferry.operators.batches import high_watermark, with_arrival_date
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.faults import run_with_publish_failures
from tests.support.rows import (
    KEY,
    at,
    change,
    generate_dirty_changes,
    key_change,
    create_change_log,
    ods,
)

pytestmark = pytest.mark.usefixtures("searched")


@pytest.fixture
def quarantine(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, f"{tmp_path}/quarantine")


def test_every_change_is_either_valid_or_quarantined(spark, table, quarantine):
    changes = generate_dirty_changes(seed=0)
    maintenance.split_valid_changes(
        create_change_log(spark, changes), KEY, table, quarantine
    )
    assert_same_rows(
        collect_rows(table.read().union(quarantine.read().drop("problems"))), changes
    )
    assert (
        table.read().dropna(subset=["id", SEQUENCE]).count() == table.read().count() > 0
    )


def test_missing_key_column_raises_before_any_write(spark, table, quarantine):
    with pytest.raises(LayoutError, match="lacks id"):
        maintenance.split_valid_changes(
            create_change_log(spark, []).drop("id"), KEY, table, quarantine
        )
    assert not table.exists() and not quarantine.exists()


def test_interrupted_repair_does_not_lose_or_duplicate_rows(spark, table, quarantine):
    existing_rows = (
        generate_dirty_changes(seed=1, count=40, keys=40) + [change("I", 1, None)] * 2
    )
    table.create(ods(spark, existing_rows).repartition(6))
    rows_before = collect_rows(table.read())
    assert run_with_publish_failures(
        lambda: maintenance.repair_duplicates(table, KEY, quarantine)
    )
    assert_same_rows(
        collect_rows(table.read().union(quarantine.read().drop("reason"))), rows_before
    )
    expected_keys = sorted({row["id"] for row in rows_before} - {None})
    assert [
        key for (key,) in collect_sorted_tuples(table.read(), "id")
    ] == expected_keys
    assert set(collect_sorted_tuples(quarantine.read(), "reason")) == {
        ("null_key",),
        ("repeated_key",),
    }


def test_purge_tombstones_removes_superseded_rows_and_is_idempotent(spark, table):
    purged_rows = [change("I", 1, 1), change("D", 2, 1), change("D", 3, None)]
    retained_rows = [
        change("I", 3, 1),
        change("D", 5, 2),
        change("I", 1, None),
        change(None, 1, 3),
    ]
    table.create(ods(spark, purged_rows + retained_rows).repartition(7))
    for _ in range(2):
        maintenance.purge_tombstones(table, KEY, at(5))
        assert_same_rows(collect_rows(table.read().drop(STAMPED_AT)), retained_rows)


def test_removes_stale_rows_and_retains_reused_keys(spark, table):
    existing_rows = [change("I", 0, 1), change("I", 5, 2), change("I", 0, 3)]
    table.create(
        ods(spark, [row | {STAMPED_AT: at(6)} for row in existing_rows]).repartition(3)
    )
    applied_changes = key_change(1, 1, 7) + key_change(2, 2, 8)
    pending_changes = key_change(9, 3, 9)
    report_df = maintenance.remove_stale_rows(
        table, create_change_log(spark, applied_changes + pending_changes), KEY
    )
    assert collect_sorted_tuples(report_df) == [(1, 1, at(0), at(1))]
    assert collect_sorted_tuples(table.read(), "id") == [(2,), (3,)]


def test_resync_corrects_rows_without_advancing_watermark(spark, table):
    existing_rows = [change("I", 0, key, "a") for key in (1, 2, 3, None)] + [
        change("U", 9, 4, "newer")
    ]
    table.create(ods(spark, existing_rows).repartition(5))
    extract_rows = [
        change(None, 5, key, value)
        for key, value in [(1, "a"), (2, "b"), (4, "b"), (5, "")]
    ]
    extract_df = create_change_log(spark, extract_rows).select("id", "value", LOADED_AT)

    corrections_df = maintenance.resync_from_extract(table, extract_df, KEY)
    assert collect_sorted_tuples(corrections_df) == [
        (2, "loaded"),
        (3, "tombstoned"),
        (5, "loaded"),
    ]
    assert collect_sorted_tuples(table.read(), "id", OPERATION, "value") == [
        (1, "I", "a"),
        (2, None, "b"),
        (3, "D", "a"),
        (4, "U", "newer"),
        (5, None, ""),
    ]
    assert high_watermark(table.read()) == at(0.5)


def test_log_compaction_skips_recent_rows_and_null_arrival_times(spark, table):
    superseded_rows = [change("I", 1, 1), change("B", 2, 1)]
    retained_rows = [
        change("U", 2, 1),
        change("U", 3, 1, arrived=None),
        *[change("U", 5, 1)] * 2,
    ]
    table.create(
        with_arrival_date(
            create_change_log(spark, superseded_rows + retained_rows)
        ).repartition(6)
    )
    maintenance.compact_raw_log(table, KEY, at(5))
    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(with_arrival_date(create_change_log(spark, retained_rows))),
    )


def test_parent_key_changes_cascade_to_original_children(spark, table):
    child_rows = [
        change("I", 0, 1, parent=10),
        change("I", 3, 2, parent=10),
        change("I", 0, 3),
    ]
    table.create(
        ods(spark, child_rows, "id bigint, value string, parent bigint").repartition(3)
    )
    rows_without_fk = collect_rows(table.read().drop("parent"))
    parent_changes = [
        *key_change(1, 10, 11),
        change("I", 2, 10),
        *key_change(4, 11, 12),
    ]

    maintenance.rekey_children(
        table, ["parent"], create_change_log(spark, parent_changes), KEY
    )
    assert collect_sorted_tuples(table.read(), "id", "parent") == [
        (1, 12),
        (2, 10),
        (3, None),
    ]
    assert_same_rows(collect_rows(table.read().drop("parent")), rows_without_fk)


def test_totals_count_redelivered_changes_exactly_once(spark, table):
    def build_change(
        operation: str, sequence_number: int, group: str, amount: int, arrived: int
    ) -> dict:
        return change(
            operation,
            sequence_number,
            1,
            group,
            amount=Decimal(amount),
            arrived=arrived,
        )

    source_schema = "id bigint, value string, amount decimal(18,2)"
    group_update = [
        build_change("B", 2, "a", 5, arrived=2),
        build_change("U", 2, "b", 7, arrived=4),
    ]
    duplicate_change = build_change("B", 2, "a", 5, arrived=6)
    late_change = build_change("I", 1, "b", 1, arrived=6)
    totals = GroupTotals(table, "value", "amount")
    totals.start_from(
        create_change_log(
            spark, [build_change("I", 0, "a", 5, arrived=0)], source_schema
        )
    )
    for cutoff in (at(3), at(3), at(5), None, None):
        totals.refresh(
            create_change_log(
                spark, [*group_update, duplicate_change, late_change], source_schema
            ),
            cutoff,
        )
    assert collect_sorted_tuples(table.read()) == [("a", 0, 0), ("b", 2, 8)]
