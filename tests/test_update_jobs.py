"""Tests for stored table updates: watermarks, partial rewrites, schema evolution and change feeds."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keyferry import StoredTable, UpdateOptions, read_changes, update_table
from keyferry.jobs import maintenance, update
from keyferry.jobs.change_feed import TABLE_VERSION, read_change_feed
from keyferry.jobs.totals import GroupTotals
from keyferry.model import ARRIVAL_DATE, ARRIVED_AT, STAMPED_AT
from keyferry.operators.batches import read_batch, with_arrival_date
from keyferry.operators.merge import CHANGE_TYPE
from keyferry.plans.workspace import ACCOUNT, Workspace
from keyferry.session import temporary_settings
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

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def spread_table(spark, table, searched):
    """Return a table with keys 1 to 3, each in a separate data file."""
    for key in (1, 2, 3):
        table.append(ods(spark, [change("I", 0, key, "old")]).coalesce(1))
    return table


def test_merge_rewrites_only_files_containing_batch_keys(spark, spread_table):
    files_before = spread_table.version().files.keys()
    batch = read_batch(create_change_log(spark, key_change(1, 2, 9, "new")))
    update.merge_batch(spread_table, batch, KEY, RUN_TIME)
    assert collect_sorted_tuples(spread_table.read(), "id", "value") == [
        (1, "old"),
        (3, "old"),
        (9, "new"),
    ]
    assert len(files_before & spread_table.version().files.keys()) == 2


def test_dropped_and_added_columns_apply_to_files_without_batch_keys(
    spark, spread_table
):
    changes = create_change_log(
        spark, [change("U", 1, 1, other=7)], "id bigint, other int"
    )
    update_table(spread_table, changes, KEY, RUN_TIME)
    expected = [(1, None, 7), (2, None, None), (3, None, None)]
    assert (
        collect_sorted_tuples(spread_table.read(), "id", "value", "other") == expected
    )


def test_widening_key_type_rewrites_all_files(spark, spread_table):
    changes = create_change_log(
        spark, key_change(1, 2, 10**25), "id decimal(30,0), value string"
    )
    update_table(spread_table, changes, KEY, RUN_TIME)
    assert collect_sorted_tuples(spread_table.read(), "id") == [(1,), (3,), (10**25,)]


def test_partial_rewrite_matches_full_rewrite(spark, table, searched, sliced):
    table.create(ods(spark, generate_dirty_changes(seed=3, keys=200)).repartition(40))
    batch = generate_dirty_changes(seed=4, count=30, keys=200)
    expected = model.apply_batch(collect_rows(table.read()), batch, KEY, RUN_TIME)
    update.replay_history(table, create_change_log(spark, batch), KEY, RUN_TIME)
    assert_same_rows(collect_rows(table.read()), expected)


def test_nothing_is_written_without_pending_changes(spark, table):
    table.create(ods(spark, [change("I", 0, 1)]))
    changes = create_change_log(spark, [change("U", 1, 1, arrived=0.4)])
    assert not update_table(table, changes, KEY, RUN_TIME)
    assert not update.backfill_daily(table, changes, KEY)
    assert not update.follow_layout(table, changes)
    assert table.version().number == 1


def test_schema_can_evolve_before_batch_is_merged(spark, table):
    table.create(ods(spark, [change("I", 0, 1, "old")]))
    changes = create_change_log(spark, [], "id bigint")
    assert update.follow_layout(table, changes)
    assert not update.follow_layout(table, changes)
    assert collect_sorted_tuples(table.read(), "id", "value", STAMPED_AT) == [
        (1, None, at(0.5))
    ]


def test_arrival_watermark_includes_changes_that_arrived_during_previous_run(
    spark, table
):
    table.create(ods(spark, [change("I", 0, 1)]))
    changes = create_change_log(
        spark, [change("I", 1, key, arrived=0.4) for key in (2, None)]
    )
    options = UpdateOptions(watermark_column=ARRIVED_AT, require_keys=True)
    assert update_table(table, changes, KEY, RUN_TIME, options)
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,)]


def test_initial_load_does_not_overwrite_existing_table(spark, table):
    table.create(ods(spark, []))
    with pytest.raises(FileExistsError):
        update.create_table(
            table, None, read_batch(create_change_log(spark, [])), KEY, RUN_TIME
        )


def test_backfill_runs_once_per_arrival_date(spark, table):
    table.create(ods(spark, [change("I", 0, 1)]))
    changes = create_change_log(
        spark, [change("I", 1, 2), change("I", 2 * MINUTES_PER_DAY, 3)]
    )
    assert update.backfill_daily(table, changes, KEY) == [
        date(2024, 3, 10),
        date(2024, 3, 12),
    ]
    assert [
        stamped_at.day
        for _, stamped_at in collect_sorted_tuples(table.read(), "id", STAMPED_AT)
    ] == [10, 11, 13]


def test_update_prunes_old_raw_table_partitions(spark, table, tmp_path):
    raw_path = tmp_path / "raw"
    raw_df = create_change_log(
        spark, [change("I", 1, 2, arrived=-MINUTES_PER_DAY), change("I", 2, 3)]
    )
    with_arrival_date(raw_df).write.parquet(str(raw_path), partitionBy=ARRIVAL_DATE)
    changes = read_changes(spark, str(raw_path))
    # Corrupt a file in the old partition so that the run fails if it is read.
    next(raw_path.glob("*=2024-03-09/*.parquet")).write_text("unreadable")

    table.create(ods(spark, [change("I", 0, 1)]))
    update_table(table, changes, KEY, RUN_TIME)
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (3,)]
    assert ARRIVAL_DATE not in table.read().columns


def test_replaying_change_feed_reproduces_current_version(spark, table, searched):
    table.create(ods(spark, generate_dirty_changes(seed=5, count=30)).repartition(4))
    replica = Counter(collect_sorted_tuples(table.read()))
    assert read_change_feed(table).isEmpty()
    for seed in (6, 7):
        batch = read_batch(
            create_change_log(spark, generate_dirty_changes(seed, count=10 * seed))
        )
        update.merge_batch(
            table, batch, KEY, at(seed), UpdateOptions(publish_feed=True)
        )

    for change_type, *row in collect_sorted_tuples(
        read_change_feed(table).drop(TABLE_VERSION)
    ):
        replica[tuple(row)] += 1 if change_type in ("insert", "update_after") else -1
    assert replica == Counter(collect_sorted_tuples(table.read()))
    latest_feed = read_change_feed(table, after_version=2)
    assert latest_feed.columns[0] == CHANGE_TYPE
    assert set(collect_sorted_tuples(latest_feed, TABLE_VERSION)) == {(3,)}


def test_update_and_purge_handle_special_characters_in_file_names_at_any_table_size(
    spark, sample_dir, tmp_path
):
    source_table = pq.read_table(f"{sample_dir}/account_ods.parquet")
    file_names = ["part 0", "100% + more", "conta-ç[1]"]
    (tmp_path / "a folder").mkdir()
    for index, name in enumerate(file_names):
        pq.write_table(
            source_table[index :: len(file_names)],
            tmp_path / f"a folder/{name}.parquet",
        )
    changes = Workspace(spark, sample_dir).changes("account")
    jobs = {
        "update": lambda table: update.update_table(table, changes, ACCOUNT, RUN_TIME),
        "purge": lambda table: maintenance.purge_tombstones(table, ACCOUNT, RUN_TIME),
    }
    for name, job in jobs.items():
        small_table = StoredTable(spark, f"{tmp_path}/{name}-small")
        large_table = StoredTable(
            spark, f"{tmp_path}/{name}-large", target_file_bytes=100
        )
        for table in (small_table, large_table):
            table.adopt(f"{tmp_path}/a folder")
            job(table)
        assert small_table.read().count() != len(source_table)
        assert_same_rows(
            collect_rows(large_table.read()), collect_rows(small_table.read())
        )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_tz_aware_timestamps_are_independent_of_session_time_zone(
    spark, table, tmp_path, zone
):
    def write_with_tz_aware_timestamps(df: DataFrame, name: str) -> str:
        ntz_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        utc_casts = {
            column: expr(f"timestamp(string({column}) || 'Z')")
            for column in ntz_columns
        }
        df.withColumns(utc_casts).write.parquet(f"{tmp_path}/{name}", mode="append")
        return f"{tmp_path}/{name}"

    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        table.adopt(
            write_with_tz_aware_timestamps(ods(spark, [change("I", 0, 1)]), "given")
        )
        for minute, key in [(10, None), (80, 3)]:
            raw_path = write_with_tz_aware_timestamps(
                create_change_log(spark, [change("I", minute, key)]), "raw"
            )
            update.update_table(
                table, read_changes(spark, raw_path), KEY, at(minute + 10)
            )
    expected = [(None, at(10), at(20)), (1, at(0), at(0.5)), (3, at(80), at(90))]
    assert collect_sorted_tuples(table.read(), "id", ARRIVED_AT, STAMPED_AT) == expected


def test_totals_preserve_decimal_precision(spark, table):
    tiny_amount = Decimal("0.000000000001")
    totals = GroupTotals(table, "value", "amount")
    rows = [change("I", n, n, "a", amount=tiny_amount) for n in (1, 2)]
    changes = create_change_log(
        spark, rows, "id bigint, value string, amount decimal(38,12)"
    )
    totals.start_from(changes)
    totals.refresh(changes)
    assert collect_sorted_tuples(table.read()) == [("a", 4, 4 * tiny_amount)]
