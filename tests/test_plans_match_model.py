"""Tests that multi-batch plans match the pure-Python reference model."""

from __future__ import annotations

import json
from datetime import datetime, time, timedelta

import pytest

from keyferry.functions.names import normalize_name
from keyferry.model import ARRIVED_AT, CORRUPT_RECORD, LOADED_AT, STAMPED_AT, TableKey
from keyferry.plans import common_sql, landed, landed_sql, updates
from keyferry.plans.workspace import ACCOUNT, FEEDS, RUN_TIME
from keyferry.sources.tables import StoredTable
from tests.support import model
from tests.support.compare import assert_same_rows, read_rows, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_typed_changes(data_dir: str, feed: str) -> list[dict]:
    return run_sql(data_dir, f"FROM {common_sql.FEEDS[feed].table}").to_pylist()


def test_daily_runs_apply_one_batch_per_arrival_date(spark, data_dir):
    expected = read_rows(data_dir, "account_ods")
    _, backlog = model.get_pending_changes(
        expected, read_rows(data_dir, "account_changes")
    )
    for arrival_date in sorted({row[ARRIVED_AT].date() for row in backlog}):
        batch = [row for row in backlog if row[ARRIVED_AT].date() == arrival_date]
        next_midnight = datetime.combine(arrival_date + timedelta(days=1), time.min)
        expected = model.apply_batch(expected, batch, ACCOUNT, next_midnight)

    assert_same_rows(collect_rows(updates.ods_daily_runs(spark, data_dir)), expected)


def test_applies_each_landed_partition_with_its_effective_manifest(
    spark, data_dir, tmp_path
):
    path_by_line_id = {
        row["line_id"]: row["file_path"] for row in read_rows(data_dir, "landed_lines")
    }
    parsed_rows = run_sql(data_dir, landed_sql.LANDED_TO_RAW).to_pylist()
    loaded_rows = [row for row in parsed_rows if row[LOADED_AT]]
    valid_rows = [row for row in loaded_rows if row[CORRUPT_RECORD] is None]
    manifests = run_sql(
        data_dir,
        "SELECT file_path, manifest_json FROM landed_files"
        " WHERE contains(file_path, '.CARD__ct/') AND json_valid(manifest_json) ORDER BY file_path",
    ).to_pylist()

    expected: list[dict] = []
    for partition_dir in sorted(
        {path_by_line_id[row["line_id"]].rpartition("/")[0] for row in loaded_rows}
    ):
        effective_manifest = [
            m for m in manifests if m["file_path"].rpartition("/")[0] <= partition_dir
        ][-1]
        columns = json.loads(effective_manifest["manifest_json"])["dataInfo"]["columns"]
        ordinals = {
            normalize_name(column["name"]): column["ordinal"] for column in columns
        }
        batch = [
            row
            for row in valid_rows
            if path_by_line_id[row["line_id"]].startswith(partition_dir)
        ]
        key = TableKey(("card_id",), (ordinals["card_id"],))
        null_columns = dict.fromkeys(
            {"legacy_ref", "holder_name", "credit_limit", "tier"} - set(ordinals)
        )
        expected = [
            row | null_columns for row in model.apply_batch(expected, batch, key, None)
        ]

    actual = landed.landed_to_ods(spark, data_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(actual), ({c: row[c] for c in actual.columns} for row in expected)
    )
    quarantined_rows = collect_rows(
        StoredTable(spark, f"{tmp_path}/quarantine/card").read()
    )
    assert sorted(
        (row["line_id"], row["file_path"]) for row in quarantined_rows
    ) == sorted(
        (row["line_id"], path_by_line_id[row["line_id"]])
        for row in loaded_rows
        if row[CORRUPT_RECORD] is not None
    )


def test_all_jobs_resume_from_persisted_state_across_two_runs(spark, odd_dir, tmp_path):
    first_outcomes = {
        1: ("ods/account", "updated"),
        2: ("ods/stock", "updated"),
        3: ("ods/policy", "updated"),
        4: ("ods/card", "not_listed"),
        5: ("trial/account", "failed"),
        6: ("trial/account", "created"),
        7: ("trial/account", "no_changes"),
        8: ("trial/stock", "failed"),
    }
    second_outcomes = {
        job_id: (table, "no_changes") for job_id, (table, _) in first_outcomes.items()
    }
    second_outcomes |= {4: first_outcomes[4], 8: first_outcomes[8]}
    tables = {f"ods/{feed}": read_rows(odd_dir, f"{feed}_ods") for feed in FEEDS}
    full_load = [
        row | {STAMPED_AT: RUN_TIME} for row in read_rows(odd_dir, "account_full_load")
    ]

    expected = []
    for run_no, outcomes in enumerate([first_outcomes, second_outcomes], start=1):
        for job_id, (table, outcome) in outcomes.items():
            metrics = dict.fromkeys(["watermark", "batch_rows", "ods_rows"])
            if (feed := table.split("/")[1]) in FEEDS:
                changes = read_typed_changes(odd_dir, feed)
                watermark, batch = model.get_pending_changes(
                    tables.get(table, []), changes
                )
                if outcome in ("created", "updated"):
                    target_rows = tables.get(table, full_load)
                    tables[table] = model.apply_batch(
                        target_rows, batch, FEEDS[feed], RUN_TIME
                    )
                row_count = len(tables[table]) if table in tables else None
                metrics = {
                    "watermark": watermark,
                    "batch_rows": len(batch),
                    "ods_rows": row_count,
                }
            expected.append(
                {"job_id": job_id, "run_no": run_no, "outcome": outcome} | metrics
            )

    assert_same_rows(
        collect_rows(updates.ods_run_all_tables(spark, odd_dir, str(tmp_path))),
        expected,
    )
    assert not (tmp_path / "ods/card").exists()
    assert not (tmp_path / "trial/stock").exists()
