"""End-to-end CLI tests, from landed files on disk to a current-state table."""

from __future__ import annotations

import json
import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from keyferry import Lake, LayoutError, LoadReport, TableJob, TableKey, run_job
from keyferry.cli import main
from keyferry.model import COMMITTED_AT, CORRUPT_RECORD, HEADER_COLUMNS
from keyferry.sources.lake import JOB_LIST_SCHEMA
from keyferry.sources.tables import StoredTable
from tests.support.compare import collect_sorted_tuples
from tests.support.odd_tables import manifest, typed_manifest
from tests.support.rows import (
    RUN_TIME,
    change,
    create_df,
    key_change,
    create_change_log,
)

JOB = TableJob("ITEM", " Id ,", "ODS", "SHOP", "Retail", "MAINDB")
SOURCE = (
    "--product Retail --source-database MAINDB --owner SHOP --table-name ITEM".split()
)
UPDATE = ["update", *SOURCE, "--keys", JOB.key_list, "--ods-database", "ODS"]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, f"{tmp_path}/a lake+1")


@pytest.fixture
def run(lake, capsys):
    def run_command(*args: str, day: int = 1, exit_code: int = 0) -> list[dict]:
        assert (
            main([*args, "--lake", lake.root, "--run-time", f"2024-04-0{day}"])
            == exit_code
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def write_landed_file(lake: Lake, path_suffix: str, content: str) -> Path:
    path = Path(f"{lake.root}/{JOB.table_folder}{path_suffix}")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    os.utime(path, (0, 0))
    return path


def to_json_lines(changes: list[dict], **extra_fields: object) -> str:
    records = (
        {name: row[name] for name in HEADER_COLUMNS}
        | {COMMITTED_AT: row[COMMITTED_AT].isoformat(" ", "microseconds")}
        | {"ID": str(row["id"]), "Item Name": row["value"], **extra_fields}
        for row in changes
    )
    return "".join(f"{json.dumps(record)}\n" for record in records)


def test_load_and_update_keep_table_in_sync_with_landed_files(lake, run):
    assert run(*UPDATE)[0]["outcome"] == "not_listed"

    write_landed_file(lake, "/LOAD1.dfm", manifest("ID", "Item Name"))
    write_landed_file(
        lake,
        "/LOAD1.json",
        '{"ID": "1", "Item Name": "a"}\n{"ID": "2", "Item Name": "b"}\n',
    )
    write_landed_file(lake, "__ct/20240310/a.dfm", manifest("ID", "Item Name"))
    # The truncated line is synthetic test data.
    write_landed_file(
        lake,
        "__ct/20240310/a.json",
        to_json_lines(key_change(1, 1, 3, "c", mask="10")) + '{"ID": ',
    )
    assert run("load", *SOURCE) == [
        {"loaded_files": 2, "loaded_lines": 5, "corrupt_lines": 1}
    ]
    assert run(*UPDATE, day=2)[0]["outcome"] == "created"
    assert collect_sorted_tuples(lake.table(JOB).read(), "id", "item_name") == [
        ("2", "b"),
        ("3", "c"),
    ]
    raw_df = StoredTable(lake.spark, lake.raw_path(JOB)).read()
    assert collect_sorted_tuples(raw_df, "line_id", CORRUPT_RECORD) == [
        (1, None),
        (2, None),
        (3, '{"ID": '),
    ]

    assert run("load", *SOURCE, day=3) == [vars(LoadReport())]
    assert run(*UPDATE, day=3)[0]["outcome"] == "no_changes"

    write_landed_file(
        lake, "__ct/20240311/a.dfm", manifest("Colour", "ID", "Item Name")
    )
    write_landed_file(
        lake,
        "__ct/20240311/a.json",
        to_json_lines(key_change(2, 2, 4, "d", mask="20"), Colour="red"),
    )
    assert run("load", *SOURCE, day=4) == [vars(LoadReport(1, 2, 0))]
    assert run(*UPDATE, day=5) == [
        {
            "table": "ods/item",
            "outcome": "updated",
            "watermark": "2024-04-02 00:00:00",
            "batch_rows": 2,
            "table_rows": 2,
            "error": None,
        }
    ]
    assert collect_sorted_tuples(lake.table(JOB).read(), "id", "colour") == [
        ("3", None),
        ("4", "red"),
    ]


def test_schema_evolution_handles_retyped_added_and_dropped_columns(lake, run):
    def sync(day: int, column_types: dict, **values: object) -> None:
        partition = f"__ct/2024040{day}T000000_2024040{day}T120000"
        write_landed_file(
            lake, f"{partition}/a.dfm", typed_manifest(ID="STRING", **column_types)
        )
        write_landed_file(
            lake,
            f"{partition}/a.json",
            to_json_lines([change("I", day, day)], **values),
        )
        (report,) = run("sync", *UPDATE[1:], "--sized-integers", day=day)
        assert (report["corrupt_lines"], report["batch_rows"]) == (0, 1)

    sync(1, {"Fee": "INT4", "Code": "INT8", "Old": "REAL8"}, Fee=1, Code=7, Old=0.5)
    assert collect_sorted_tuples(lake.table(JOB).read(), "fee", "code", "old") == [
        (1, 7, 0.5)
    ]
    evolved_types = {"Fee": "NUMERIC 9 3", "Code": "STRING", "New": "BOOLEAN"}
    sync(2, evolved_types, Fee=2.125, Code="x", New=True)
    assert collect_sorted_tuples(
        lake.table(JOB).read(), "fee", "code", "old", "new"
    ) == [
        (Decimal(1), "7", None, None),
        (Decimal("2.125"), "x", None, True),
    ]
    assert collect_sorted_tuples(lake.changes(JOB), "fee", "old") == [
        (1, 0.5),
        (Decimal("2.125"), None),
    ]
    recent_files = lake.changes(JOB, since=datetime(2024, 4, 2)).inputFiles()
    assert [file.split("/")[-2][-10:] for file in recent_files] == ["2024-04-02"]


def test_changes_from_failed_run_are_applied_on_next_run(lake, run):
    write_landed_file(lake, "/LOAD1.dfm", manifest("ID"))
    write_landed_file(lake, "/LOAD1.json", '{"ID": "1"}\n{"ID": "1"}\n{}\n')
    assert run("sync", *UPDATE[1:])[0]["table_rows"] == 1
    write_landed_file(lake, "__ct/20240310/a.dfm", manifest("Item Name"))
    write_landed_file(lake, "__ct/20240310/a.json", to_json_lines([change("I", 1, 2)]))
    assert run("sync", *UPDATE[1:], day=2, exit_code=1)[0]["outcome"] == "failed"
    write_landed_file(lake, "__ct/20240311/a.dfm", manifest("ID"))
    assert run("sync", *UPDATE[1:], day=3)[0]["table_rows"] == 2


@pytest.mark.parametrize("option", ["--compare-keys", "--masks-by-file"])
def test_key_changes_are_detected_when_key_ordinal_shifts(lake, run, option):
    write_landed_file(lake, "__ct/20240310/a.dfm", manifest("ID", "Item Name"))
    changes = [change("I", 1, 1), *key_change(2, 1, 2, mask="10")]
    write_landed_file(lake, "__ct/20240310/a.json", to_json_lines(changes))
    write_landed_file(lake, "__ct/20240311/a.dfm", manifest("Item Name", "ID"))
    run("load", *SOURCE)
    run(*UPDATE, option)
    assert collect_sorted_tuples(lake.table(JOB).read(), "id") == [("2",)]


def test_key_resolves_from_latest_partition_with_full_load_fallback(lake):
    with pytest.raises(LayoutError, match="no readable current manifest"):
        lake.layout(JOB).key(["id"])
    write_landed_file(lake, "/LOAD1.dfm", manifest("ID"))
    assert lake.layout(JOB).key(["id"]) == TableKey(("id",), ())
    manifest_path = write_landed_file(
        lake, "__ct/20240310T000000/a.dfm", manifest("other", "ID")
    )
    assert lake.layout(JOB).key(["id", "OTHER"]) == TableKey(("id", "other"), (6, 5))
    (manifest_path.parents[1] / "20240311").mkdir()
    assert lake.layout(JOB).key(["id"]) == TableKey(("id",), (5,))


def test_failed_job_sets_exit_code_without_stopping_other_jobs(
    spark, lake, run, tmp_path
):
    write_landed_file(lake, "__ct/20240310/a.dfm", manifest("ID", "VALUE"))
    changes_df = create_change_log(spark, [change("I", 1, 1), *key_change(2, 1, 2)])
    changes_df.toDF(*map(str.upper, changes_df.columns)).write.orc(lake.raw_path(JOB))
    jobs = [
        (job_id, "ITEM", keys, database, "SHOP", "Retail", "MAINDB")
        for job_id, keys, database in [(1, "no_such_key", "trial"), (2, "id", "ods")]
    ]
    create_df(spark, jobs, JOB_LIST_SCHEMA).write.parquet(f"{tmp_path}/jobs")

    reports = run(
        "update-all", "--jobs", f"{tmp_path}/jobs", "--raw-format", "orc", exit_code=1
    )
    assert [report["outcome"] for report in reports] == ["failed", "created"]
    assert "no_such_key" in reports[0]["error"]
    assert collect_sorted_tuples(lake.table(JOB).read(), "id") == [(2,)]


def test_run_job_raises_without_writing_when_key_column_is_missing(spark, lake):
    write_landed_file(lake, "__ct/20240310/a.dfm", manifest("ID", "VALUE"))
    create_change_log(spark, [change("I", 1, 1)]).drop("id").write.parquet(
        lake.raw_path(JOB)
    )
    with pytest.raises(LayoutError, match="lacks id"):
        run_job(lake, JOB, RUN_TIME)
    assert not lake.table(JOB).exists()


def test_load_does_not_modify_externally_written_raw_table(spark, lake, run):
    write_landed_file(lake, "__ct/20240310/a.json", to_json_lines([change("I", 1, 1)]))
    create_change_log(spark, [change("I", 1, 1)]).write.parquet(lake.raw_path(JOB))
    write_landed_file(lake, "__ct/20240310/a.dfm", manifest("ID", "Item Name"))
    assert run("load", *SOURCE, exit_code=1) == []
    assert not StoredTable(spark, lake.raw_path(JOB)).exists()


def test_plan_saves_table_and_compact_lists_obsolete_files(
    spark, sample_dir, tmp_path, capsys
):
    dir_args = ["--data-dir", sample_dir, "--output-dir", str(tmp_path)]
    assert (
        main(["plan", "purge_tombstones", *dir_args, "--save", f"{tmp_path}/result"])
        == 0
    )
    assert main(["plan", "purge_tombstones", *dir_args]) == 0
    assert "account_id" in capsys.readouterr().out

    table = StoredTable(spark, f"{tmp_path}/ods/account")
    assert main(["compact", table.path]) == 0
    obsolete_files = capsys.readouterr().out.split()
    assert obsolete_files and all(file.endswith(".parquet") for file in obsolete_files)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result")
    )
