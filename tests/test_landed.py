"""Tests for parsing landed files and reading raw change data."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keyferry import FeedFormat, LayoutError, StoredTable, read_changes
from keyferry.jobs import landing
from keyferry.model import COMMITTED_AT
from keyferry.plans import batches
from keyferry.plans.workspace import CARD_SCHEMA, CARD_SPELLINGS, Workspace
from keyferry.session import temporary_settings
from keyferry.sources.landed import (
    LINES_SCHEMA,
    LISTING_SCHEMA,
    parse_lines,
    read_lines,
)
from keyferry.sources.manifests import (
    current_manifests,
    explode_manifest_entries,
    read_line_schema,
)
from keyferry.sources.raw import normalize_columns
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.odd_tables import manifest, typed_manifest
from tests.support.rows import at, create_df

# All lines, including the corrupt ones, are synthetic test data.
VALID_LINES = {
    '{"ID": 1, "Full Name": "a\\n\\u00e9\\""}': (1, 'a\né"'),
    ' {"id": -9223372036854775808, "unknown": [{}]} ': (-(2**63), None),
    '{"id": null, "full-name": ""}': (None, ""),
    "{}": (None, None),
    '{"id": 2, "unknown": 1, "unknown": 2}': (2, None),
}
CORRUPT_LINES = [
    *[
        "",
        "null",
        "7",
        "not json",
        "[{}]",
        "{'id': 1}",
        '{"id": 1',
        '{"id": 1}{"id": 2}',
        "{},{}",
    ],
    *[f'{{"id": {value}}}' for value in ('"1"', "1.0", "1e3", "true", 2**63)],
    *[
        '{"full_name": 5}',
        '{"id": NaN}',
        '{},{"1":0}]',
        '{},"end of the text under test"',
    ],
]


def test_parse_lines_accepts_only_complete_json_objects_matching_schema(spark):
    lines_df = create_df(spark, zip([*VALID_LINES, *CORRUPT_LINES]), "line_text string")
    parsed_df = parse_lines(lines_df, StructType.fromDDL("id bigint, full_name string"))
    actual = {
        text: tuple(values)
        for text, *values, is_valid in collect_sorted_tuples(parsed_df)
        if is_valid is not False
    }
    assert actual == VALID_LINES


def test_line_schema_is_derived_from_manifests(spark):
    def build_manifest(**column_types: str) -> str:
        entries = [
            {"name": name, "ordinal": ordinal, "type": column_types[name]}
            for ordinal, name in enumerate(column_types, start=1)
        ]
        return json.dumps({"dataInfo": {"columns": entries}})

    listing = [
        ("a.dfm", build_manifest(ID="INT4", Code="INT8", Price="NUMERIC")),
        (
            "b.dfm",
            build_manifest(Id="INT8", Code="STRING", Price="NUMERIC", Due="DATE"),
        ),
    ]
    schema = read_line_schema(
        create_df(spark, listing, "file_path string, manifest_json string")
    )
    line = '{"ID": 1, "Code": "x", "Price": 0.10, "Due": "2024-03-10"}'
    parsed_df = parse_lines(create_df(spark, [(line,)], "line_text string"), schema)
    assert collect_sorted_tuples(parsed_df) == [
        (line, 1, "x", Decimal("0.1"), date(2024, 3, 10), True)
    ]


def test_parse_lines_rejects_lossy_or_ambiguous_casts(spark):
    valid_fields = {
        '"n": 12.0': 12,
        '"n": 1e3': 1000,
        '"d": 1.000000000000000001': Decimal("1.000000000000000001"),
        '"d": 0.00100000000000000000000': Decimal("0.001"),
        '"d": 5e-6': Decimal("0.000005"),
        '"r": 3': 3.0,
        '"b": false': False,
        '"t": "2024-03-10T02:30:00.5Z"': at(30) + timedelta(seconds=0.5),
        '"t": "2024-03-09 23:00:00-03:30"': at(30),
        '"other": 1.5': "1.5",
        f'"{COMMITTED_AT}": "unknown"': None,
    }
    invalid_fields = [
        *[
            '"n": 12.5',
            '"n": 3000000000',
            '"n": "1"',
            '"d": 100',
            '"d": 1.0000000000000000005',
        ],
        *[
            f'"d": 1.{"0" * 40}1',
            '"d": 1e-19',
            '"r": "1"',
            '"b": "true"',
            '"b": 1',
            '"other": []',
        ],
        *[
            '"day": "2024-02-30"',
            '"day": "2024-3-1"',
            '"t": "2024-03-10"',
            f'"{COMMITTED_AT}": 1',
        ],
    ]
    column_types = {
        "n": "INT4",
        "d": "NUMERIC 20 18",
        "r": "REAL8",
        "b": "BOOLEAN",
        "other": "XML",
    }
    manifest_json = typed_manifest(
        **column_types, day="DATE", t="DATETIME", header__timestamp="DATETIME"
    )
    listing_df = create_df(
        spark, [("a.dfm", manifest_json)], "file_path string, manifest_json string"
    )
    feed_format = FeedFormat(iso_times=True, sized_integers=True)
    lines_df = create_df(
        spark,
        [(f"{{{field}}}",) for field in (*valid_fields, *invalid_fields)],
        "line_text string",
    )
    parsed_df = parse_lines(
        lines_df, read_line_schema(listing_df, feed_format), feed_format
    )
    assert valid_fields == {
        line[1:-1]: next((value for value in values if value is not None), None)
        for line, *values, is_valid in collect_sorted_tuples(parsed_df)
        if is_valid is not False
    }


def test_explicit_field_names_match_case_insensitively_without_normalization(spark):
    lines = ['{"credit limit": "n/a"}', '{"CREDIT-limit": 5}']
    lines_df = create_df(spark, zip(lines), "line_text string")
    parsed_df = parse_lines(lines_df, CARD_SCHEMA, spellings=CARD_SPELLINGS)
    assert collect_sorted_tuples(parsed_df, "credit_limit", "fits") == [
        (None, True),
        (5, True),
    ]


def test_dropped_column_is_nulled_when_partition_has_only_corrupt_lines(
    spark, table, tmp_path
):
    valid_line = json.dumps(
        {"header__change_oper": "I", "CARD_ID": 1, "Legacy Ref": "a"}
    )
    lines = [
        (1, "t__ct/20240301/a.json", valid_line),
        (2, "t__ct/20240302/a.json", valid_line[:9]),
    ]
    listing = [
        *((path, at(0), None) for _, path, _ in lines),
        ("t__ct/20240301/a.dfm", at(0), manifest("CARD_ID", "Legacy Ref")),
        ("t__ct/20240302/a.dfm", at(0), manifest("CARD_ID")),
    ]
    landed_dfs = create_df(spark, lines, LINES_SCHEMA), create_df(
        spark, listing, LISTING_SCHEMA
    )
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine")
    landing.apply_landed_partitions(
        table, quarantine, *landed_dfs, CARD_SCHEMA, ["card_id"]
    )
    assert collect_sorted_tuples(table.read(), "card_id", "legacy_ref") == [(1, None)]


def test_current_manifests_explode_to_one_row_per_column(spark):
    listing = [
        ("a/LOAD1.dfm", manifest("Old")),
        ("a__ct/20240301/x.dfm", manifest("Card-ID", key=("Card-ID",))),
        ("a__ct/20240301/y.dfm", manifest("Cut off")[:50]),
        ("b/LOAD1.dfm", manifest("Name")),
        ("b__ct/20240301/x.dfm", manifest("Earlier")),
        ("b__ct/20240302/x.json", None),
    ]
    listing_df = create_df(spark, listing, "file_path string, manifest_json string")
    columns_df = explode_manifest_entries(current_manifests(listing_df))
    assert columns_df.filter("is_header").count() == 8
    assert collect_sorted_tuples(columns_df.filter("NOT is_header")) == [
        ("a", "a__ct/20240301/x.dfm", "card-id", "card_id", 5, 1, False),
        ("b", "b/LOAD1.dfm", "name", "name", 5, 0, False),
    ]


def test_all_changes_are_retained_without_partitions_or_manifests(
    spark, odd_dir, tmp_path
):
    changes_df = Workspace(spark, odd_dir).load("account_changes")
    changes_df.write.parquet(f"{tmp_path}/account_changes.parquet")
    create_df(spark, [], LISTING_SCHEMA).write.parquet(
        f"{tmp_path}/landed_files.parquet"
    )
    counts_df = (
        batches.remove_changed_keys(spark, str(tmp_path)).groupBy("result_set").count()
    )
    assert collect_sorted_tuples(counts_df) == [("retained", changes_df.count())]


def test_line_ids_increase_monotonically_across_file_splits(spark, tmp_path):
    expected_lines = [str(i) * (i % 4) for i in range(500)]
    (tmp_path / "a.json").write_text("\n".join(expected_lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        rows = collect_sorted_tuples(read_lines(spark, str(tmp_path), ["a.json"]))
    assert [text for _, _, text in rows] == expected_lines
    assert len({line_id for line_id, _, _ in rows}) == len(expected_lines)


def test_reload_appends_only_new_lines(spark, odd_dir, table):
    workspace = Workspace(spark, odd_dir)
    lines_df = workspace.load("landed_lines")
    listing_df = workspace.load("landed_files")
    for batch_df in (lines_df.filter("line_id < 100"), lines_df, lines_df):
        landing.load_raw_table(table, batch_df, listing_df, CARD_SCHEMA)
    assert collect_sorted_tuples(table.read(), "line_id") == collect_sorted_tuples(
        lines_df, "line_id"
    )


def test_applying_partitions_incrementally_matches_single_run(spark, odd_dir, tmp_path):
    workspace = Workspace(spark, odd_dir, str(tmp_path))
    lines_df = workspace.load("landed_lines")
    listing_df = workspace.load("landed_files")

    def build_tables(
        name: str, listing_dfs: list, partitions_per_pass: int
    ) -> list[StoredTable]:
        tables = [
            workspace.table(f"{name}/table"),
            workspace.table(f"{name}/quarantine"),
        ]
        for run_listing_df in listing_dfs:
            landing.apply_landed_partitions(
                *tables,
                lines_df,
                run_listing_df,
                CARD_SCHEMA,
                ["card_id"],
                partitions_per_pass,
            )
        return tables

    initial_listing_df = listing_df.filter(col("file_path").rlike("2024030[12]"))
    single_run_tables = build_tables("once", [listing_df], 9)
    incremental_tables = build_tables("steps", [initial_listing_df, listing_df], 2)
    for single_run_table, incremental_table in zip(
        single_run_tables, incremental_tables, strict=True
    ):
        assert_same_rows(
            collect_rows(single_run_table.read()),
            collect_rows(incremental_table.read()),
        )


def test_read_changes_merges_schemas_normalizes_names_and_parses_timestamps(
    spark, tmp_path
):
    old_schema_df = create_df(
        spark, [(1, "2024-03-10 02:00:00.000000")], f"ID int, {COMMITTED_AT} string"
    )
    new_schema_df = create_df(
        spark, [("x", 2, "soon")], f"`New-Name` string, ID int, {COMMITTED_AT} string"
    )
    for df in (old_schema_df, new_schema_df):
        df.write.parquet(str(tmp_path), mode="append")
    actual = collect_sorted_tuples(
        read_changes(spark, str(tmp_path)), "id", COMMITTED_AT, "new_name"
    )
    assert actual == [(1, at(0), None), (2, None, "x")]


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(LayoutError, match="a_b"):
        normalize_columns(create_df(spark, [], "`a b` int, `A-B` int"))
