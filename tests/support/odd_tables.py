"""Generate small tables with the sample schemas, filled with dirty and edge-case data.

Columns have low cardinality so that ties, duplicates and reused keys are common, and one hot key
accounts for a third of each change log. All data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from keyferry.model import (
    ARRIVED_AT,
    COMMITTED_AT,
    HEADER_COLUMNS,
    LOADED_AT,
    MASK,
    OPERATION,
    SEQUENCE,
    STAMPED_AT,
)

START = datetime(2024, 3, 1)
LAST_RUN = datetime(2024, 3, 25, 12)
LAST_ARRIVAL = datetime(2024, 3, 28, 12)
CARD_FOLDER = "landed/wallet/carddb/PAY.CARD"

_TIME = pa.timestamp("us")
_MONEY = pa.decimal128(18, 2)
_NUMBER = pa.decimal128(38, 0)
_AMOUNTS = [
    None,
    Decimal("-0.50"),
    Decimal(0),
    Decimal("7.25"),
    Decimal("9999999999999999.99"),
]
_TEXTS = [None, "", " ", "a", "A", "a ", "é", "é", "～", "\U0001f600", 'say "x"\ny']
_IDS = [1] * 20 + [None, -3, 0, 2**63 - 1, *range(2, 38)]

# Column specs: each source column maps to its data type and the values to sample from.
_ACCOUNT_COLUMNS = {
    "account_id": (pa.int64(), _IDS),
    "branch_code": (pa.string(), [None, "", "b1", "B1", "B1", "B2"]),
    "holder_name": (pa.string(), _TEXTS),
    "status": (pa.string(), [None, "active", "active", "closed"]),
    "balance": (_MONEY, _AMOUNTS),
    "notes": (pa.string(), _TEXTS),
}
_STOCK_COLUMNS = {
    "depot_code": (pa.string(), [None, "D1", "D1", "D1", "D1", "d1", "D1 "]),
    "sku_id": (pa.int64(), _IDS[:32]),
    "quantity": (pa.int64(), [None, 0, 2**40]),
    "unit_cost": (_MONEY, _AMOUNTS),
    "expires_on": (pa.date32(), [None, date(2025, 1, 1)]),
}
_OLD_STOCK_COLUMNS = {
    **{name: _STOCK_COLUMNS[name] for name in ("depot_code", "sku_id")},
    "quantity": (pa.int32(), [None, 0, 5]),
    "unit_cost": _STOCK_COLUMNS["unit_cost"],
    "bin_label": (pa.string(), _TEXTS),
}
_COVER_COLUMN_NAMES = [f"cover_{number:02d}" for number in range(1, 63)]
_POLICY_COLUMNS = {
    "policy_id": (pa.int64(), _IDS),
    "account_id": (pa.int64(), _IDS[:30]),
    "premium": (_MONEY, _AMOUNTS[:2]),
    **dict.fromkeys(_COVER_COLUMN_NAMES, (pa.int32(), [None] * 30 + [-1, 100])),
}


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write one Parquet file per table to `output_dir`."""
    rng = Random(seed)
    extracted_at = datetime(2024, 3, 21)
    tables = {
        "account_changes": _generate_raw_changes(rng, _ACCOUNT_COLUMNS, [0x10]),
        "account_ods": _ods(rng, _ACCOUNT_COLUMNS),
        "account_full_load": _copy(rng, START),
        "account_extract": _copy(rng, extracted_at),
        "stock_changes": _with_string_timestamps(
            rng,
            _with_numeric_sequence(
                _generate_raw_changes(rng, _STOCK_COLUMNS, [0x10, 0x20])
            ),
        ),
        "stock_ods": _with_numeric_sequence(_ods(rng, _OLD_STOCK_COLUMNS)),
        "policy_changes": _generate_raw_changes(rng, _POLICY_COLUMNS, [1 << 68]),
        "policy_ods": _ods(rng, _POLICY_COLUMNS),
        "table_jobs": _build_jobs_table(),
        **_generate_landing_tables(rng),
    }
    for name, table in tables.items():
        permutation = rng.sample(range(table.num_rows), table.num_rows)
        pq.write_table(table.take(permutation), output_dir / f"{name}.parquet")


def manifest(*source_columns: str, key: tuple[str, ...] = ()) -> str:
    """Return manifest JSON listing the header columns followed by `source_columns`."""
    entries = [
        {
            "name": name,
            "ordinal": ordinal,
            "type": "STRING",
            "primaryKeyPos": int(name in key),
        }
        for ordinal, name in enumerate([*HEADER_COLUMNS, *source_columns], start=1)
    ]
    return json.dumps({"dataInfo": {"columns": entries[::-1]}}, indent=1)


def typed_manifest(**column_types: str) -> str:
    """Like `manifest`, but with explicit column types such as "INT4" or "NUMERIC 9 3"."""
    document = json.loads(manifest(*column_types))
    for entry in document["dataInfo"]["columns"]:
        type_name, *type_params = column_types.get(entry["name"], "STRING").split()
        entry |= {
            "type": type_name,
            **dict(zip(["precision", "scale"], map(int, type_params))),
        }
    return json.dumps(document)


def _values(rng: Random, column_specs: dict) -> dict:
    return {name: rng.choice(values) for name, (_, values) in column_specs.items()}


def _changes(
    rng: Random, column_specs: dict, key_bits: list[int], count: int
) -> list[dict]:
    rows = []
    for step in range(count):
        sequence = max(0, step - rng.choice([0] * 12 + [1]))
        event_time = START + timedelta(hours=12) * (sequence * 56 // count)
        bits = rng.getrandbits(4) << 6 | sum(
            bit for bit in key_bits if rng.random() < 0.4
        )
        masks = [f"{bits:04X}"] * 12 + [
            f"{bits:x}",
            f"{bits:030X}",
            None,
            "",
            "zz",
            f"{bits:X}\n",
        ]
        header = {
            SEQUENCE: rng.choice([f"{sequence:035d}"] * 25 + [None]),
            MASK: rng.choice(masks),
            COMMITTED_AT: rng.choice(
                [event_time] * 5 + [None, event_time - timedelta(days=2)]
            ),
        }
        for operation in rng.choice(
            ["I", "I", "D", "U", "B", *["BU"] * 8, [None, "", "u"]]
        ):
            row = header | _values(rng, column_specs) | {OPERATION: operation}
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                mutated_column = rng.choice(list(column_specs))
                if rng.random() < 0.3:
                    row = row | {
                        mutated_column: rng.choice(column_specs[mutated_column][1])
                    }
                delay = timedelta(hours=rng.choice([0, 0, 0, 1, 1.0001, 2.5, 200, 500]))
                arrived_at = min(event_time + delay, LAST_ARRIVAL)
                loaded_at = arrived_at - timedelta(hours=rng.choice([0, 12]))
                rows.append(row | {LOADED_AT: loaded_at, ARRIVED_AT: arrived_at})
    return rows


def _table(rows: list[dict], column_specs: dict, columns: list[str]) -> pa.Table:
    types = dict.fromkeys([SEQUENCE, OPERATION, MASK], pa.string())
    types |= {name: data_type for name, (data_type, _) in column_specs.items()}
    return pa.Table.from_pylist(
        rows, pa.schema({name: types.get(name, _TIME) for name in columns})
    )


def _generate_raw_changes(
    rng: Random, column_specs: dict, key_bits: list[int]
) -> pa.Table:
    rows = _changes(rng, column_specs, key_bits, count=300)
    return _table(
        rows, column_specs, [*HEADER_COLUMNS, *column_specs, LOADED_AT, ARRIVED_AT]
    )


def _ods(rng: Random, column_specs: dict) -> pa.Table:
    applied_changes = [
        row | {ARRIVED_AT: min(row[ARRIVED_AT], LAST_RUN - timedelta(days=1))}
        for row in _changes(rng, column_specs, [], count=40)
        if row[OPERATION] in ("I", "U", "D")
    ]
    tombstones = [row | {OPERATION: "D"} for row in rng.sample(applied_changes, 10)]
    full_load_rows = [
        _values(rng, column_specs) | {LOADED_AT: START} for _ in range(15)
    ]
    run_times = [START, LAST_RUN - timedelta(days=1), LAST_RUN]
    rows = [
        row | {STAMPED_AT: rng.choice(run_times)}
        for row in applied_changes + tombstones + full_load_rows
    ]
    columns = [*column_specs, *HEADER_COLUMNS, LOADED_AT, ARRIVED_AT, STAMPED_AT]
    return _table(rows + rows[:8], column_specs, columns)


def _copy(rng: Random, snapshot_time: datetime) -> pa.Table:
    null_row = dict.fromkeys(_ACCOUNT_COLUMNS)
    rows = [
        rng.choice([null_row, _values(rng, _ACCOUNT_COLUMNS)])
        | {"account_id": key, LOADED_AT: snapshot_time}
        for key in range(45)
        if key == 1 or rng.random() < 0.7
    ]
    return _table(rows, _ACCOUNT_COLUMNS, [*_ACCOUNT_COLUMNS, LOADED_AT])


def _with_numeric_sequence(table: pa.Table) -> pa.Table:
    index = table.column_names.index(SEQUENCE)
    return table.set_column(index, SEQUENCE, table[SEQUENCE].cast(_NUMBER))


def _format_timestamp(rng: Random, timestamp: datetime | None) -> str | None:
    malformed = [
        None,
        None,
        None,
        "",
        "now",
        "2024-02-30 00:00:00.000000",
        "2024-03-02 10:00:00",
    ]
    return (
        timestamp.isoformat(" ", "microseconds") if timestamp else rng.choice(malformed)
    )


def _with_string_timestamps(rng: Random, table: pa.Table) -> pa.Table:
    formatted = [
        _format_timestamp(rng, timestamp)
        for timestamp in table[COMMITTED_AT].to_pylist()
    ]
    return table.set_column(
        table.column_names.index(COMMITTED_AT), COMMITTED_AT, [formatted]
    )


def _build_jobs_table() -> pa.Table:
    columns = [
        "table_name",
        "key_list",
        "ods_database",
        "owner_name",
        "produto",
        "banco",
    ]
    jobs = [
        ("ACCOUNT", " Account_Id,,account_id", "ods", "FIN", "Ledger", "COREDB"),
        ("STOCK", "SKU_ID, depot_code", "ods", "WH", "supply", "depotdb"),
        ("POLICY", "POLICY_ID", "ods", "INS", "Ledger", "COREDB"),
        ("CARD", "card_id,tier", "ods", "PAY", "Wallet", "carddb"),
        ("ACCOUNT", "no_such_key", "trial", "FIN", "Ledger", "COREDB"),
        ("ACCOUNT", "account_id", "trial", "FIN", "Ledger", "COREDB"),
        ("ACCOUNT", "account_id", "trial", "FIN", "Ledger", "COREDB"),
        ("STOCK", "depot_code,sku_id", "trial", "NOBODY", "supply", "depotdb"),
    ]
    rows = [dict(zip(columns, job, strict=True)) for job in jobs]
    return pa.Table.from_pylist(
        [{"job_id": job_id} | row for job_id, row in enumerate(rows, 1)]
    )


def _generate_landing_tables(rng: Random) -> dict[str, pa.Table]:
    account_manifest = manifest(*map(str.upper, _ACCOUNT_COLUMNS), key=("ACCOUNT_ID",))
    stock_key = ("depot_code", "sku_id")
    policy_manifest = manifest(
        "account_id", "premium", *_COVER_COLUMN_NAMES, "policy_id", key=("policy_id",)
    )
    files = {
        "landed/ledger/coredb/FIN.ACCOUNT__ct/20240301/a.dfm": manifest(
            "other", "ACCOUNT_ID"
        ),
        "landed/ledger/coredb/FIN.ACCOUNT__ct/20240328/a.dfm": account_manifest,
        "landed/ledger/coredb/FIN.ACCOUNT__ct/20240328/b.dfm": account_manifest[:90],
        "landed/ledger/coredb/FIN.ACCOUNT__ct/20240328/c.dfm": '{"dataInfo": {"columns": []}}',
        "landed/supply/depotdb/WH.STOCK__ct/20240301/a.dfm": manifest(
            *_OLD_STOCK_COLUMNS, key=stock_key
        ),
        "landed/supply/depotdb/WH.STOCK__ct/20240323/a.dfm": manifest(
            *_STOCK_COLUMNS, key=stock_key
        ),
        "landed/ledger/coredb/INS.POLICY/LOAD1.dfm": policy_manifest,
        "landed/ledger/coredb/INS.POLICY__ct/20240327/a.dfm": manifest("policy_id"),
        "landed/ledger/coredb/INS.POLICY__ct/20240328/a.json": None,
    }
    # Per partition, the card table's columns and whether its manifest was delivered.
    partitions = {
        "20240301": (["Legacy Ref", "CARD_ID", "Holder Name", "Credit-Limit"], True),
        "20240302": (
            ["Legacy Ref", "CARD_ID", "Holder Name", "Credit-Limit", "Tier"],
            True,
        ),
        "20240303": (
            ["Legacy Ref", "CARD_ID", "Holder Name", "Credit-Limit", "Tier"],
            False,
        ),
        "20240304": (["CARD_ID", "HOLDER NAME", "Credit-Limit", "Tier"], True),
        "20240305": (
            ["CARD_ID", "HOLDER NAME", "Credit-Limit", "Tier", "Legacy Ref"],
            True,
        ),
    }
    card_column_specs = {
        "CARD_ID": (None, _IDS * 3 + ["7", 1.0, 2**63, True]),
        "Credit-Limit": (None, [None, -5, 1000] * 12 + ["n/a", 1e3]),
        **dict.fromkeys(["Legacy Ref", "Holder Name", "HOLDER NAME"], (None, _TEXTS)),
        "Tier": (None, _TEXTS * 6 + [3, {"level": "gold"}]),
    }
    changes = _changes(rng, card_column_specs, [0x10, 0x20], count=150)
    lines = []
    for line_id, row in enumerate(changes):
        expected_day = list(partitions)[line_id * len(partitions) // len(changes)]
        day = rng.choice([expected_day] * 20 + list(partitions))
        row[COMMITTED_AT] = _format_timestamp(rng, row[COMMITTED_AT])
        columns = [*HEADER_COLUMNS, *partitions[day][0]]
        fields = {
            name: row[name] for name in columns if row[name] is not None or line_id % 2
        }
        text = json.dumps(fields | {"unknown": [1]}, ensure_ascii=line_id % 3 == 0)
        malformed = [
            "",
            "null",
            "not json",
            text[:-1],
            text + text,
            f"{text},1",
            f"[{text}]",
        ]
        path = (
            f"{CARD_FOLDER}__ct/{day}/{rng.choice(['part'] * 30 + ['unlisted'])}.json"
        )
        line = rng.choice([text, f" {text} "] * 40 + malformed)
        lines.append({"line_id": line_id, "file_path": path, "line_text": line})
    for day, (columns, has_manifest) in partitions.items():
        files[f"{CARD_FOLDER}__ct/{day}/part.json"] = None
        if has_manifest:
            files[f"{CARD_FOLDER}__ct/{day}/part.dfm"] = manifest(
                *columns, key=("CARD_ID",)
            )
    listing = [
        {
            "file_path": path,
            "modified_at": START + timedelta(days=day_offset),
            "manifest_json": text,
        }
        for day_offset, (path, text) in enumerate(files.items())
    ]
    return {
        "landed_files": pa.Table.from_pylist(listing),
        "landed_lines": pa.Table.from_pylist(lines),
    }
