"""Helpers for building small change logs and tables in tests."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyferry.model import (
    ARRIVED_AT,
    COMMITTED_AT,
    LOADED_AT,
    MASK,
    OPERATION,
    SEQUENCE,
    STAMPED_AT,
    TableKey,
)

KEY = TableKey(("id",), (5,))
KEY_MASK, VALUE_MASK = "0030", "0020"
RUN_TIME = datetime(2024, 4, 1)

HEADER_SCHEMA = f"{SEQUENCE} string, {OPERATION} string, {MASK} string, {COMMITTED_AT} timestamp_ntz"
DELIVERY_SCHEMA = f"{LOADED_AT} timestamp_ntz, {ARRIVED_AT} timestamp_ntz"
SOURCE_SCHEMA = "id bigint, value string"


def at(minute: float | None) -> datetime | None:
    """Return the base time plus `minute` minutes. Minutes 0-59 fall in the session's DST gap."""
    return (
        None if minute is None else datetime(2024, 3, 10, 2) + timedelta(minutes=minute)
    )


def sequence(number: int | None) -> str | None:
    """Format a sequence number as a zero-padded, 35-digit string."""
    return None if number is None else f"{number:035d}"


def change(
    operation: str | None, number: int | None, key: int | None, value: str = "", **other
) -> dict:
    """Build a CDC record whose commit, load and arrival times default to `at(number)`.

    Pass `committed`, `loaded` or `arrived` as a minute offset to override that timestamp, or
    `mask` to override the change mask. Any other keyword sets the column of the same name.
    """
    return {
        SEQUENCE: sequence(number),
        OPERATION: operation,
        MASK: other.pop("mask", VALUE_MASK),
        COMMITTED_AT: at(other.pop("committed", number)),
        "id": key,
        "value": value,
        LOADED_AT: at(other.pop("loaded", number)),
        ARRIVED_AT: at(other.pop("arrived", number)),
        **other,
    }


def key_change(
    number: int, old_key: int | None, new_key: int | None, value: str = "", **other
) -> list:
    """Build the before-image and update records for a primary key change."""
    other = {"mask": KEY_MASK, **other}
    return [
        change("B", number, old_key, value, **other),
        change("U", number, new_key, value, **other),
    ]


def generate_dirty_changes(seed: int, count: int = 150, keys: int = 12) -> list[dict]:
    """Generate out-of-order CDC records with duplicates and nulls, about a third on one hot key."""
    rng = Random(seed)
    ids = [None, *range(keys), *[0] * (keys // 2)]
    rows = []
    for step in range(count):
        headers = {
            "committed": rng.choice(
                [step, step, step // 9 * 9, rng.randrange(count), None]
            ),
            "mask": rng.choice([KEY_MASK, KEY_MASK, VALUE_MASK, VALUE_MASK, None]),
        }
        sequence_number = rng.choice([step] * 9 + [step // 2, None])
        for operation in rng.choice(
            ["I", "D", "BU", "BU", "BBU", "BUU", "U", "B", "T"]
        ):
            delivery_times = {
                "loaded": rng.randrange(count),
                "arrived": rng.randrange(count),
            }
            key, value = rng.choice(ids), rng.choice("ab")
            rows += [
                change(
                    operation, sequence_number, key, value, **headers, **delivery_times
                )
            ] * (1 + step % 2)
    return rows


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_change_log(
    spark: SparkSession, rows: Iterable[dict], source_schema: str = SOURCE_SCHEMA
) -> DataFrame:
    """Create a raw change log DataFrame with header, source and delivery columns."""
    return create_df(
        spark, rows, f"{HEADER_SCHEMA}, {source_schema}, {DELIVERY_SCHEMA}"
    )


def ods(
    spark: SparkSession, rows: Iterable[dict], source_schema: str = SOURCE_SCHEMA
) -> DataFrame:
    """Create a current-state (ODS) DataFrame, defaulting `STAMPED_AT` to `at(0.5)`."""
    timestamped_rows = ({STAMPED_AT: at(0.5), **row} for row in rows)
    return create_df(
        spark,
        timestamped_rows,
        f"{source_schema}, {HEADER_SCHEMA}, {DELIVERY_SCHEMA}, {STAMPED_AT} timestamp_ntz",
    )
