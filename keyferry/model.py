"""Data model of a CDC feed: replication columns, operation codes and table keys."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Column names written by the replication tool and the data lake loaders.
SEQUENCE = "header__change_seq"
OPERATION = "header__change_oper"
MASK = "header__change_mask"
COMMITTED_AT = "header__timestamp"
LOADED_AT = "data_carga_utc"
ARRIVED_AT = "data_entrada_raw_utc"
STAMPED_AT = "data_entrada_silver_utc"
CORRUPT_RECORD = "_corrupt_record"
HEADER_PREFIX = "header__"

# Optional partition column for raw tables. It is not part of the change data.
ARRIVAL_DATE = f"{ARRIVED_AT}_date"

# A row's file and line in the landing zone, recorded in the raw tables by the landing jobs.
LINE_COLUMNS = ("file_path", "line_id")

# File and line combined into one tiebreaker for ranking changes. The later row takes precedence.
LANDED_ORDER = "_landed_order"

# Operation codes. An update arrives as two rows with the same sequence: BEFORE and UPDATE.
INSERT = "I"
UPDATE = "U"
DELETE = "D"
BEFORE = "B"

# A sequence is either a decimal or a string of this fixed width. Both sort in the same order.
SEQUENCE_DIGITS = 35

OPERATIONS = (INSERT, UPDATE, DELETE, BEFORE)
HEADER_COLUMNS = (SEQUENCE, OPERATION, MASK, COMMITTED_AT)
FEED_COLUMNS = (*HEADER_COLUMNS, LOADED_AT, ARRIVED_AT)
REPLICATION_COLUMNS = (*FEED_COLUMNS, STAMPED_AT)


class LayoutError(ValueError):
    """Raised when a table, feed or manifest does not have the columns that a job requires."""


@dataclass(frozen=True)
class TableKey:
    """The primary key of a replicated table.

    Attributes:
        columns: Formatted names of the key columns.
        ordinals: Their one-based positions in the source manifest, which are also their bit
            positions in a change mask. If empty, no update is treated as a key change.
    """

    columns: tuple[str, ...]
    ordinals: tuple[int, ...] = ()


@dataclass(frozen=True)
class FeedFormat:
    """Options for parsing a feed's values.

    Attributes:
        iso_times: Accept any timestamp format that `parse_iso_timestamp` supports, and treat an
            unparseable landed commit time as missing. By default, one fixed format is expected.
        sized_integers: Use the integer widths declared in the manifest, and accept any number that
            converts losslessly. By default, integer columns are 64-bit and only accept JSON
            integers.
    """

    iso_times: bool = False
    sized_integers: bool = False


DEFAULT_FORMAT = FeedFormat()


def source_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns that come from the source table, preserving order."""
    return [name for name in columns if name not in REPLICATION_COLUMNS]


def value_columns(columns: Iterable[str], key: TableKey) -> list[str]:
    """Return the non-key source columns, preserving order."""
    return [name for name in source_columns(columns) if name not in key.columns]


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a `LayoutError` listing any required columns that are missing from the dataset."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise LayoutError(f"{dataset_name} lacks {', '.join(missing)}")
