"""Row-by-row Python reference implementation of the CDC merge, used to verify the Spark jobs."""

from __future__ import annotations

import re
from datetime import datetime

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
from tests.support.compare import nulls_first


def get_pending_changes(
    target: list[dict], changes: list[dict]
) -> tuple[datetime | None, list[dict]]:
    """Return the target's watermark and the changes that arrived at or after it."""
    watermark = max((row[STAMPED_AT] for row in target), default=None)
    return watermark, [
        row for row in changes if not watermark or row[ARRIVED_AT] >= watermark
    ]


def apply_batch(
    target: list[dict], batch: list[dict], key: TableKey, run_time: datetime | None
) -> list[dict]:
    """Return the target with one batch merged in. Rows are dicts with keys in column order."""

    def get_key(row: dict) -> tuple:
        return tuple(row[name] for name in key.columns)

    def find_matches(rows: list[dict], row: dict) -> list[dict]:
        return [
            other
            for other in rows
            if get_key(other) == get_key(row) and None not in get_key(row)
        ]

    key_update_sequences = {
        row[SEQUENCE] for row in batch if _changes_key(row, key)
    } - {None}
    before_images = [
        row
        for row in batch
        if row[OPERATION] == "B" and row[SEQUENCE] in key_update_sequences
    ]
    latest_by_key = {
        get_key(row): row | {STAMPED_AT: run_time}
        for row in sorted(batch, key=_rank)
        if row[OPERATION] in ("I", "U", "D")
        and not any(
            _supersedes(before_image, row)
            for before_image in find_matches(before_images, row)
        )
    }
    retained_rows = [
        row
        for row in target
        if _event_time(row)
        >= _event_time(min(find_matches(before_images, row), key=_rank, default=row))
    ]
    upserts = list(latest_by_key.values())
    updated_rows = [
        max([row, *find_matches(upserts, row)], key=_event_time)
        for row in retained_rows
    ]
    return updated_rows + [
        upsert for upsert in upserts if not find_matches(retained_rows, upsert)
    ]


def _changes_key(row: dict, key: TableKey) -> bool:
    if row[OPERATION] != "U" or not re.fullmatch("[0-9A-Fa-f]+", row[MASK] or ""):
        return False
    return any(int(row[MASK], 16) >> (ordinal - 1) & 1 for ordinal in key.ordinals)


def _supersedes(before_image: dict, row: dict) -> bool:
    return int(before_image[SEQUENCE]) > int(row[SEQUENCE] or 0) and _event_time(
        before_image
    ) >= _event_time(row)


def _event_time(row: dict) -> datetime:
    return row.get(COMMITTED_AT) or row[LOADED_AT]


def _rank(row: dict) -> list[tuple]:
    return nulls_first([row[COMMITTED_AT], row[SEQUENCE], *row.values()])
