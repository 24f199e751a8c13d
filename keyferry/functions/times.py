"""Expressions for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    hour,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    timestamp_add,
    unix_micros,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# The replication tool's usual timestamp format: yyyy-MM-dd HH:mm:ss.SSSSSS.
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\.\d{{6}}\z"
# Captures the local time (group 1) and its UTC offset (group 2).
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)(?:Z|([+-][01]\d:[0-5]\d))?\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | None) -> Column:
    """Return a typed timestamp literal that supports predicate pushdown."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss.SSSSSS timestamp; null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse common ISO 8601 timestamp formats and convert to UTC; null for any other input.

    Accepts a space or `T` separator, up to six fractional digits, and an optional `Z` or offset.
    """
    local_time, offset = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    delta = coalesce(nullif(offset, lit("")), lit("00:00")).cast(
        "interval hour to minute"
    )
    return local_time.try_cast("timestamp_ntz") - delta


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; null for any other input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a zoned timestamp to UTC `timestamp_ntz`. A cast would use the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_literal(datetime(1970, 1, 1))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the floor of the seconds from `start` to `end`, negative if `end` is earlier."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert via the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))
