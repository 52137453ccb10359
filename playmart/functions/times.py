"""Timestamp and calendar helpers. All values are naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The SQL timestamp range (years 1 to 9999) in epoch milliseconds.
_MIN_TIMESTAMP_MS = -62_135_596_800_000
_MAX_TIMESTAMP_MS = 253_402_300_799_999
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Indexed by weekday number.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def to_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive values as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return round(dt.timestamp() * SECOND_MS)


def is_in_timestamp_range(millis: Column) -> Column:
    """Check whether epoch milliseconds fit in a timestamp. Supports Parquet predicate pushdown."""
    return (millis >= _MIN_TIMESTAMP_MS) & (millis <= _MAX_TIMESTAMP_MS)


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``, returning null if out of range."""
    elapsed = millis * F.expr("INTERVAL 1 MILLISECOND")
    return F.when(is_in_timestamp_range(millis), F.expr(_EPOCH) + elapsed)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the epoch."""
    return (timestamp - F.expr(_EPOCH)).cast("interval second").cast("bigint")


def truncate_to_second(millis: Column) -> Column:
    """Truncate epoch milliseconds toward zero to a whole second, like SQL integer division."""
    return millis - millis % SECOND_MS


def floor_to_interval(millis: Column, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_ms``."""
    return millis - F.pmod(millis, F.lit(interval_ms))


def millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a date."""
    return millis_to_timestamp(millis).cast("date")


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate a date or timestamp to the start date of its day, week (Monday), month or year."""
    day = timestamp.cast("date")
    return day if period == "day" else F.trunc(day, period)


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return 24 * F.unix_date(timestamp.cast("date")).cast("bigint") + F.hour(timestamp)


def weekday(timestamp: Column) -> Column:
    """Return the weekday number, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def day_name(weekday_number: Column) -> Column:
    """Return the English name for a :func:`weekday` number, or null if out of range."""
    return F.get(F.lit(list(DAY_NAMES)), weekday_number)


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return the time dimension fields. ``week`` is the ISO week; ``year`` is the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }
