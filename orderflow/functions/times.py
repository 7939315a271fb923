"""Timestamp expressions. Values are UTC ``TIMESTAMP_NTZ``, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    unix_micros,
    when,
)

from orderflow.schemas import DATE, DOUBLE, LONG, TIME

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_OF_DAY_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d+)?"

SECOND = 1
MINUTE = 60
HOUR = 3600


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds, returning null if invalid."""
    return when(
        text.rlike(rf"\A{DATE_PATTERN}T{TIME_OF_DAY_PATTERN}\z"), text.try_cast(TIME)
    )


def time_literal(timestamp: datetime) -> Column:
    """Build a UTC timestamp literal. ``lit`` would treat a naive datetime as system local time."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast(TIME)


def as_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC timestamp without a time zone."""
    since_epoch = unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
    return lit("1970-01-01").cast(TIME) + since_epoch


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return time.cast(DATE).cast(TIME) + make_dt_interval(hours=hour(time))


def month_label(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return date_format(time.cast(DATE), "yyyy-MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast(DOUBLE)


def whole_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Return ``end`` minus ``start`` in units of ``unit_seconds``, truncated toward zero."""
    return ((end - start).cast(LONG) / unit_seconds).cast(LONG)
