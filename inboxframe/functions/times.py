"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. Casts and interval arithmetic do not.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    hour,
    lit,
    make_dt_interval,
    substring,
)

# In epoch microseconds, earlier than any possible message timestamp.
MIN_TIME_SENTINEL = -(2**62)


def utc_now() -> datetime:
    """Return the current UTC time as a fixed value, so every action on a lazy plan agrees on it."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``dt`` is assumed to be UTC already."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return lit(day.isoformat()).cast("date")


def fill_null_with_min_time(timestamp: Column) -> Column:
    """Replace null timestamps with ``datetime.min``."""
    return coalesce(timestamp, timestamp_literal(datetime.min))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return floor(
        (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
    ).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of ``epoch_micros``."""
    return (
        timestamp_literal(datetime(1970, 1, 1))
        + lit(timedelta(microseconds=1)) * micros
    )


def day_of(timestamp: Column) -> Column:
    """Return the calendar date of ``timestamp``."""
    return timestamp.cast("date")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring(day_of(timestamp).cast("string"), 1, 7)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
