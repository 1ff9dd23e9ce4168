"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_today() -> date:
    return datetime.now(UTC).date()


def utc_instant(day: date, time_of_day: time = time.min) -> datetime:
    """Build a UTC datetime for timestamp comparisons that support predicate pushdown."""
    return datetime.combine(day, time_of_day, UTC)


def seconds_since_midnight(time_of_day: time) -> int:
    return (
        time_of_day.hour * SECONDS_PER_HOUR
        + time_of_day.minute * 60
        + time_of_day.second
    )


def utc_date(timestamp: Column | str, day_starts: time = time.min) -> Column:
    """Return the UTC date of a timestamp, using ``day_starts`` as the day boundary."""
    epoch_days = floor(
        (unix_seconds(timestamp) - seconds_since_midnight(day_starts)) / SECONDS_PER_DAY
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_floor(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds`` since the Unix epoch."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(interval_seconds)))


def utc_time_on(day: Column | str, seconds: Column | int) -> Column:
    """Return the timestamp ``seconds`` after midnight UTC on ``day``."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY + seconds)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 DAY")))
