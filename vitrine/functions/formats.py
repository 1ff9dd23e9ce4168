"""Strict string format validation. A regex checks the syntax and a cast checks that the date is valid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    ifnull,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    try_reflect,
    unix_seconds,
    upper,
    when,
)

from vitrine.functions.utc import SECONDS_PER_DAY, utc_date

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"\A({_DATE})[Tt]{_CLOCK}:[0-5]\d(?:\.\d++)?(?:[Zz]|[+-]{_CLOCK})\z"
_LEAP_SECOND = rf"\A({_DATE})[Tt]({_CLOCK}):60(?:\.\d++)?([Zz]|[+-]{_CLOCK})\z"

# Everything up to the next "$" that is neither escaped nor inside a character class.
_UP_TO_END_ANCHOR = r"(?s)\G((?:[^\\\[$]|\\.|\[(?:[^\\\]]|\\.)*+\])*+)\$"


def parse_strict_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, or return null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE} {_CLOCK}:[0-5]\d\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def parse_time_to_seconds(text: Column) -> Column:
    """Parse ``HH:mm`` into seconds since midnight, or return null for any other input."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return when(text.rlike(rf"\A{_CLOCK}\z"), minutes * 60)


def is_date(text: Column) -> Column:
    """Check whether the string is a valid date in ``yyyy-MM-dd`` format."""
    return text.rlike(rf"\A{_DATE}\z") & text.try_cast("date").isNotNull()


def _is_leap_second(text: Column) -> Column:
    """Check whether the string is a possible leap second: second 60 at the very end of a UTC month."""
    previous_second = upper(regexp_replace(text, _LEAP_SECOND, "$1 $2:59$3")).try_cast(
        "timestamp"
    )
    next_second = unix_seconds(previous_second) + 1
    is_month_end = (next_second % SECONDS_PER_DAY == 0) & (
        dayofmonth(utc_date(timestamp_seconds(next_second))) == 1
    )
    return text.rlike(_LEAP_SECOND) & is_month_end.eqNullSafe(True)


def is_date_time(text: Column) -> Column:
    """Check whether the string is a valid RFC 3339 timestamp."""
    is_regular_timestamp = (
        regexp_extract(text, _RFC_3339, 1).try_cast("date").isNotNull()
    )
    return is_regular_timestamp | _is_leap_second(ifnull(text, lit("")))


def violates_format(text: Column, format_name: Column) -> Column:
    """Check whether the string violates the JSON Schema ``date`` or ``date-time`` format; null for other formats."""
    return ~when(format_name == "date", is_date(text)).when(
        format_name == "date-time", is_date_time(text)
    )


def to_java_pattern(pattern: Column) -> Column:
    """Convert a JSON Schema pattern to a Java regex, preventing ``$`` from matching before a trailing newline."""
    return regexp_replace(pattern, _UP_TO_END_ANCHOR, r"$1\\z")


def try_to_java_pattern(pattern: Column) -> Column:
    """Like ``to_java_pattern``, but return null for an invalid pattern, which would otherwise fail the job."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), to_java_pattern(pattern)
    )
