"""Helpers for dates and timestamps stored as strings. All values are timezone-naive wall-clock times."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName, as_column

DateLike = date | str
TimestampLike = datetime | str

SECONDS_PER_HOUR = 3600

# Spark's casts also accept values like `2020-5-1` or `2020`, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def as_date(day: DateLike) -> date:
    """Parse a date parameter. Invalid input raises `ValueError` instead of silently matching no rows."""
    return date.fromisoformat(str(day))


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Convert a timestamp parameter to a `timestamp_ntz` literal, independent of the session time zone."""
    return F.lit(datetime.fromisoformat(str(timestamp)).isoformat()).cast(
        "timestamp_ntz"
    )


def real_date(text: ColumnOrName = "visitdt") -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def real_time(text: ColumnOrName = "visitdate") -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def clock_seconds(time: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to whole wall-clock seconds since 1970-01-01."""
    return F.unix_timestamp(time)


def from_clock_seconds(seconds: ColumnOrName) -> Column:
    """Convert the output of `clock_seconds` back to a `timestamp_ntz`."""
    return timestamp_literal("1970-01-01") + as_column(seconds).cast("interval second")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))
