"""Parse opening hours such as `18:00-02:00` on `Fri;Sat` into intervals of minutes since Monday 00:00."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def minute_of_week(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole minutes since Monday 00:00."""
    return (
        F.weekday(F.to_date(timestamp)) * MINUTES_PER_DAY
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )


def parse_opening_intervals(entries: ColumnOrName) -> Column:
    """Parse entries into sorted half-open intervals `[opens, closes)`, skipping invalid entries.

    A closing time at or before the opening time falls on the next day. An interval that extends past
    the end of Sunday is split and wraps around to Monday. Intervals may overlap.
    """
    valid_entries = F.filter(
        entries,
        lambda e: e["hours"].rlike(rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z")
        & e["days"].isNotNull(),
    )
    intervals = F.flatten(
        F.transform(F.transform(valid_entries, _parse_entry), _entry_to_intervals)
    )
    intervals = F.flatten(F.transform(intervals, _split_at_week_boundary))
    return F.sort_array(
        F.filter(intervals, lambda span: span["opens"] < span["closes"])
    )


def open_minutes(intervals: ColumnOrName) -> Column:
    """Return the total minutes covered by sorted intervals, counting overlaps once."""

    def merge_interval(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["closes"])
        minutes = acc["minutes"] + max_end - F.greatest(acc["reach"], span["opens"])
        return F.struct(minutes.alias("minutes"), max_end.alias("reach"))

    initial_value = F.struct(F.lit(0).alias("minutes"), F.lit(0).alias("reach"))
    return F.aggregate(intervals, initial_value, merge_interval)["minutes"]


def is_open(intervals: ColumnOrName, minute: Column) -> Column:
    """Check whether a minute of the week falls within any of the intervals."""
    return F.exists(
        intervals, lambda span: (span["opens"] <= minute) & (minute < span["closes"])
    )


def _parse_entry(entry: Column) -> Column:
    opens = _minute_of_day(entry["hours"], 1)
    closes = _minute_of_day(entry["hours"], 7)
    return F.struct(
        opens.alias("opens"),
        closes.alias("closes"),
        F.split(entry["days"], ";").alias("days"),
    )


def _entry_to_intervals(entry: Column) -> Column:
    opens, closes = entry["opens"], entry["closes"]
    closes = F.when(closes > opens, closes).otherwise(closes + MINUTES_PER_DAY)
    day_indices = F.transform(
        entry["days"],
        lambda name: F.array_position(F.lit(list(DAY_NAMES)), name).cast("int") - 1,
    )
    return F.transform(
        F.filter(day_indices, lambda day: day >= 0),
        lambda day: _make_interval(
            day * MINUTES_PER_DAY + opens, day * MINUTES_PER_DAY + closes
        ),
    )


def _split_at_week_boundary(span: Column) -> Column:
    clipped = _make_interval(
        span["opens"], F.least(span["closes"], F.lit(MINUTES_PER_WEEK))
    )
    return F.array(clipped, _make_interval(F.lit(0), span["closes"] - MINUTES_PER_WEEK))


def _minute_of_day(hours: Column, start_pos: int) -> Column:
    return F.substring(hours, start_pos, 2).cast("int") * 60 + F.substring(
        hours, start_pos + 3, 2
    ).cast("int")


def _make_interval(opens: Column, closes: Column) -> Column:
    return F.struct(opens.alias("opens"), closes.alias("closes"))
