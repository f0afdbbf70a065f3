"""Date and time expressions. Requires a UTC session; see `farelane.session.configure_session`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_trunc,
    dayofweek,
    floor,
    lit,
    struct,
    timestamp_add,
    timestamp_seconds,
    when,
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Epoch values at or above this limit (year 2096) are assumed to be milliseconds or invalid.
EPOCH_SECONDS_LIMIT = 4_000_000_000

# Inclusive hour ranges of the morning and evening rush, Monday to Friday.
RUSH_HOURS = ((7, 9), (17, 19))
MONDAY, FRIDAY = 2, 6


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of `day`."""
    return lit(day.isoformat()).cast("timestamp")


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are interpreted as UTC, not local time."""
    return lit(dt.isoformat()).cast("timestamp")


def hour_of_day(time: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(time).cast("long")


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(time).cast("long")


def is_rush_slot(day: Column, hour: Column) -> Column:
    """Return whether a `day_of_week` and `hour_of_day` fall within rush hours."""
    morning, evening = (hour.between(first, last) for first, last in RUSH_HOURS)
    return day.between(MONDAY, FRIDAY) & (morning | evening)


def is_rush_hour(time: Column) -> Column:
    """Return whether a timestamp falls within rush hours."""
    return is_rush_slot(day_of_week(time), hour_of_day(time))


def rush_window(time: Column) -> Column:
    """Return the `start` and `end` of the rush-hour window containing `time`, or null if none."""
    day_start = date_trunc("day", time)
    windows = [
        when(
            is_rush_hour(time) & hour_of_day(time).between(first, last),
            struct(
                timestamp_add("hour", lit(first), day_start).alias("start"),
                timestamp_add("hour", lit(last + 1), day_start).alias("end"),
            ),
        )
        for first, last in RUSH_HOURS
    ]
    return coalesce(*windows)


def format_time(time: Column) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS', truncating fractional seconds."""
    return date_format(time, TIME_FORMAT)


def parse_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' as a timestamp. Null for other formats or invalid dates."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp floored to the second, or null if out of range."""
    in_range = (seconds >= 0) & (seconds < EPOCH_SECONDS_LIMIT)
    return when(in_range, timestamp_seconds(floor(seconds)))
