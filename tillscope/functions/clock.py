"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone.

Spark's `date_trunc`, `timestamp_diff` and `unix_micros` first convert to the session time zone,
which shifts timestamps at daylight saving transitions. These helpers use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    try_add,
    unix_date,
    weekday,
    when,
    year,
)

_SECOND = timedelta(seconds=1)


def timestamp_literal(iso_string: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO 8601 string."""
    return lit(iso_string).cast("timestamp_ntz")


def _origin() -> Column:
    return timestamp_literal("0001-01-01")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(date_of(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return date_sub(date_of(timestamp), weekday(date_of(timestamp)))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. Buckets align to midnight."""
    return floor(
        (_to_column(timestamp) - _origin()).cast("long") / width.total_seconds()
    )


def time_bucket_start(bucket_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of a bucket from `time_bucket_index`."""
    return _origin() + lit(width) * _to_column(bucket_index)


def time_bucket_event_time(bucket_index: Column | str, width: timedelta) -> Column:
    """Map a bucket index to a synthetic, time-zone-aware event time for watermarking.

    A new stream's watermark starts at the Unix epoch and drops earlier rows, so bucket 0 maps to 1971.
    """
    epoch_offset = timedelta(days=365)
    return timestamp_seconds(
        _to_column(bucket_index) * (width // _SECOND) + epoch_offset // _SECOND
    )


def null_if_out_of_range(timestamp: Column) -> Column:
    """Return the timestamp or date if its year is between 1 and 9999, otherwise null."""
    return when(year(date_of(timestamp)).between(1, 9999), timestamp)


def add_minutes(timestamp: Column | str, minutes: Column | str) -> Column:
    """Add whole minutes to a timestamp, returning null if the result is out of range."""
    return null_if_out_of_range(
        try_add(timestamp, lit(timedelta(minutes=1)) * _to_column(minutes))
    )


def add_days(date: Column | str, days: Column | str) -> Column:
    """Add whole days to a date, returning null if the result is out of range."""
    return null_if_out_of_range(date_from_unix_date(try_add(unix_date(date), days)))
