"""UTC calendar arithmetic on epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return seconds_between(start, end) / HOUR


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def end_of_day(date_col: Column | str) -> Column:
    """Return midnight UTC at the start of the next day."""
    return F.timestamp_seconds((F.unix_date(date_col).cast("long") + 1) * DAY)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in the ISO 8601 UTC format used by the feeds: ``yyyy-MM-ddTHH:mm:ssZ``."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY)).cast("int")
    time_parts = (
        second_of_day / HOUR,
        second_of_day % HOUR / MINUTE,
        second_of_day % MINUTE,
    )
    date_str = to_utc_date(timestamp).cast("string")
    return F.format_string(
        "%sT%02d:%02d:%02dZ", date_str, *(part.cast("int") for part in time_parts)
    )
