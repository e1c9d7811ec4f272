"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def _epoch_hours(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / 3600)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(_epoch_hours(timestamp), 24).cast("int")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_epoch_hours(timestamp) * 3600)


def make_utc_timestamp(day: Column, hour: Column) -> Column:
    """Build a timestamp from a UTC date and hour."""
    return timestamp_seconds((unix_date(day).cast("bigint") * 24 + hour) * 3600)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike interval arithmetic, this is unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two timestamps, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
