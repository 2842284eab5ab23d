"""Date and time expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.unix_micros(
        timestamp
    ) * F.lit(timedelta(microseconds=1))


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `timestamp`. `duration` is truncated to whole seconds."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    return F.floor(seconds / int(duration.total_seconds()))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing `timestamp`."""
    return F.trunc(timestamp.cast("date"), "week")


def month_label(timestamp: Column) -> Column:
    """Format `timestamp` as yyyy-MM, e.g. 2024-03."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def decay_factor(age_days: Column, half_life_days: float) -> Column:
    """Return the exponential decay weight for an event of the given age."""
    return F.pow(F.lit(0.5), age_days / half_life_days)
