"""Date helpers that use epoch days so ten-digit durations can be added without overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, hour, timestamp_add, unix_date


def to_epoch_day(date: Column) -> Column:
    """Return the number of days since 1970-01-01 as a long."""
    return unix_date(date).cast("long")


def from_epoch_day(epoch_day: Column) -> Column:
    """Convert an epoch day to a date. Callers must first clamp it to the valid date range."""
    return date_from_unix_date(epoch_day.cast("int"))


def hour_start(moment: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour, regardless of the session time zone."""
    return timestamp_add(
        "HOUR", hour(moment), moment.cast("date").cast("timestamp_ntz")
    )
