"""UTC date and time helpers that are independent of the session's time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current UTC time. A job calls this once and uses the value for all its writes."""
    return datetime.now(timezone.utc)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (unix_micros(end) - unix_micros(start)).cast("decimal(20,0)") / 1_000_000
