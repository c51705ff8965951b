"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(length: timedelta) -> int:
    """The length in microseconds, the resolution of a timestamp."""
    return length // timedelta(microseconds=1)


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """The exact time that passed between two instants."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def time_bucket_start(instant: Column | str, width: timedelta) -> Column:
    """The start of the instant's slot, when time is cut into equal slots from the epoch on."""
    position = F.unix_micros(instant)
    return F.timestamp_micros(position - F.pmod(position, F.lit(to_micros(width))))


def utc_date(instant: Column | str) -> Column:
    """The instant's calendar date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY.total_seconds()).cast("int")
    )
