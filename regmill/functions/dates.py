"""Date and time functions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_FRIDAY = 4


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    hours = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * _SECONDS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000)
    )


def is_business_day(day: Column | str) -> Column:
    """Check whether `day` is a weekday. Holidays are not taken into account."""
    return F.weekday(day) <= _FRIDAY


def next_business_day(day: Column | str) -> Column:
    """Return the first weekday (Monday to Friday) after `day`."""
    weekday = F.weekday(day)
    return F.date_add(day, F.when(weekday >= _FRIDAY, 7 - weekday).otherwise(1))
