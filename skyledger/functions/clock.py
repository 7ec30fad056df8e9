"""Helpers for UTC days, hours and reporting weeks.

Days and hours are computed from epoch seconds, so they are independent of both the session and the
system time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def utc_datetime(day: date, hour: int = 0) -> datetime:
    """Return the UTC datetime at the start of ``hour`` on ``day``."""
    return datetime.combine(day, time(hour), UTC)


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals between the epoch and the timestamp."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_day_text(instant: Column | str) -> Column:
    """Return the timestamp's UTC date as a yyyy-MM-dd string."""
    return utc_day(instant).cast("string")


def utc_hour(instant: Column | str) -> Column:
    """Return the timestamp's UTC hour of day, 0 to 23."""
    return pmod(time_bucket(instant, SECONDS_PER_HOUR), 24)


def utc_timestamp_at_hour(day: Column | str, hour: int) -> Column:
    """Return the timestamp at the start of ``hour`` (UTC) for each date in a column."""
    return timestamp_seconds(
        unix_date(day).cast("long") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR
    )


def week_index(day: Column | str, refresh_date: date) -> Column:
    """Return a date's reporting week: -1 for the seven days before the refresh, -2 for the week before, and so on."""
    return floor(datediff(day, lit(refresh_date)) / 7).cast("int")


def week_start(week: Column, refresh_date: date) -> Column:
    """Return the first day of a reporting week."""
    return date_add(lit(refresh_date), week * 7)


def in_last_weeks(day: Column, refresh_date: date, weeks: int) -> Column:
    """Check whether a date is in the ``weeks`` before the refresh. Uses a range filter to allow predicate pushdown."""
    return day.between(
        refresh_date - timedelta(weeks=weeks), refresh_date - timedelta(days=1)
    )


def slot_bitmask(slot: Column) -> Column:
    """Aggregate slots (0 to 62), such as the hours of a day, into a bitmask with one bit set per distinct slot.

    The bit count gives a distinct count without an extra shuffle.
    """
    return bit_or(call_function("shiftleft", lit(1).cast("long"), slot.cast("int")))
