"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

from waferline.functions.numeric import integer_divide


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = to_microseconds(duration)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, lit(period_micros)), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def elapsed_microseconds(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; compare with ``to_microseconds(...)``."""
    return unix_micros(end) - unix_micros(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return elapsed_microseconds(start, end) / to_microseconds(timedelta(hours=1))
