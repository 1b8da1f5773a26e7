"""Date and time bucketing helpers. All use UTC, regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), to_micros(bucket_size))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, timedelta(hours=1)), F.lit(24)).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end`, rounded down to whole seconds."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), 1_000_000)


def processing_time(now: datetime | None) -> Column:
    """Return the processing timestamp: `now` if provided, otherwise the current timestamp."""
    return F.current_timestamp() if now is None else F.lit(now)
