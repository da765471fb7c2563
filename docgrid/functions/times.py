"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, make_timestamp_ntz, month, year


def midnight(day: date) -> Column:
    return lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def floor_to_minutes(ts: Column | str, minutes: int = 1) -> Column:
    """Round a timestamp down to a multiple of `minutes`, which must be a divisor of 60."""
    minute = F.minute(ts) - F.minute(ts) % minutes
    return make_timestamp_ntz(year(ts), month(ts), F.day(ts), hour(ts), minute, lit(0))
