"""Time parsing and calendar expressions (the session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date-time as intake files write it: date, a space or T, time, optional fraction.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def parse_iso_timestamp(col: Column) -> Column:
    """A timestamp when the text is an ISO date-time that names a real instant, else NULL."""
    return F.when(col.rlike(ISO_DATETIME_PATTERN),
                  F.regexp_replace(col, "T", " ").try_cast("timestamp"))


def date_key(col: Column) -> Column:
    """The ``yyyymmdd`` integer key of a timestamp's UTC date."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def elapsed_days(end: Column, start: Column) -> Column:
    """Unrounded days between two timestamps, NULL if either is NULL."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))


def elapsed_days_2dp(end: Column, start: Column) -> Column:
    """Days between two timestamps rounded half away from zero to 2 places, as decimal(6,2).

    The division is exact decimal arithmetic on whole microseconds, so the
    rounding is decided on the true value rather than on a binary double.
    """
    micros = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20,0)")
    days = micros / F.lit(MICROS_PER_DAY).cast("decimal(12,0)")
    return F.round(days, 2).try_cast("decimal(6,2)")


def week_start(col: Column) -> Column:
    """The Monday (UTC) of a timestamp's week, as a date."""
    return F.date_trunc("week", col).cast("date")
