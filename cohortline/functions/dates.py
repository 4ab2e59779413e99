"""Elapsed-time expressions over zone-free timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000.0
# Average month length in days, as used for survival months.
DAYS_PER_MONTH = 30.4375


def as_ntz(c: Column) -> Column:
    return c.cast(T.TimestampNTZType())


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Signed seconds from ``start`` to ``end``, independent of the session
    time zone (zone-free subtraction gives a day-time interval)."""
    iv = as_ntz(end) - as_ntz(start)
    return (
        F.extract(F.lit("DAY"), iv).cast("double") * F.lit(86400.0)
        + F.extract(F.lit("HOUR"), iv).cast("double") * F.lit(3600.0)
        + F.extract(F.lit("MINUTE"), iv).cast("double") * F.lit(60.0)
        + F.extract(F.lit("SECOND"), iv).cast("double")
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Signed, fractional days from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / F.lit(86400.0)


def elapsed_months(start: Column, end: Column) -> Column:
    """Signed months from ``start`` to ``end``, a month being 30.4375 days."""
    return elapsed_days(start, end) / F.lit(DAYS_PER_MONTH)


def add_days(ts: Column, days: int) -> Column:
    return ts + F.make_dt_interval(F.lit(days))
