"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The activity types the reports read.  Types compare exactly: values that
# differ in case or spacing are other types.
CREATED = "typeCreated"
COMPLETED = "typeCompleted"

MICROS_PER_MINUTE = 60_000_000.0

DEFAULT_AS_OF = "2020-07-01 00:00:00"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Signed wall-clock microseconds from ``start`` to ``end`` (zone-free)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def minutes_between(start, end) -> Column:
    """Signed, fractional minutes from ``start`` to ``end``; null if either is null."""
    return micros_between(start, end) / F.lit(MICROS_PER_MINUTE)


def mean_minutes(micros) -> Column:
    """Mean of a microsecond column in minutes, summed exactly before dividing.

    Summing whole microseconds as decimals keeps the result independent of
    partitioning and row order, which a floating-point ``avg`` is not, and
    cannot overflow as 64-bit integers do.
    """
    m = col(micros)
    return F.try_divide(F.sum(m.cast("decimal(20,0)")).cast("double"), F.count(m).cast("double")) / F.lit(MICROS_PER_MINUTE)


def week_ending(ts) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``ts``.

    A time on Monday 00:00:00 opens a new week; all of Sunday belongs to the
    week it ends.
    """
    return F.next_day(F.date_sub(F.to_date(col(ts)), 1), "Sun")


def as_timestamp_ntz(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def lookback_cutoff(as_of=DEFAULT_AS_OF, days: float = 30.0) -> Column:
    """``as_of - days`` as a literal; days may be fractional, the bound is inclusive."""
    cutoff = as_timestamp_ntz(as_of) - dt.timedelta(days=float(days))
    return ntz_literal(cutoff)


def truncate_total(c) -> Column:
    """Money truncated toward zero to a whole number, as a 64-bit integer."""
    return col(c).cast("long")


def percent_of_prior(this_year, last_year) -> Column:
    """``this / last * 100``: an unchanged value reads 100, a halved one 50."""
    return F.try_divide(col(this_year).cast("double"), col(last_year).cast("double")) * F.lit(100.0)


def growth(this_year, last_year) -> Column:
    """``this / last - 1``: no change reads 0; null when either side is null."""
    return F.try_divide(col(this_year).cast("double"), col(last_year).cast("double")) - F.lit(1.0)
