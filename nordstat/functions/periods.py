"""Period and calendar expressions.

Periods are text: ``YYYY``, ``YYYY-MM`` or ``YYYYMmm``. Year and month are
sliced, not validated, and cast under ANSI rules, so a malformed period fails
the job instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(period: str | Column) -> Column:
    """First four characters of the period as a long."""
    return F.substring(_col(period), 1, 4).cast("bigint")


def period_month(period: str | Column) -> Column:
    """Last two characters of the period as a long."""
    return F.right(_col(period), F.lit(2)).cast("bigint")


def period_normalize(period: str | Column) -> Column:
    """``2020M03`` -> ``2020-03``: every upper-case ``M`` becomes ``-``."""
    return F.replace(_col(period), F.lit("M"), F.lit("-"))


def sunday_week_of_year(day: str | Column) -> Column:
    """Week number with weeks starting on Sunday.

    Days before the year's first Sunday are week 0 and the first Sunday starts
    week 1 (the ``%U`` convention): ``floor((day_of_year + 7 - weekday) / 7)``
    where ``weekday`` is 1 for Sunday.
    """
    d = _col(day)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("bigint")


def nan_to_null(c: str | Column) -> Column:
    """NaN is not NULL in Spark (and compares greater than any number); make it NULL."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def date_at_offset(ts: Column | None = None, hours: int = 1) -> Column:
    """The calendar date at a fixed offset from UTC (no daylight saving).

    The default end date of weather requests is "today" at UTC+1; with the
    session in UTC this is ``to_date(ts + hours)``.
    """
    base = F.current_timestamp() if ts is None else ts
    return F.to_date(base + F.make_interval(hours=F.lit(hours)))


def in_date_range(day: str | Column, start: str | None = None, end: str | Column | None = None) -> Column:
    """Inclusive date-range test; a missing bound is open."""
    d = _col(day).cast("date")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (d <= (end if isinstance(end, Column) else F.lit(end).cast("date")))
    return cond
