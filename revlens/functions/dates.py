"""Calendar-month expressions.

Months are keyed by their first day as a ``DateType``. A subscription counts
in a month when it is active on that month's last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date_lit(value: dt.date | str) -> Column:
    """A date literal from a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_of(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col) if isinstance(col, str) else F.to_date(col), "month")


def month_end(month_start: Column | str) -> Column:
    """Last day of the month."""
    return F.last_day(month_start)


def months_between_whole(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return F.months_between(later, earlier).cast("int")


def active_month_range(start_date: Column | str, end_date: Column | str, last_month: Column) -> Column:
    """Array of month starts in which a period is active at month-end.

    A period ``[start_date, end_date]`` (``end_date`` inclusive, NULL = open)
    is active in month ``m`` when ``start_date <= last_day(m)`` and
    ``end_date`` is NULL or ``>= last_day(m)``. The first such month is the
    month of ``start_date``; the last is the month of ``end_date`` when the
    period runs through its month-end, else the month before, capped at
    ``last_month``. Returns an empty array when no month qualifies (NULL
    start, end before start, or a start after ``last_month``).
    """
    start = F.to_date(start_date) if isinstance(start_date, str) else start_date
    end = F.to_date(end_date) if isinstance(end_date, str) else end_date
    lo = F.trunc(start, "month")
    end_month = F.trunc(end, "month")
    last_full = F.when(end == F.last_day(end), end_month).otherwise(F.add_months(end_month, -1))
    hi = F.when(end.isNull(), last_month).otherwise(F.least(last_full, last_month))
    return F.when(
        start.isNotNull() & (lo <= hi),
        F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
