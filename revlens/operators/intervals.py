"""Month-level totals from activity intervals, without expanding periods into months.

A subscription period is active at the month-ends of one contiguous run of
months ``[first_month, last_month]``. Its contribution to any monthly total
is therefore a step: ``+x`` at ``first_month`` and ``-x`` one month after
``last_month``. Summing those steps per group and month (a partial aggregate
that shrinks any hot account to at most two rows per month) and taking a
running sum over the months gives the total of every month; months between
two steps repeat the last value. The work grows with the number of periods,
not with periods times months, and every window holds at most two rows per
calendar month of one group.

Distinct counts (active customers) use spans: a customer's periods are merged
into non-overlapping runs of months first, then each run steps the count by
one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import to_date_lit

FIRST, LAST = "first_month", "last_month"


def tasks_for(periods: DataFrame, rows: int = 500_000) -> int:
    """Into how many tasks to deal ``periods`` by customer, so that a task's customers fit in memory at any size.

    Most customers have few periods, so sums by customer before rows are dealt would hold nearly every row of a file
    part and save nothing. After dealing, an account with very many periods takes its task longer, but not more memory.
    """
    return max(periods.sparkSession.sparkContext.defaultParallelism, -(-periods.count() // rows))


def with_active_bounds(subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Subscription rows that are active at some month-end, with ``first_month`` and ``last_month``.

    Same rule as :func:`revlens.functions.dates.active_month_range`: active in
    month ``m`` when ``start_date <= last_day(m)`` and ``end_date`` is NULL or
    ``>= last_day(m)``, up to the as-of month.
    """
    last = F.trunc(to_date_lit(as_of), "month")
    start, end = F.col("start_date"), F.col("end_date")
    end_month = F.trunc(end, "month")
    hi = F.when(end.isNull(), last).otherwise(
        F.least(F.when(end == F.last_day(end), end_month).otherwise(F.add_months(end_month, -1)), last)
    )
    return (
        subscriptions.withColumn(FIRST, F.trunc(start, "month"))
        .withColumn(LAST, hi)
        .where(F.col(FIRST).isNotNull() & (F.col(FIRST) <= F.col(LAST)))
    )


def steps(bounded: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Two step rows per interval: ``+measure`` at its first month, ``-measure`` after its last.

    Returns ``keys``, ``month_start`` and one column per measure, already
    summed per (keys, month).
    """
    names = list(measures)
    up = F.struct(F.col(FIRST).alias("m"), *[measures[n].alias(n) for n in names])
    down = F.struct(F.add_months(F.col(LAST), 1).alias("m"), *[(-measures[n]).alias(n) for n in names])
    exploded = bounded.select(*keys, F.explode(F.array(up, down)).alias("s"))
    return exploded.groupBy(*keys, F.col("s.m").alias("month_start")).agg(
        *[F.sum(f"s.{n}").alias(n) for n in names]
    )


def runs(step_rows: DataFrame, keys: list[str], names: list[str], last_month: Column) -> DataFrame:
    """Totals per ``keys`` as runs of months, ``first_month`` to ``last_month``, in which they stay the same.

    Each step row's running total holds until the month before the group's
    next step. A month in which every interval of a group has closed comes
    out with zero totals; callers keep runs whose interval count is positive.
    """
    w = Window.partitionBy(*keys).orderBy("month_start")
    run = step_rows.select(
        *keys,
        F.col("month_start").alias(FIRST),
        F.lead("month_start").over(w).alias("__next"),
        *[F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in names],
    )
    until = F.least(F.coalesce(F.add_months(F.col("__next"), -1), last_month), last_month)
    return run.where(F.col(FIRST) <= until).select(*keys, FIRST, until.alias(LAST), *names)


def each_month(run_rows: DataFrame) -> DataFrame:
    """One row per month of every run, with ``month_start`` in place of its bounds."""
    rest = [c for c in run_rows.columns if c not in (FIRST, LAST)]
    months = F.explode(F.sequence(FIRST, LAST, F.expr("INTERVAL 1 MONTH")))
    return run_rows.select(months.alias("month_start"), *rest)


def running_totals(step_rows: DataFrame, keys: list[str], names: list[str], last_month: Column) -> DataFrame:
    """:func:`runs` as one row per (keys, month), for every month up to ``last_month``."""
    return each_month(runs(step_rows, keys, names, last_month)).select(*keys, "month_start", *names)


def run_sums(run_rows: DataFrame, keys: list[str], measures: dict[str, Column], last_month: Column) -> DataFrame:
    """Sums of ``measures`` per (keys, month) over the runs that cover the month."""
    return running_totals(steps(run_rows, keys, measures), keys, list(measures), last_month)


def merged_spans(bounded: DataFrame, keys: list[str]) -> DataFrame:
    """Non-overlapping runs of active months per ``keys`` (which include the customer id).

    Intervals that overlap or touch merge. Periods are first reduced to one
    row per (keys, first month), so the merging window holds at most one row
    per calendar month of a group.
    """
    per_start = bounded.groupBy(*keys, FIRST).agg(F.max(LAST).alias(LAST))
    w = Window.partitionBy(*keys).orderBy(FIRST)
    reach = F.max(LAST).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = per_start.withColumn(
        "__new", F.when(reach.isNull() | (F.col(FIRST) > F.add_months(reach, 1)), 1).otherwise(0)
    )
    numbered = flagged.withColumn("__span", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "__span").agg(F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST)).drop("__span")


def revenue_measures() -> dict[str, Column]:
    """Step measures of a subscription period: price (NULL as 0), rows, and rows with a price."""
    price = F.col("price_mrr")
    return {
        "mrr": F.coalesce(price, F.lit(0).cast("decimal(18,2)")),
        "rows": F.lit(1).cast("bigint"),
        "priced": F.when(price.isNotNull(), 1).otherwise(0).cast("bigint"),
    }


def month_totals(
    step_rows: DataFrame, keys: list[str], last_month: Column, weight: Column | None = None
) -> DataFrame:
    """Revenue totals per (keys, month) with at least one active row.

    ``step_rows`` carry ``mrr``, ``rows`` and ``priced`` steps at a finer
    grain (such as per customer); they are regrouped by ``keys``, optionally
    multiplied by ``weight`` first. ``mrr`` is NULL when no active row has a
    price, as a SQL sum over only NULL prices would be.
    """
    w = F.lit(1) if weight is None else weight
    grouped = step_rows.groupBy(*keys, "month_start").agg(
        F.sum(F.col("mrr") * w).alias("mrr"),
        F.sum(F.col("rows") * w).alias("rows"),
        F.sum(F.col("priced") * w).alias("priced"),
    )
    totals = running_totals(grouped, keys, ["mrr", "rows", "priced"], last_month)
    return totals.where(F.col("rows") > 0).select(
        *keys,
        "month_start",
        F.when(F.col("priced") > 0, F.col("mrr")).cast("decimal(38,2)").alias("mrr"),
        "rows",
    )


def distinct_counts(spans: DataFrame, keys: list[str], last_month: Column, name: str) -> DataFrame:
    """Number of distinct spans' owners active per (keys, month) from non-overlapping spans."""
    counted = steps(spans, keys, {name: F.lit(1).cast("bigint")})
    totals = running_totals(counted, keys, [name], last_month)
    return totals.where(F.col(name) > 0)
