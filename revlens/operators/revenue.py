"""Recurring revenue: month-end balances, movements and the ARR bridge.

Balances come from subscription periods, measured on the last day of each
month with ``end_date`` inclusive and no proration. Movements come from the
event log. The two are not forced to agree (see :func:`arr_revenue_bridge`).

Scale notes. Monthly totals never expand periods into months: they come from
revenue steps and merged customer spans (:mod:`revlens.operators.intervals`),
summed per customer first, so a reseller account that owns a tenth of all
subscriptions shrinks to a few rows per month before any join. Only
:func:`mrr_extension`, which must return every subscription-month row, joins
row-level data to customers, and it salts hot customer ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import active_month_range
from revlens.functions.money import money
from revlens.functions.movements import movement_sums
from revlens.operators import intervals
from revlens.operators.calendar import as_of_month
from revlens.operators.skew import hot_key_join

SUBSCRIPTION_MONTH_COLUMNS = [
    "month_start",
    "month_end",
    "subscription_id",
    "customer_id",
    "segment",
    "acquisition_channel",
    "plan",
    "price_mrr",
]


def customer_attributes(customers: DataFrame) -> DataFrame:
    """The customer columns the subscription-month rows carry, one row per customers row."""
    return customers.select("customer_id", "segment", "acquisition_channel")


def mrr_extension(
    subscriptions: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str,
    hot_rows: int = 1_000_000,
) -> DataFrame:
    """Subscription rows active at each month-end, with their customer's segment and channel.

    One output row per active subscription row and matching customers row;
    repeated customers rows repeat it, and a subscription with a NULL or
    unknown customer id keeps one row with NULL segment and channel.

    The customer join runs before the month expansion, so the shuffle moves
    subscription periods, not subscription-months. Customer ids with at least
    ``hot_rows`` periods are salted across tasks.
    """
    months = active_month_range(F.col("start_date"), F.col("end_date"), as_of_month(as_of))
    active = subscriptions.where(F.size(months) > 0)
    joined = hot_key_join(active, customer_attributes(customers), "customer_id", "left", min_rows=hot_rows)
    return joined.select(
        F.explode(active_month_range(F.col("start_date"), F.col("end_date"), as_of_month(as_of))).alias(
            "month_start"
        ),
        "subscription_id",
        "customer_id",
        "segment",
        "acquisition_channel",
        "plan",
        "price_mrr",
    ).select(
        "month_start",
        F.last_day("month_start").alias("month_end"),
        "subscription_id",
        "customer_id",
        "segment",
        "acquisition_channel",
        "plan",
        "price_mrr",
    )


def customer_copies(customers: DataFrame) -> DataFrame:
    """How many customers rows each customer id has (the factor by which pairing subscriptions with customers rows multiplies them)."""
    return customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("copies")
    )


def weighted_steps(customer_steps: DataFrame, copies: DataFrame) -> DataFrame:
    """Per-customer revenue steps with ``w``: the customer's number of customers rows (1 when none).

    Weighting by ``w`` gives the same sums as pairing each subscription with
    every matching customers row, without joining row-level data.
    """
    return customer_steps.join(copies, "customer_id", "left").withColumn(
        "w", F.coalesce(F.col("copies"), F.lit(1)).cast("bigint")
    )


def monthly_revenue(weighted: DataFrame, customer_spans: DataFrame, last_month) -> DataFrame:
    """Per month with any active row: ``mrr`` (exact) and ``active_customers`` (distinct non-NULL ids).

    Built from revenue steps and merged customer spans
    (:mod:`revlens.operators.intervals`), never from subscription-months.
    """
    totals = intervals.month_totals(weighted, [], last_month, weight=F.col("w"))
    active = intervals.distinct_counts(customer_spans, [], last_month, "active_customers")
    return totals.join(active, "month_start", "left").select(
        "month_start",
        "mrr",
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
    )


def mrr(monthly: DataFrame) -> DataFrame:
    """Monthly recurring revenue: month_start, mrr. Months without active rows have no row."""
    return monthly.select("month_start", "mrr")


def arr(mrr_df: DataFrame) -> DataFrame:
    """Annual recurring revenue: twelve times MRR, exact. Sparse like :func:`mrr`."""
    return mrr_df.select("month_start", money(F.col("mrr") * 12).alias("arr"))


def active_customers(monthly: DataFrame) -> DataFrame:
    """Distinct customer ids active at each month-end (exact). Sparse."""
    return monthly.select("month_start", "active_customers")


def mrr_change(events: DataFrame, spine: DataFrame) -> DataFrame:
    """New, expansion, contraction and churn MRR per spine month, zero-filled.

    Events are classified by :mod:`revlens.functions.movements` and summed
    per month of ``event_date`` first; only the month-sized result meets the
    spine. Events with a NULL date or outside the spine drop out.
    """
    moves = (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("month_start"))
        .agg(*movement_sums())
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return spine.join(moves, "month_start", "left").select(
        "month_start",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr")],
    )


def arr_change(mrr_change_df: DataFrame) -> DataFrame:
    """Each MRR movement times twelve, over the spine."""
    return mrr_change_df.select(
        "month_start",
        money(F.col("new_mrr") * 12).alias("new_arr"),
        money(F.col("expansion_mrr") * 12).alias("expansion_arr"),
        money(F.col("contraction_mrr") * 12).alias("contraction_arr"),
        money(F.col("churn_mrr") * 12).alias("churn_arr"),
    )


def arr_revenue_bridge(spine: DataFrame, arr_df: DataFrame, arr_change_df: DataFrame) -> DataFrame:
    """Opening ARR, four movements and closing ARR on every spine month.

    ``end_arr`` is the month's ARR (NULL without active rows); ``beg_arr`` is
    the previous spine month's ``end_arr``, 0 for the first month and after an
    empty month. Balances and movements have different sources, so the bridge
    need not add up; nothing is adjusted to make it.
    """
    w = Window.orderBy("month_start")
    joined = spine.join(arr_df, "month_start", "left").join(arr_change_df, "month_start", "left")
    return joined.select(
        "month_start",
        money(F.coalesce(F.lag("arr").over(w), F.lit(0))).alias("beg_arr"),
        "new_arr",
        "expansion_arr",
        "contraction_arr",
        "churn_arr",
        F.col("arr").alias("end_arr"),
    )


def with_attributes(subscriptions: DataFrame, customers: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Subscription rows with segment and channel, one for each of the customer's rows (one with NULLs if none)."""
    return hot_key_join(subscriptions, customer_attributes(customers), "customer_id", "left", min_rows=hot_rows)


def month_rows(periods: DataFrame, month: dt.date, as_of: dt.date | str) -> DataFrame:
    """The :func:`mrr_extension` rows of one month, from :func:`with_attributes`, without expanding other months.

    The activity test on the month's last day is a plain filter on
    ``start_date`` and ``end_date``, so it reaches the Parquet scan. A month
    after the as-of month has no rows.
    """
    first = F.lit(month.replace(day=1))
    end = F.last_day(first)
    active = periods.where(
        (F.col("start_date") <= end)
        & (F.col("end_date").isNull() | (F.col("end_date") >= end))
        & (first <= as_of_month(as_of))
    )
    return active.select(first.alias("month_start"), end.alias("month_end"), *SUBSCRIPTION_MONTH_COLUMNS[2:])
