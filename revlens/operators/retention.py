"""Revenue and logo retention: monthly NRR/GRR, signup cohorts, trailing NRR.

The monthly ratios follow this project's established definitions, which differ from the
textbook ones: GRR ignores contraction, reactivation raises NRR, and a month
with zero opening MRR reports 0 for all three rates. :func:`trailing_nrr`
gives the textbook twelve-month figures beside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import months_between_whole
from revlens.functions.money import money, ratio
from revlens.functions.movements import movement_sums
from revlens.operators import intervals
from revlens.operators.calendar import as_of_month
from revlens.operators.intervals import FIRST, LAST


def month_rates(monthly: DataFrame, mrr_change_df: DataFrame) -> DataFrame:
    """``monthly`` with opening MRR, movements, GRR, NRR and revenue churn rate, per month with MRR.

    ``beg_mrr`` is the MRR of the previous row in month order (months
    without MRR are skipped), 0 for the first row. With ``beg_mrr = 0`` all
    three rates are 0; otherwise ``grr = 1 - churn/beg`` (contraction is
    ignored by definition), ``nrr = (beg - churn - contraction +
    expansion)/beg`` and ``churn_rate = churn/beg``. No clamping.
    """
    w = Window.orderBy("month_start")
    opened = monthly.withColumn("beg_mrr", money(F.coalesce(F.lag("mrr").over(w), F.lit(0))))
    return rates_from_opening(opened.join(mrr_change_df, "month_start", "left"))


def nrr_grr(rates: DataFrame) -> DataFrame:
    """The retention columns of :func:`month_rates`."""
    return rates.select(
        "month_start", "beg_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr", "grr", "nrr", "churn_rate"
    )


def rates_from_opening(opened: DataFrame) -> DataFrame:
    """The three rates from ``beg_mrr`` and the movement columns (shared with replayed closes)."""
    beg = F.col("beg_mrr")
    zero = beg == 0
    net = money(beg - F.col("churn_mrr") - F.col("contraction_mrr") + F.col("expansion_mrr"))
    return opened.select(
        *[c for c in opened.columns if c not in ("beg_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr", "new_mrr")],
        "beg_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churn_mrr",
        F.when(zero, F.lit(0.0)).otherwise(F.lit(1.0) - ratio(F.col("churn_mrr"), beg)).alias("grr"),
        F.when(zero, F.lit(0.0)).otherwise(ratio(net, beg)).alias("nrr"),
        F.when(zero, F.lit(0.0)).otherwise(ratio(F.col("churn_mrr"), beg)).alias("churn_rate"),
    )


def _cohort_table(weighted: DataFrame, customers: DataFrame, keys: list[str], last_month) -> DataFrame:
    """Cohort revenue by age from per-customer revenue steps paired with every customers row.

    ``weighted`` holds each customer's revenue steps and ``w``, its number of
    customers rows (the multiplicity of the subscription-month rows); pairing
    each step with every customers row again counts a subscription once per
    (customers row, customers row) pair, as the cohort definition does. NULL and unknown ids drop out, as do months before the
    cohort.
    """
    cust = customers.where(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month"), *keys
    )
    paired = weighted.join(cust, "customer_id", "inner")
    totals = intervals.month_totals(paired, [*keys, "cohort_month"], last_month, weight=F.col("w"))
    grouped = totals.where(F.col("month_start") >= F.col("cohort_month")).select(
        *keys, "cohort_month", "month_start", F.col("mrr").alias("cohort_mrr")
    )
    age = months_between_whole(F.col("month_start"), F.col("cohort_month"))
    w = Window.partitionBy(*keys, "cohort_month")
    with_age = grouped.withColumn("months_since_signup", age)
    base = F.max(F.when(F.col("months_since_signup") == 0, F.col("cohort_mrr"))).over(w)
    return with_age.select(
        *keys,
        "cohort_month",
        "months_since_signup",
        "cohort_mrr",
        base.alias("beg_cohort_mrr"),
    ).withColumn(
        "retention_rate",
        F.when(F.col("beg_cohort_mrr") != 0, ratio("cohort_mrr", "beg_cohort_mrr")),
    )


def retention_cohorts(weighted: DataFrame, customers: DataFrame, last_month) -> DataFrame:
    """MRR of each signup-month cohort by months since signup, relative to its signup month.

    ``beg_cohort_mrr`` is the cohort's MRR at age 0 (NULL when it had none),
    ``retention_rate = cohort_mrr / beg_cohort_mrr`` (NULL for a NULL or 0
    base). Customers who start paying after their signup month add to later
    ages only, so retention can exceed 1.
    """
    return _cohort_table(weighted, customers, [], last_month).select(
        "cohort_month", "months_since_signup", "cohort_mrr", "beg_cohort_mrr", "retention_rate"
    )


def segment_retention_cohorts(weighted: DataFrame, customers: DataFrame, last_month) -> DataFrame:
    """:func:`retention_cohorts` split by the paired customers row's segment (exact text, NULL a value)."""
    return _cohort_table(weighted, customers, ["segment"], last_month).select(
        "segment", "cohort_month", "months_since_signup", "cohort_mrr", "beg_cohort_mrr", "retention_rate"
    )


def customer_cohorts(customers: DataFrame) -> DataFrame:
    """Each customer id's signup cohort: month of its earliest non-NULL signup date."""
    return (
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )


def logo_retention_cohorts(
    customer_runs: DataFrame, customers: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Share of each signup cohort's customers active at each month-end since signup.

    Dense over ages 0 through the as-of month; ages without an active
    customer show 0. ``customer_runs`` are each customer's active months.
    """
    cohorts = customer_cohorts(customers)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(
            F.when(
                F.col("cohort_month") <= as_of_month(as_of),
                F.sequence("cohort_month", as_of_month(as_of), F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month_start"),
    )
    active = intervals.distinct_counts(
        customer_runs.join(cohorts, "customer_id"), ["cohort_month"], as_of_month(as_of), "active_customers"
    )
    return grid.join(active, ["cohort_month", "month_start"], "left").select(
        "cohort_month",
        months_between_whole(F.col("month_start"), F.col("cohort_month")).alias("months_since_signup"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        ratio(F.coalesce("active_customers", F.lit(0)), "cohort_size").alias("logo_retention"),
    )


def trailing_nrr(customer_runs: DataFrame, spine: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Textbook twelve-month NRR and GRR of the customers who paid twelve months earlier.

    For spine month ``m`` with ``b = m - 12 months`` also in the spine: base
    customers have ``customer_mrr > 0`` in ``b``; ``nrr_12m`` is their MRR in
    ``m`` over their MRR in ``b``; ``grr_12m`` caps each customer at its base
    and floors at 0. NULL ratios when the base is 0. One window per customer
    pairs each run of months with the runs twelve months ahead, at most
    twelve rows on.
    """
    run = Window.partitionBy("customer_id").orderBy(FIRST).rowsBetween(0, 12)
    paying = customer_runs.withColumn("ahead", F.collect_list(F.struct(FIRST, LAST, "customer_mrr")).over(run)).where(
        F.col("customer_mrr") > 0
    )
    # In terms of the later month: when the base counts, and when its customer pays what it pays then.
    base = paying.select(
        F.add_months(FIRST, 12).alias(FIRST), F.add_months(LAST, 12).alias(LAST), F.col("customer_mrr").alias("base"), "ahead"
    )
    pairs = base.select(FIRST, LAST, "base", F.explode("ahead").alias("then")).select(
        F.greatest(FIRST, f"then.{FIRST}").alias(FIRST),
        F.least(LAST, f"then.{LAST}").alias(LAST),
        F.col("then.customer_mrr").alias("retained"),
        F.least("base", F.greatest("then.customer_mrr", F.lit(0))).alias("kept"),
    ).where(F.col(FIRST) <= F.col(LAST))
    last = as_of_month(as_of)
    bases = {"base_customers": F.lit(1).cast("bigint"), "base_mrr": F.col("base")}
    per_month = intervals.run_sums(base, [], bases, last).join(
        intervals.run_sums(pairs, [], {"retained_mrr": F.col("retained"), "kept_mrr": F.col("kept")}, last), "month_start", "left"
    ).select("month_start", "base_customers", *[money(c).alias(c) for c in ("base_mrr", "retained_mrr", "kept_mrr")])
    months = spine.select("month_start").join(
        spine.select(F.add_months("month_start", 12).alias("month_start")), "month_start", "left_semi"
    )
    zero = F.lit(0).cast("decimal(38,2)")
    out = months.join(per_month, "month_start", "left").select(
        "month_start",
        F.coalesce("base_customers", F.lit(0)).cast("bigint").alias("base_customers"),
        F.coalesce("base_mrr", zero).alias("base_mrr"),
        F.coalesce("retained_mrr", zero).alias("retained_mrr"),
        F.coalesce("kept_mrr", zero).alias("kept_mrr"),
    )
    return out.select(
        "month_start",
        "base_customers",
        "base_mrr",
        "retained_mrr",
        ratio("retained_mrr", "base_mrr").alias("nrr_12m"),
        ratio("kept_mrr", "base_mrr").alias("grr_12m"),
    )


def nrr_as_reported(
    mrr_df: DataFrame,
    events: DataFrame,
    spine: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """Replay each monthly close: NRR, GRR and churn rate from events recorded by then.

    For close month ``c`` the result equals :func:`nrr_grr` computed with
    as-of the last day of ``c`` and only events recorded before the first day
    of the next month. Balances for months up to ``c`` do not depend on the
    as-of date, so only the movements change between closes. Events are
    first summed per (event month, recording month), a calendar-sized table;
    each such row then feeds every close from its recording month on.
    """
    w = Window.orderBy("month_start")
    opened = mrr_df.select("month_start", money(F.coalesce(F.lag("mrr").over(w), F.lit(0))).alias("beg_mrr"))
    last = as_of_month(as_of)

    def closes_for(first):
        return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
            F.array().cast("array<date>")
        )

    grid = opened.select(
        F.explode(closes_for(F.col("month_start"))).alias("close_month"), "month_start", "beg_mrr"
    )
    sums = (
        events.where(F.col("event_date").isNotNull())
        .groupBy(
            F.trunc("event_date", "month").alias("month_start"),
            F.trunc(F.to_date("recorded_at"), "month").alias("recorded_month"),
        )
        .agg(*movement_sums())
    )
    per_close = (
        sums.join(spine, "month_start", "left_semi")
        .select(
            F.explode(closes_for(F.greatest("recorded_month", "month_start"))).alias("close_month"),
            "month_start",
            "new_mrr",
            "expansion_mrr",
            "contraction_mrr",
            "churn_mrr",
        )
        .groupBy("close_month", "month_start")
        .agg(*[money(F.sum(c)).alias(c) for c in ("expansion_mrr", "contraction_mrr", "churn_mrr")])
    )
    zero = F.lit(0).cast("decimal(38,2)")
    opened_at_close = grid.join(per_close, ["close_month", "month_start"], "left").select(
        "close_month",
        "month_start",
        "beg_mrr",
        *[F.coalesce(c, zero).alias(c) for c in ("expansion_mrr", "contraction_mrr", "churn_mrr")],
    )
    return rates_from_opening(opened_at_close).select(
        "close_month", "month_start", "nrr", "grr", "churn_rate"
    )
