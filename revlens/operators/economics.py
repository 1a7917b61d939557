"""Unit economics: acquisition cost, ARPU, lifetime value and payback.

:func:`unit_economics` keeps this project's established formulas: LTV divides by one month's
revenue churn rate (60 months of margin when churn is zero) and payback
multiplies ``cac / arpu`` by the gross margin. :func:`realized_payback`
measures the payback a cohort actually achieved.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.money import money, ratio
from revlens.operators.calendar import as_of_month
from revlens.operators.intervals import FIRST, LAST, run_sums
from revlens.operators.retention import customer_cohorts

GROSS_MARGIN = 0.80
NO_CHURN_MONTHS = 60


def assumptions(spark: SparkSession, gross_margin: float = GROSS_MARGIN) -> DataFrame:
    """The one-row parameter table: gross_margin."""
    return spark.range(1).select(F.lit(float(gross_margin)).alias("gross_margin"))


def monthly_acquisition(customers: DataFrame) -> DataFrame:
    """Signups per signup month: distinct ids, total CAC (every row) and CAC per customer."""
    return (
        customers.where(F.col("signup_date").isNotNull())
        .groupBy(F.trunc("signup_date", "month").alias("month_start"))
        .agg(
            F.count_distinct("customer_id").alias("new_customers"),
            money(F.sum("cac")).alias("cac_total"),
        )
        .withColumn("cac_per_customer", ratio("cac_total", "new_customers"))
    )


def lifetime_value(gross_margin: float = GROSS_MARGIN, no_churn_months: int = NO_CHURN_MONTHS) -> Column:
    """LTV from ``arpu`` and ``churn_rate``: margin over churn rate, or ``no_churn_months`` of margin without churn."""
    margin = F.col("arpu") * F.lit(float(gross_margin))
    return F.when(F.col("churn_rate") == 0, margin * F.lit(float(no_churn_months))).otherwise(
        F.try_divide(margin, F.col("churn_rate"))
    )


def unit_economics(
    spine: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    gross_margin: float = GROSS_MARGIN,
    no_churn_months: int = NO_CHURN_MONTHS,
) -> DataFrame:
    """Monthly signups, CAC, ARPU, LTV and payback on every spine month, beside MRR, NRR and GRR.

    ``rates`` is :func:`revlens.operators.retention.month_rates` over ``mrr``
    and ``active_customers`` per month. Months without signups have NULL
    signup figures; ``arpu`` is ``mrr / active_customers``. ``ltv = arpu *
    margin * no_churn_months`` when the month's churn rate is 0, else ``arpu
    * margin / churn_rate``; ``payback_period = cac_per_customer / arpu *
    margin``. Any NULL input or zero divisor gives NULL.
    """
    gm = F.lit(float(gross_margin))
    months = rates.select(
        "month_start", "mrr", "nrr", "grr", "churn_rate", ratio("mrr", "active_customers").alias("arpu")
    )
    joined = spine.join(monthly_acquisition(customers), "month_start", "left").join(months, "month_start", "left")
    return joined.select(
        "month_start",
        F.col("new_customers").cast("bigint").alias("new_customers"),
        "cac_total",
        "cac_per_customer",
        "arpu",
        gm.alias("gross_margin"),
        "churn_rate",
        lifetime_value(gross_margin, no_churn_months).alias("ltv"),
        (F.try_divide(F.col("cac_per_customer"), F.col("arpu")) * gm).alias("payback_period"),
        "mrr",
        "nrr",
        "grr",
    )


def cac_ltv(economics: DataFrame) -> DataFrame:
    """:func:`unit_economics` without MRR and retention."""
    return economics.drop("mrr", "nrr", "grr")


def customer_profile(customers: DataFrame) -> DataFrame:
    """One row per customer id: cohort month, and the single distinct non-NULL cac, channel and segment.

    Attributes with no value or with conflicting values are NULL.
    """
    def single(col: str):
        return F.when(F.min(col) == F.max(col), F.min(col))

    attrs = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(single("cac").alias("cac"), single("acquisition_channel").alias("acquisition_channel"),
             single("segment").alias("segment"))
    )
    return customer_cohorts(customers).join(attrs, "customer_id", "left")


def _join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL (a NULL channel is a group of its own)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def _payback(customer_runs: DataFrame, profile: DataFrame, as_of: dt.date | str,
             gross_margin: float, keys: list[str]) -> DataFrame:
    """Cumulative cohort margin by age and the first age at which it covers the cohort's CAC."""
    gm = F.lit(Decimal(str(gross_margin)))  # exact, so that a margin equal to the CAC covers it
    cohorts = profile.groupBy(*keys, "cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        money(F.coalesce(F.sum("cac"), F.lit(0))).alias("cohort_cac"),
    )
    last = as_of_month(as_of)
    since_signup = (
        customer_runs.join(profile.select("customer_id", "cohort_month", *keys), "customer_id", "inner")
        .withColumn(FIRST, F.greatest(FIRST, "cohort_month"))
        .where(F.col(FIRST) <= F.col(LAST))
    )
    revenue = run_sums(since_signup, [*keys, "cohort_month"], {"mrr": F.col("customer_mrr")}, last)
    grid = cohorts.select(
        *keys,
        "cohort_month",
        F.explode(
            F.when(
                F.col("cohort_month") <= last, F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month_start"),
    )
    key_cols = [*keys, "cohort_month"]
    w = Window.partitionBy(*key_cols).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    cum = _join_on(grid, revenue, [*key_cols, "month_start"], "left").select(
        *key_cols,
        "month_start",
        (F.sum(F.coalesce("mrr", F.lit(0))).over(w).cast("decimal(28,2)") * gm).alias("margin"),
    )
    reached = _join_on(cum, cohorts.select(*key_cols, "cohort_cac"), key_cols, "inner").groupBy(*key_cols).agg(
        F.min(
            F.when(
                F.col("margin") >= F.col("cohort_cac"),
                F.months_between("month_start", "cohort_month").cast("int"),
            )
        ).alias("payback_months"),
        F.max_by("margin", "month_start").cast("double").alias("realized_margin"),
    )
    out = _join_on(cohorts, reached, key_cols, "left")
    return out.select(
        *key_cols,
        F.col("customers").cast("bigint").alias("customers"),
        "cohort_cac",
        "realized_margin",
        F.when(F.col("cohort_cac") <= 0, F.lit(0)).otherwise(F.col("payback_months")).cast("int").alias(
            "payback_months"
        ),
    )


def realized_payback(
    customer_runs: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Months until each signup cohort's gross-margin revenue covered its acquisition cost.

    ``customer_runs`` are the customers' month-end MRR in runs of months. A customer's CAC
    is its single distinct non-NULL value. ``payback_months`` is the first
    age ``k`` whose cumulative margin reaches ``cohort_cac`` (0 for a
    non-positive CAC, NULL if never); ``realized_margin`` is the cumulative
    margin at the as-of month.
    """
    return _payback(customer_runs, customer_profile(customers), as_of, gross_margin, [])


def channel_realized_payback(
    customer_runs: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """:func:`realized_payback` per acquisition channel and signup cohort."""
    return _payback(customer_runs, customer_profile(customers), as_of, gross_margin, ["acquisition_channel"])
