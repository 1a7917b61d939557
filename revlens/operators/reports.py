"""Report tables: the monthly KPI summary and the dashboard tables.

All inputs here are month-sized (one row per calendar month), so every join
is between tables bounded by the length of the calendar, never by data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.money import money, ratio

WATERFALL_STEPS = ("opening", "new", "expansion", "contraction", "churn", "closing")


def kpi(economics: DataFrame) -> DataFrame:
    """The flagship monthly summary on every spine month; gaps stay NULL, nothing is filled forward.

    ``economics`` is :func:`revlens.operators.economics.unit_economics`, which holds every figure.
    """
    return economics.select(
        "month_start",
        money(F.col("mrr") * 12).alias("arr"),
        "nrr",
        "grr",
        "new_customers",
        "cac_total",
        "cac_per_customer",
        "arpu",
        "ltv",
        "payback_period",
    )


def arr_waterfall(bridge: DataFrame) -> DataFrame:
    """Six ordered signed steps per month with a running level.

    Steps: opening (beg_arr), new, expansion, contraction (negative), churn
    (negative), closing (end_arr). The level of steps 1-5 is the running sum;
    the closing level is ``end_arr`` itself, so a gap between step 5 and step
    6 shows where the bridge does not add up.
    """
    steps = F.stack(
        F.lit(6),
        F.lit(1), F.lit("opening"), F.col("beg_arr"),
        F.lit(2), F.lit("new"), F.col("new_arr"),
        F.lit(3), F.lit("expansion"), F.col("expansion_arr"),
        F.lit(4), F.lit("contraction"), money(-F.col("contraction_arr")),
        F.lit(5), F.lit("churn"), money(-F.col("churn_arr")),
        F.lit(6), F.lit("closing"), F.col("end_arr"),
    ).alias("step_no", "step", "amount")
    long = bridge.select("month_start", steps)
    w = Window.partitionBy("month_start").orderBy("step_no").rowsBetween(Window.unboundedPreceding, 0)
    return long.select(
        "month_start",
        F.col("step_no").cast("int").alias("step_no"),
        "step",
        money("amount").alias("amount"),
        money(F.when(F.col("step_no") == 6, F.col("amount")).otherwise(F.sum("amount").over(w))).alias("level"),
    )


def retention_trend(nrr_grr_df: DataFrame) -> DataFrame:
    """NRR and GRR by month, as reported (sparse months)."""
    return nrr_grr_df.select("month_start", "nrr", "grr")


def revenue_trend(mrr_df: DataFrame) -> DataFrame:
    """MRR and ARR by month (sparse months)."""
    return mrr_df.select("month_start", "mrr", money(F.col("mrr") * 12).alias("arr"))


def kpi_health(kpi_df: DataFrame, nrr_threshold: float = 1.0, payback_threshold: float = 8.0) -> DataFrame:
    """Executive KPI table with health flags: ``nrr > nrr_threshold`` and ``payback_period <= payback_threshold``.

    A NULL metric gives a NULL flag.
    """
    return kpi_df.select(
        "month_start",
        "arr",
        "nrr",
        "cac_per_customer",
        "ltv",
        "arpu",
        "payback_period",
        (F.col("nrr") > F.lit(float(nrr_threshold))).alias("nrr_healthy"),
        (F.col("payback_period") <= F.lit(float(payback_threshold))).alias("payback_healthy"),
    )


def arr_growth(spine: DataFrame, arr_df: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year ARR growth on the spine.

    Previous and year-ago ARR are looked up by calendar month (a self-join on
    the month key), NULL when absent; growth is NULL when either side is NULL
    or the divisor is 0.
    """
    base = spine.join(arr_df, "month_start", "left")
    prev = arr_df.select(F.add_months("month_start", 1).alias("month_start"), F.col("arr").alias("prev_arr"))
    ago = arr_df.select(F.add_months("month_start", 12).alias("month_start"), F.col("arr").alias("arr_12m_ago"))
    joined = base.join(prev, "month_start", "left").join(ago, "month_start", "left")
    return joined.select(
        "month_start",
        "arr",
        "prev_arr",
        "arr_12m_ago",
        (ratio("arr", "prev_arr") - F.lit(1.0)).alias("mom_growth"),
        (ratio("arr", "arr_12m_ago") - F.lit(1.0)).alias("yoy_growth"),
    )


def quick_ratio(mrr_change_df: DataFrame) -> DataFrame:
    """Gained MRR (new + expansion) over lost MRR (contraction + churn) per spine month."""
    gained = money(F.col("new_mrr") + F.col("expansion_mrr"))
    lost = money(F.col("contraction_mrr") + F.col("churn_mrr"))
    return mrr_change_df.select(
        "month_start",
        gained.alias("gained_mrr"),
        lost.alias("lost_mrr"),
        ratio(gained, lost).alias("quick_ratio"),
    )


def bridge_reconciliation(bridge: DataFrame) -> DataFrame:
    """How far the event-based ARR bridge misses the subscription-based closing ARR, per month."""
    expected = money(
        F.col("beg_arr") + F.col("new_arr") + F.col("expansion_arr") - F.col("contraction_arr") - F.col("churn_arr")
    )
    actual = F.coalesce(F.col("end_arr"), F.lit(0).cast("decimal(38,2)"))
    return bridge.select(
        "month_start",
        expected.alias("expected_end_arr"),
        actual.alias("actual_end_arr"),
        money(actual - expected).alias("gap"),
        (money(actual - expected) == 0).alias("balanced"),
    )
