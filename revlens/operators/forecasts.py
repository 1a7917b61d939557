"""Looking ahead: churn risk by customer, revenue of signup cohorts, and annual recurring revenue.

Every forecast rests on what was known at the end of its origin month. Month-end revenue up to that month is such
knowledge: it depends on starts and ends up to then only, and periods that end later count as open.

Models are small tables by age or month. They are summed up from the customer months in one pass, so their size depends
on the calendar and not on the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import months_between_whole
from revlens.functions.money import money, ratio
from revlens.operators.calendar import as_of_month
from revlens.operators.intervals import FIRST, LAST, each_month

HORIZON = 3  # months ahead that churn risk looks
OLDEST = 48  # months of uninterrupted payment from which customers count as equally old


def payment_states(customer_runs: DataFrame) -> DataFrame:
    """Paying customer months with what is known of them then, and how many months later the customer pays next.

    ``age`` counts the months paid without a gap before, up to ``OLDEST``; ``several`` says whether more than one
    subscription was active; ``after`` is NULL if no paying month follows. ``last_paying`` is the customer's last such month.
    """
    w = Window.partitionBy("customer_id").orderBy(FIRST)
    begins = F.when(F.coalesce(F.lag(LAST).over(w) != F.add_months(FIRST, -1), F.lit(True)), F.col(FIRST))
    paying = customer_runs.where("customer_mrr > 0").select(
        "customer_id", FIRST, LAST, F.col(LAST).alias("until"), (F.col("subscriptions") > 1).alias("several"),
        begins.alias("begins"), F.lead(FIRST).over(w).alias("next"),
    )
    known = paying.withColumn("since", F.last("begins", ignorenulls=True).over(w)).withColumn(
        "last_paying", F.max(LAST).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    return each_month(known).select(
        "month_start",
        "customer_id",
        "several",
        F.least(months_between_whole("month_start", "since"), F.lit(OLDEST)).alias("age"),
        F.when(F.col("month_start") < F.col("until"), 1).otherwise(months_between_whole("next", "until")).alias("after"),
        "last_paying",
    )


def shrunk(part: Column, whole: Column, toward: Column, strength: float = 50.0) -> Column:
    """``part / whole``, pulled towards another rate the more, the smaller ``whole`` is."""
    return (F.coalesce(part, F.lit(0)) + toward * strength) / (F.coalesce(whole, F.lit(0)) + strength)


def churn_table(states: DataFrame, origins: DataFrame, window: int = 24) -> DataFrame:
    """The chance not to pay ``HORIZON`` months later, by origin month, ``age`` and ``several``.

    A survival table: customer months whose next month is known by the origin month show how often customers of each age
    stop paying; those whose next month is not known are left open. Customers who stopped return at rates that depend on
    how long they are away. The chances of three steps between paying and being away give the result. Only the last
    ``window`` months before an origin count.
    """
    after = F.coalesce("after", F.lit(1_000_000))
    months = states.groupBy("month_start", "age", "several").agg(
        F.count("*").alias("paying"),
        *[F.count(F.when(after > k, 1)).alias(f"beyond_{k}") for k in (1, 2, 3)],
    )
    # The next month, or the second or third, must have passed by the origin month.
    passed = {k: F.add_months("month_start", k) <= F.col("origin_month") for k in (1, 2, 3)}
    recent = (F.col("month_start") < F.col("origin_month")) & (
        F.col("month_start") >= F.add_months("origin_month", -window)
    )
    known = months.join(F.broadcast(origins), recent).groupBy("origin_month", "age", "several").agg(
        F.sum("paying").alias("paying"),
        F.sum("beyond_1").alias("left"),
        F.sum(F.when(passed[2], F.col("beyond_1"))).alias("away_1"),
        F.sum(F.when(passed[2], F.col("beyond_1") - F.col("beyond_2"))).alias("back_1"),
        F.sum(F.when(passed[3], F.col("beyond_2"))).alias("away_2"),
        F.sum(F.when(passed[3], F.col("beyond_2") - F.col("beyond_3"))).alias("back_2"),
    )
    ages = origins.select(
        "origin_month", F.explode(F.sequence(F.lit(0), F.lit(OLDEST))).alias("age"), F.lit([False, True]).alias("several")
    ).withColumn("several", F.explode("several"))
    rows = ages.join(known, ["origin_month", "age", "several"], "left")
    every, same_age = Window.partitionBy("origin_month"), Window.partitionBy("origin_month", "age")
    total = lambda name, w: F.coalesce(F.sum(name).over(w), F.lit(0))
    overall = (total("left", every) + 0.5) / (total("paying", every) + 1)
    by_age = shrunk(total("left", same_age), total("paying", same_age), overall)
    rows = rows.select(
        "origin_month",
        "age",
        "several",
        shrunk(F.col("left"), F.col("paying"), by_age).alias("leave"),
        *[((total(f"back_{k}", every) + 0.5) / (total(f"away_{k}", every) + 1)).alias(f"return_{k}") for k in (1, 2)],
    )
    line = Window.partitionBy("origin_month", "several").orderBy("age")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)
    later = [F.coalesce(F.lead("leave", k).over(line), F.last("leave").over(ahead)) for k in (1, 2)]
    anew = F.first("leave").over(line.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select("*", later[0].alias("leave_1"), later[1].alias("leave_2"), anew.alias("leave_anew"))
    stays = {k: 1 - F.col(k) for k in ("leave", "leave_1", "return_1", "return_2")}
    away = (
        F.col("leave") * (F.col("return_1") * F.col("leave_anew") + stays["return_1"] * stays["return_2"])
        + stays["leave"] * F.col("leave_1") * stays["return_1"]
        + stays["leave"] * stays["leave_1"] * F.col("leave_2")
    )
    return rows.select("origin_month", "age", "several", away.alias("churn_probability"))


def churn_risk(customer_runs: DataFrame, spine: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The chance of every paying customer not to pay three months on, with a backtest.

    Customers are scored in the as-of month and, for comparison with what happened, three months before it. ``churned``
    says for the latter whether the customer does not pay in the as-of month. See :func:`churn_table` for the model.
    """
    now = as_of_month(as_of)
    origins = spine.where(F.col("month_start").isin(now, F.add_months(now, -HORIZON))).select(
        F.col("month_start").alias("origin_month")
    )
    states = payment_states(customer_runs)
    scored = states.join(F.broadcast(origins), F.col("month_start") == F.col("origin_month"))
    table = F.broadcast(churn_table(states, origins))  # two origins by ages
    return scored.join(table, ["origin_month", "age", "several"]).select(
        "month_start",
        "customer_id",
        F.when(F.col("month_start") < now, F.col("last_paying") < now).alias("churned"),
        "churn_probability",
    )


def cohort_mrr_forecast(cohorts: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """The MRR that existing signup cohorts bring in each of the next ``months``, as older cohorts developed.

    ``cohorts`` is :func:`revlens.operators.retention.retention_cohorts`: a triangle in which old cohorts have reached
    higher ages than young ones. The growth from one age to the next is taken over all cohorts that reached the
    latter, and a cohort's revenue in the as-of month is carried forward by the growth of each age it still has to
    reach. Ages that no cohort has reached, or whose predecessor brought in nothing, keep revenue as it is.
    """
    now = as_of_month(as_of)
    reached = months_between_whole(now, F.col("cohort_month"))
    triangle = (
        cohorts.select("cohort_month").distinct()
        .select("cohort_month", F.explode(F.sequence(F.lit(0), reached)).alias("months_since_signup"))
        .join(cohorts.select("cohort_month", "months_since_signup", "cohort_mrr"), ["cohort_month", "months_since_signup"], "left")
        .withColumn("cohort_mrr", F.coalesce("cohort_mrr", F.lit(0).cast("decimal(38,2)")))
    )
    by_age = Window.partitionBy("cohort_month").orderBy("months_since_signup")
    growth = (
        triangle.withColumn("before", F.lag("cohort_mrr").over(by_age))
        .where("months_since_signup > 0")
        .groupBy("months_since_signup")
        .agg(ratio(F.sum("cohort_mrr"), F.sum("before")).alias("growth"))
    )
    ahead = triangle.where(F.col("months_since_signup") == reached).select(
        "cohort_month",
        F.col("cohort_mrr").cast("double").alias("mrr"),
        F.explode(F.sequence(reached + 1, reached + months)).alias("months_since_signup"),
    )
    so_far = by_age.rowsBetween(Window.unboundedPreceding, 0)
    return ahead.join(growth, "months_since_signup", "left").select(
        "cohort_month",
        F.add_months("cohort_month", F.col("months_since_signup")).alias("month_start"),
        "months_since_signup",
        (F.col("mrr") * F.product(F.coalesce("growth", F.lit(1.0))).over(so_far)).alias("forecast_mrr"),
    )


def arr_forecast(bridge: DataFrame, as_of: dt.date | str, months: int = 12, history: int = 12) -> DataFrame:
    """ARR gained, ARR lost and closing ARR in each of the next ``months``, with a backtest as many months ago.

    ``bridge`` is :func:`revlens.operators.customers.balance_bridge`. New customers bring what they brought on average
    over the ``history`` months up to the origin. Returning and growing customers add, and shrinking and leaving ones
    take, the share of opening revenue that they did over those months. Amounts are never negative. ``actual_arr`` is
    the closing ARR that came about, NULL for months still ahead.
    """
    now = as_of_month(as_of)
    origins = bridge.select(F.col("month_start").alias("origin_month"), (money("closing_mrr") * 12).alias("start_arr"))
    origins = origins.where(F.col("origin_month").isin(now, F.add_months(now, -months)))
    recent = F.col("month_start").between(F.add_months("origin_month", 1 - history), F.col("origin_month"))
    # The calendar has a row for each month, so all of this is small.
    rates = bridge.join(F.broadcast(origins), recent).groupBy("origin_month").agg(
        F.max("start_arr").cast("double").alias("start_arr"),
        (F.avg("new_mrr") * 12).cast("double").alias("new"),
        F.coalesce(ratio(F.sum(F.col("reactivation_mrr") + F.col("expansion_mrr")), F.sum("opening_mrr")), F.lit(0.0)).alias("grow"),
        F.coalesce(ratio(F.sum(F.col("contraction_mrr") + F.col("churn_mrr")), F.sum("opening_mrr")), F.lit(0.0)).alias("shrink"),
    )
    # closing(k) = closing(k - 1) * (1 + grow - shrink) + new, never below 0
    step = lambda before: F.greatest(before * (1 + F.col("grow") - F.col("shrink")) + F.col("new"), F.lit(0.0))
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(months)),
        F.array("start_arr"),
        lambda arr, k: F.concat(arr, F.array(step(F.element_at(arr, -1)))),
    )
    ahead = rates.withColumn("path", path).select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    opening, closing = F.element_at("path", F.col("k")), F.element_at("path", F.col("k") + 1)
    gained = F.greatest(F.col("new") + opening * F.col("grow"), F.lit(0.0))
    actual = bridge.select("month_start", money(F.col("closing_mrr") * 12).alias("actual_arr"))
    return (
        ahead.select(
            "origin_month", F.add_months("origin_month", F.col("k")).alias("month_start"), gained.alias("gained_arr"),
            (opening + gained - closing).alias("lost_arr"), closing.alias("closing_arr"),
        )
        .join(actual, "month_start", "left")
        .select("origin_month", "month_start", "gained_arr", F.greatest("lost_arr", F.lit(0.0)).alias("lost_arr"), "closing_arr", "actual_arr")
    )
