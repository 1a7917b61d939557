"""Customer-level revenue analytics.

Most of it starts from :func:`customer_runs`, one row per customer and run
of months with the same revenue, so per-customer windows hold at most one row
per calendar month no matter how many subscriptions an account has, and far
fewer for most customers. Operators
that must look at individual subscription periods (:func:`active_spells`,
:func:`plan_transitions`) first reduce an account's periods per start day,
which bounds a window partition by the number of calendar days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import months_between_whole, to_date_lit
from revlens.functions.money import money, ratio
from revlens.operators.breakdowns import customer_segments
from revlens.operators.calendar import as_of_month
from revlens.operators.intervals import FIRST, LAST, each_month, run_sums, runs
from revlens.operators.ranking import sum_of_largest, top_k_per_group, value_bucket
from revlens.operators.sequence import neighbours_in_order

MOVEMENTS = ("new", "reactivation", "expansion", "contraction", "churn", "other")


def customer_runs(customer_steps: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Runs of months in which a customer's month-end MRR and active subscription rows stay the same.

    ``customer_steps`` are revenue steps per customer. Built from subscriptions alone, so repeated customers rows do not
    multiply. NULL prices count as 0; NULL customer ids are left out; unknown ids are kept.
    """
    known = customer_steps.where(F.col("customer_id").isNotNull())
    totals = runs(known, ["customer_id"], ["mrr", "rows"], as_of_month(as_of))
    return totals.where(F.col("rows") > 0).select(
        "customer_id", FIRST, LAST, money("mrr").alias("customer_mrr"), F.col("rows").cast("bigint").alias("subscriptions")
    )


def run_length() -> Column:
    return months_between_whole(LAST, FIRST) + 1


def customer_monthly_mrr(customer_runs_df: DataFrame) -> DataFrame:
    """Each customer's month-end MRR and active subscription rows per spine month, from :func:`customer_runs`."""
    return each_month(customer_runs_df)


def customer_mrr_movements(customer_runs_df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Classify every change of a customer's month-end MRR between consecutive spine months.

    A month without a row counts as 0, so a customer's last active month is
    followed by a churn row in the next spine month (if there is one).
    Movements: new (first time above 0), reactivation (above 0 again),
    expansion, contraction, churn (from above 0 to 0 or below) and other.
    ``amount = mrr - prev_mrr``.
    """
    return movement_rows(customer_runs_df, as_of).drop("paid_before")


def movement_rows(customer_runs_df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """:func:`customer_mrr_movements` plus ``paid_before``: months with MRR above 0 before the row's month.

    MRR changes only where a run begins or ends, so one window per customer over its runs yields every column.
    """
    w = Window.partitionBy("customer_id").orderBy(FIRST)
    paid = F.when(F.col("customer_mrr") > 0, run_length()).otherwise(0)
    rows = customer_runs_df.select(
        "customer_id",
        FIRST,
        F.add_months(LAST, 1).alias("after"),
        F.col("customer_mrr").alias("mrr"),
        F.lag(LAST).over(w).alias("prev_month"),
        F.lag("customer_mrr").over(w).alias("prev_run_mrr"),
        F.lead(FIRST).over(w).alias("next_month"),
        F.sum(paid).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("paid_through"),
        paid.alias("paid"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    adjoins = F.col("prev_month") == F.add_months(FIRST, -1)
    begins = F.struct(
        F.col(FIRST).alias("month_start"),
        F.when(adjoins, F.col("prev_run_mrr")).otherwise(zero).alias("prev_mrr"),
        F.col("mrr"),
        (F.col("paid_through") - F.col("paid")).alias("paid_before"),
    )
    ends = F.struct(
        F.col("after").alias("month_start"),
        F.col("mrr").alias("prev_mrr"),
        zero.alias("mrr"),
        F.col("paid_through").alias("paid_before"),
    )
    gone = (F.col("after") <= as_of_month(as_of)) & (F.col("next_month").isNull() | (F.col("next_month") != F.col("after")))
    changes = rows.select("customer_id", F.explode(F.when(gone, F.array(begins, ends)).otherwise(F.array(begins))).alias("c"))
    both = changes.select("customer_id", "c.*").withColumn("was_positive", F.col("paid_before") > 0)
    both = both.where(F.col("mrr") != F.col("prev_mrr"))
    prev, cur = F.col("prev_mrr"), F.col("mrr")
    movement = (
        F.when((prev <= 0) & (cur > 0) & ~F.col("was_positive"), "new")
        .when((prev <= 0) & (cur > 0), "reactivation")
        .when((prev > 0) & (cur > prev), "expansion")
        .when((cur > 0) & (cur < prev), "contraction")
        .when((prev > 0) & (cur <= 0), "churn")
        .otherwise("other")
    )
    return both.select(
        "month_start",
        "customer_id",
        money(prev).alias("prev_mrr"),
        money(cur).alias("mrr"),
        movement.alias("movement"),
        money(cur - prev).alias("amount"),
        F.col("paid_before").cast("bigint").alias("paid_before"),
    )


def balance_bridge(spine: DataFrame, movements: DataFrame) -> DataFrame:
    """An MRR bridge from month-end balances that adds up exactly every month.

    ``opening + new + reactivation + expansion - contraction - churn + other
    = closing``, where the movements are sums of
    :func:`customer_mrr_movements` amounts. These are all changes of the
    customers' balances since the first month, so their running sum is the
    closing balance.
    """
    sums = movements.groupBy("month_start").agg(
        F.sum(F.when(F.col("movement") == "new", F.col("amount"))).alias("new_mrr"),
        F.sum(F.when(F.col("movement") == "reactivation", F.col("amount"))).alias("reactivation_mrr"),
        F.sum(F.when(F.col("movement") == "expansion", F.col("amount"))).alias("expansion_mrr"),
        F.sum(F.when(F.col("movement") == "contraction", -F.col("amount"))).alias("contraction_mrr"),
        F.sum(F.when(F.col("movement") == "churn", -F.col("amount"))).alias("churn_mrr"),
        F.sum(F.when(F.col("movement") == "other", F.col("amount"))).alias("other_mrr"),
        F.sum("amount").alias("change"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    w = Window.orderBy("month_start")
    through = F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, 0))
    base = spine.join(sums, "month_start", "left").withColumn("closing", through)
    closing_col = F.coalesce(money("closing"), zero)
    return base.select(
        "month_start",
        F.coalesce(F.lag(closing_col).over(w), zero).alias("opening_mrr"),
        *[
            F.coalesce(money(c), zero).alias(c)
            for c in ("new_mrr", "reactivation_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr", "other_mrr")
        ],
        closing_col.alias("closing_mrr"),
    )


def customer_tenure(customer_runs_df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per customer: first and last active month, months active, revenue so far and current MRR."""
    current = F.when(F.col(LAST) == as_of_month(as_of), F.col("customer_mrr"))
    return customer_runs_df.groupBy("customer_id").agg(
        F.min(FIRST).alias("first_active_month"),
        F.max(LAST).alias("last_active_month"),
        F.sum(run_length()).alias("active_months"),
        money(F.sum(F.col("customer_mrr") * run_length())).alias("total_mrr"),
        money(F.coalesce(F.sum(current), F.lit(0))).alias("current_mrr"),
    )


def churned_customers(movements_with_tenure: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers lost each month, the MRR they took and their paying months before the loss.

    ``movements_with_tenure`` is :func:`movement_rows`.
    """
    churn = movements_with_tenure.where(F.col("movement") == "churn")
    return churn.join(customer_segments(customers), "customer_id", "left").select(
        "month_start",
        "customer_id",
        F.col("prev_mrr").alias("lost_mrr"),
        F.col("paid_before").alias("tenure_months"),
        "segment",
    )


def top_customers(customer_runs_df: DataFrame, as_of: dt.date | str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest month-end MRR in every month, with their revenue share.

    Counts by size of MRR show from which size on a month has ``k`` customers; only these are ranked. Runs that reach
    that size in none of their months are left out before the others are repeated for each month.
    """
    sized = customer_runs_df.withColumn("size", value_bucket(F.col("customer_mrr")))
    last = as_of_month(as_of)
    counts = run_sums(sized, ["size"], {"n": F.lit(1), "total": F.col("customer_mrr")}, last)
    larger = Window.partitionBy("month_start").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.withColumn("through", F.sum("n").over(larger)).groupBy("month_start").agg(
        F.sum("total").alias("__total"), F.min(F.when(F.col("through") - F.col("n") < k, F.col("size"))).alias("least")
    )
    # The smallest size to reach by first and last month; like the totals, as small as the calendar allows.
    until = F.collect_list("month_start").over(Window.orderBy("month_start"))
    level = F.min(F.struct("least", "__total")).over(Window.partitionBy(FIRST).orderBy(LAST))
    spans = totals.withColumn("firsts", until).withColumnRenamed("month_start", LAST)
    spans = spans.withColumn(FIRST, F.explode("firsts")).select(FIRST, LAST, level["least"].alias("reach"))
    large = sized.join(F.broadcast(spans), [FIRST, LAST]).where(F.col("size") >= F.col("reach")).drop("reach")
    months = each_month(large).join(F.broadcast(totals), "month_start")
    top = top_k_per_group(
        months.where(F.col("size") >= F.col("least")).drop("size", "least"),
        ["month_start"],
        [F.col("customer_mrr").desc(), F.col("customer_id").asc()],
        k,
        spread_by="customer_id",
    )
    return top.select(
        "month_start",
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "customer_mrr",
        F.when(F.col("__total") != 0, ratio("customer_mrr", "__total")).alias("share"),
    )


def revenue_concentration(customer_monthly: DataFrame) -> DataFrame:
    """Top-10 share, top-decile share and Herfindahl index of customer MRR per month (exact)."""
    stats = customer_monthly.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("customer_mrr").alias("total"),
        F.sum(F.col("customer_mrr") * F.col("customer_mrr")).alias("squares"),
    )
    ks = stats.select(
        "month_start",
        F.least(F.col("customers"), F.lit(10)).alias("k10"),
        F.ceil(F.col("customers") / F.lit(10)).alias("kdec"),
    )
    tops = sum_of_largest(customer_monthly, ["month_start"], "customer_mrr", ks, ["k10", "kdec"]).select(
        "month_start", F.col("top_k10").alias("top10"), F.col("top_kdec").alias("topdec")
    )
    out = stats.join(tops, "month_start", "left")
    positive = F.col("total") > 0
    return out.select(
        "month_start",
        F.col("customers").cast("bigint").alias("customers"),
        money("total").alias("total_mrr"),
        F.when(positive, ratio("top10", "total")).alias("top10_share"),
        F.when(positive, ratio("topdec", "total")).alias("top_decile_share"),
        F.when(
            positive, F.col("squares").cast("double") / (F.col("total").cast("double") * F.col("total").cast("double"))
        ).alias("hhi"),
    )


def approx_active_customers(bounds: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct active customers per month from fixed-size sketches (HyperLogLog).

    ``bounds`` are the subscription periods with their active months. Ids are
    sketched once per pair of first and last month; the few sketches, not the
    ids, are shuffled, repeated for each month they cover and merged. A month
    whose active rows all lack a customer id shows 0. With ``2 ** 14``
    registers the standard error is below 1%.
    """
    runs = bounds.groupBy(FIRST, LAST).agg(F.hll_sketch_agg("customer_id", F.lit(lg_size)).alias("sketch"))
    months = runs.select(
        F.explode(F.sequence(F.col(FIRST), F.col(LAST), F.expr("INTERVAL 1 MONTH"))).alias("month_start"), "sketch"
    )
    return months.groupBy("month_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_active_customers")
    )


def approx_customer_mrr_quantiles(customer_monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer MRR per month (rank error <= n / accuracy)."""
    q = F.percentile_approx(F.col("customer_mrr").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return customer_monthly.groupBy("month_start").agg(F.count(F.lit(1)).alias("customers"), q.alias("q")).select(
        "month_start",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def active_spells(subscriptions: DataFrame) -> DataFrame:
    """Merge each customer's periods into continuous active spells separated by lapses.

    Periods that overlap or touch (one starts no later than the day after
    another ends) merge, transitively; an open period runs forever. Periods
    that start on the same day always overlap, so they are first reduced to
    one row per customer and start day; the window that finds spell breaks
    then holds at most one row per calendar day of an account.
    """
    valid = subscriptions.where(
        F.col("customer_id").isNotNull()
        & F.col("start_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    per_day = valid.groupBy("customer_id", "start_date").agg(
        F.max(F.coalesce(F.col("end_date"), F.lit(dt.date.max))).alias("end_date"),
        F.max(F.col("end_date").isNull()).alias("open"),
        F.count(F.lit(1)).alias("periods"),
    )
    w = Window.partitionBy("customer_id").orderBy("start_date")
    reach = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = per_day.withColumn(
        "__new", F.when(reach.isNull() | (F.datediff(F.col("start_date"), reach) > 1), 1).otherwise(0)
    )
    numbered = flagged.withColumn("spell_no", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spells = numbered.groupBy("customer_id", "spell_no").agg(
        F.min("start_date").alias("spell_start"),
        F.max("end_date").alias("spell_end"),
        F.max("open").alias("open"),
        F.sum("periods").alias("periods"),
    )
    return spells.select(
        "customer_id",
        F.col("spell_no").cast("int").alias("spell_no"),
        "spell_start",
        F.when(~F.col("open"), F.col("spell_end")).alias("spell_end"),
        F.col("periods").cast("bigint").alias("periods"),
    )


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Plan-to-plan moves where the next period starts the day after the previous one ends.

    Periods are ordered per customer by start date, then subscription id;
    identical copies count once. Per (from_plan, to_plan): transitions,
    upgrades (later price higher) and the summed price change.
    """
    rows = subscriptions.dropDuplicates().where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
    )
    paired = neighbours_in_order(
        rows,
        key="customer_id",
        day="start_date",
        tiebreak="subscription_id",
        payload=["plan", "price_mrr", "end_date"],
        want_next=False,
    )
    prev = F.col("prev")
    moves = paired.where(prev.isNotNull() & (F.col("start_date") == F.date_add(prev["end_date"], 1)))
    delta = F.col("price_mrr") - prev["price_mrr"]
    return moves.groupBy(prev["plan"].alias("from_plan"), F.col("plan").alias("to_plan")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count(F.when(F.col("price_mrr") > prev["price_mrr"], 1)).alias("upgrades"),
        money(F.sum(delta)).alias("mrr_delta"),
    )


def scheduled_churn(subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recurring revenue already scheduled to stop after the as-of date, by the month it drops out."""
    rows = subscriptions.where(
        (F.col("end_date") > to_date_lit(as_of)) & (F.col("start_date") <= F.col("end_date"))
    )
    return rows.groupBy(F.trunc(F.date_add("end_date", 1), "month").alias("drop_month")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("customer_id").alias("customers"),
        money(F.sum(F.coalesce(F.col("price_mrr"), F.lit(0)))).alias("scheduled_churn_mrr"),
    )
