"""Revenue by segment, channel and plan.

All breakdowns start from per-customer month revenue rather than from the
subscription-month rows: a customer's revenue in a month is already one row,
so joining it to the customers table moves at most one row per customer and
month and no account can overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.money import money, ratio
from revlens.functions.movements import movement_sums
from revlens.operators import intervals


def kpi_by(
    spine: DataFrame,
    customer_steps: DataFrame,
    customer_spans: DataFrame,
    customers: DataFrame,
    dim: str,
    arr_name: str,
    arpu_name: str,
    last_month: Column,
) -> DataFrame:
    """ARR, ARPU, signups and CAC per spine month and value of ``dim``, with signups joined on month and value.

    Rows exist for each ``dim`` value with active revenue in the month, NULL
    being one value (customers without a row, or rows without a value); a
    month without revenue gives one row with NULL ``dim``. ARPU is NULL for
    the NULL value. Signups attach only on equal month and equal non-NULL
    value (else 0, 0 and NULL), so signups in a group with no revenue that
    month are not shown.

    Revenue per value comes from per-customer revenue steps paired with each
    customers row; distinct customers from merged customer spans paired with
    the customer's distinct values. Neither expands periods into months.
    """
    attrs = customers.where(F.col("customer_id").isNotNull()).select("customer_id", dim)
    revenue = intervals.month_totals(customer_steps.join(attrs, "customer_id", "left"), [dim], last_month)
    owners = customer_spans.join(attrs.where(F.col(dim).isNotNull()).distinct(), "customer_id", "inner")
    counts = intervals.distinct_counts(owners, [dim], last_month, "dim_customers")
    by_dim = revenue.join(counts, [dim, "month_start"], "left").select(
        "month_start", dim, F.col("mrr").alias("dim_mrr"), F.coalesce("dim_customers", F.lit(0)).alias("dim_customers")
    )
    signups = (
        customers.where(F.col("signup_date").isNotNull() & F.col(dim).isNotNull())
        .groupBy(F.trunc("signup_date", "month").alias("month_start"), dim)
        .agg(F.count(F.lit(1)).alias("signups"), F.sum("cac").alias("cac_sum"))
        .withColumn("cac_ratio", ratio("cac_sum", "signups"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        spine.join(by_dim, "month_start", "left")
        .join(signups, ["month_start", dim], "left")
        .select(
            "month_start",
            dim,
            money(F.col("dim_mrr") * 12).alias(arr_name),
            F.when(F.col(dim).isNotNull(), ratio("dim_mrr", "dim_customers")).alias(arpu_name),
            F.coalesce("signups", F.lit(0)).cast("bigint").alias("new_customers"),
            F.coalesce(money("cac_sum"), zero).alias("total_cac"),
            F.col("cac_ratio").alias("cac_per_customer"),
        )
    )


def segment_kpi(spine, customer_steps, customer_spans, customers, last_month) -> DataFrame:
    """:func:`kpi_by` over ``segment``: segment_arr, segment_arpu, new_customers, total_cac, cac_per_customer."""
    return kpi_by(spine, customer_steps, customer_spans, customers, "segment", "segment_arr", "segment_arpu", last_month)


def channel_kpi(spine, customer_steps, customer_spans, customers, last_month) -> DataFrame:
    """:func:`kpi_by` over ``acquisition_channel``: ch_arr, ch_arpu, new_customers, total_cac, cac_per_customer."""
    return kpi_by(
        spine, customer_steps, customer_spans, customers, "acquisition_channel", "ch_arr", "ch_arpu", last_month
    )


def plan_kpi(bounds: DataFrame, copies: DataFrame, last_month: Column) -> DataFrame:
    """MRR, ARR, distinct customers and ARPU per month and plan over the subscription-month rows.

    ``bounds`` are the subscription periods with their active months.
    Revenue is scaled by the number of customers rows, as the
    subscription-month rows are. Months without active rows have no row.
    Plan ARR sums to the month's ARR.
    """
    plan_steps = intervals.steps(bounds, ["customer_id", "plan"], intervals.revenue_measures())
    weighted = plan_steps.join(copies, "customer_id", "left").withColumn(
        "w", F.coalesce(F.col("copies"), F.lit(1)).cast("bigint")
    )
    revenue = intervals.month_totals(weighted, ["plan"], last_month, weight=F.col("w"))
    spans = intervals.merged_spans(bounds.where(F.col("customer_id").isNotNull()), ["customer_id", "plan"])
    counts = intervals.distinct_counts(spans, ["plan"], last_month, "plan_customers")
    counts = counts.withColumnRenamed("plan", "__plan").withColumnRenamed("month_start", "__month")
    on = revenue["plan"].eqNullSafe(counts["__plan"]) & (revenue["month_start"] == counts["__month"])
    return (
        revenue.join(counts, on, "left")
        .select(
            "month_start",
            "plan",
            F.col("mrr").alias("plan_mrr"),
            money(F.col("mrr") * 12).alias("plan_arr"),
            F.coalesce("plan_customers", F.lit(0)).cast("bigint").alias("plan_customers"),
        )
        .withColumn("plan_arpu", ratio("plan_mrr", "plan_customers"))
    )


CUBE_DIMENSIONS = ("segment", "acquisition_channel", "plan")


def arr_cube(bounds: DataFrame, customers: DataFrame, last_month: Column) -> DataFrame:
    """ARR and active customers per month for every subset of (segment, channel, plan), with subtotals.

    Revenue steps are additive, so one pass of grouping sets over
    per-customer plan revenue steps (paired with each customers row) gives
    the steps of all eight subsets by month, and one running total over
    (subset, values) fills the months. Active customers come from customer spans (per plan when plan
    is kept) paired with the customer's distinct kept values, stacked for
    all subsets and counted in one pass. A rolled-up column is NULL with its
    flag true; NULL in a kept column is a value of its own. No period is
    expanded into months.
    """
    dims = list(CUBE_DIMENSIONS)
    attrs = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "segment", "acquisition_channel")
    plan_steps = intervals.steps(bounds, ["customer_id", "plan"], intervals.revenue_measures())
    fine = plan_steps.join(attrs, "customer_id", "left")
    subsets = [[d for i, d in enumerate(dims) if mask & (1 << i)] for mask in range(8)]
    cubed = fine.groupingSets([[*kept, "month_start"] for kept in subsets], *dims, "month_start").agg(
        F.sum("mrr").alias("mrr"),
        F.sum("rows").alias("rows"),
        F.sum("priced").alias("priced"),
        *[F.grouping(d).alias(f"__g_{d}") for d in dims],
    )
    flags = [f"__g_{d}" for d in dims]
    keys = [*flags, *dims]
    revenue = intervals.running_totals(cubed, keys, ["mrr", "rows", "priced"], last_month).where(F.col("rows") > 0)

    owned = bounds.where(F.col("customer_id").isNotNull())
    spans_by_plan = intervals.merged_spans(owned, ["customer_id", "plan"])
    spans = intervals.merged_spans(owned, ["customer_id"]).withColumn("plan", F.lit(None).cast("string"))
    stacked = None
    for kept in subsets:
        base = spans_by_plan if "plan" in kept else spans
        customer_dims = [d for d in kept if d != "plan"]
        owners = base.join(attrs.select("customer_id", *customer_dims).distinct(), "customer_id", "left").select(
            *[F.lit(0 if d in kept else 1).alias(f"__g_{d}") for d in dims],
            *[(F.col(d) if d in kept else F.lit(None).cast("string")).alias(d) for d in dims],
            intervals.FIRST,
            intervals.LAST,
        )
        stacked = owners if stacked is None else stacked.unionByName(owners)
    counts = intervals.distinct_counts(stacked, keys, last_month, "n")

    on = [F.col("r.month_start") == F.col("c.month_start")] + [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    joined = revenue.alias("r").join(counts.alias("c"), on, "left")
    return joined.select(
        F.col("r.month_start").alias("month_start"),
        *[F.col(f"r.{d}").alias(d) for d in dims],
        *[(F.col(f"r.__g_{d}") == 1).alias(flag) for d, flag in zip(dims, ("segment_all", "channel_all", "plan_all"))],
        money(F.when(F.col("r.priced") > 0, F.col("r.mrr")) * 12).alias("arr"),
        F.coalesce(F.col("c.n"), F.lit(0)).cast("bigint").alias("active_customers"),
    )


def customer_segments(customers: DataFrame) -> DataFrame:
    """Each customer id's single distinct non-NULL segment (NULL when none or several)."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.when(F.count_distinct("segment") == 1, F.min("segment")).alias("segment"))
    )


def segment_arr_bridge(events: DataFrame, spine: DataFrame, customers: DataFrame) -> DataFrame:
    """Event-based ARR movements per month and customer segment.

    Events are summed per (month, customer id) first, so the join to the
    segment table moves one row per customer and month. Each movement summed
    over segments equals the month's ARR change.
    """
    per_customer = (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("month_start"), "customer_id")
        .agg(*movement_sums())
        .join(spine, "month_start", "left_semi")
    )
    by_segment = (
        per_customer.join(customer_segments(customers), "customer_id", "left")
        .groupBy("month_start", "segment")
        .agg(*[F.sum(c).alias(c) for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr")])
    )
    return by_segment.select(
        "month_start",
        "segment",
        money(F.col("new_mrr") * 12).alias("new_arr"),
        money(F.col("expansion_mrr") * 12).alias("expansion_arr"),
        money(F.col("contraction_mrr") * 12).alias("contraction_arr"),
        money(F.col("churn_mrr") * 12).alias("churn_arr"),
        money((F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churn_mrr")) * 12).alias(
            "net_new_arr"
        ),
    )


def arpu_change_drivers(
    spans: DataFrame, steps: DataFrame, dimension: DataFrame, last_month, columns: tuple[str, ...] = ("segment", "acquisition_channel")
) -> DataFrame:
    """Each month's change in revenue per customer, split into shifts between customer groups and changes within them.

    ``spans`` and ``steps`` are customers' active months and revenue steps; ``dimension`` has one row per customer and
    gives the group in each of ``columns``, where NULL, also of unknown customers, is a group too. ``mix_effect`` is the
    change in a group's share of customers times how far its ARPU lies from the overall one, ``rate_effect`` the change
    in its ARPU times its share, both with the mean of the two months. They add up to the change in overall ARPU exactly,
    but for the rounding of doubles; effects under a millionth are 0. Months without customers, or after one, are left
    out.
    """
    groups = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("group_value")) for c in columns])
    keys = ["dimension", "group_value"]

    def grouped(rows: DataFrame) -> DataFrame:
        known = rows.where("customer_id is not null").join(dimension.select("customer_id", *columns), "customer_id", "left")
        return known.withColumn("group", F.explode(groups)).select("*", "group.*")

    revenue = intervals.month_totals(grouped(steps), keys, last_month)
    counts = intervals.distinct_counts(grouped(spans), keys, last_month, "n")
    zero = F.lit(0).cast("decimal(38,2)")
    months = revenue.select(*keys, "month_start", F.coalesce("mrr", zero).alias("mrr"), F.lit(0).cast("long").alias("n"))
    months = months.unionAll(counts.select(*keys, "month_start", zero.alias("mrr"), "n"))
    # Each month's figures also stand beside those of the month after it.
    now = months.select(*keys, "month_start", "n", "mrr", F.lit(0).alias("n0"), zero.alias("mrr0"))
    before = months.select(
        *keys, F.add_months("month_start", 1).alias("month_start"), F.lit(0).alias("n"), zero.alias("mrr"),
        F.col("n").alias("n0"), F.col("mrr").alias("mrr0"),
    )
    sums = [F.sum(c).alias(c) for c in ("n", "mrr", "n0", "mrr0")]
    rows = now.unionAll(before.where(F.col("month_start") <= last_month)).groupBy(*keys, "month_start").agg(*sums)
    totals = rows.groupBy("dimension", "month_start").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "mrr", "n0", "mrr0")])
    rows = rows.join(F.broadcast(totals.where("all_n > 0 and all_n0 > 0")), ["dimension", "month_start"])
    share, share0 = ratio("n", "all_n"), ratio("n0", "all_n0")
    arpu, arpu0 = F.coalesce(ratio("mrr", "n"), ratio("mrr0", "n0")), F.coalesce(ratio("mrr0", "n0"), ratio("mrr", "n"))
    overall = (ratio("all_mrr", "all_n") + ratio("all_mrr0", "all_n0")) / 2
    clear = lambda effect: F.when(F.abs(effect) < 1e-6, 0.0).otherwise(effect)
    return rows.select(
        "dimension",
        "month_start",
        "group_value",
        F.col("n").cast("bigint").alias("customers"),
        clear((share - share0) * ((arpu + arpu0) / 2 - overall)).alias("mix_effect"),
        clear((arpu - arpu0) * (share + share0) / 2).alias("rate_effect"),
    )
