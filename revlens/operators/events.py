"""The MRR event log: deduplication, lateness, restatement and consistency with subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.money import money, ratio
from revlens.functions.movements import net_movement
from revlens.operators.sequence import neighbours_in_order

EVENT_COLUMNS = ["event_id", "subscription_id", "customer_id", "event_date", "event_type", "delta_mrr", "recorded_at"]


def mrr_events_dedup(events: DataFrame) -> DataFrame:
    """One row per distinct event_id; redelivered copies are identical, so any copy may stay."""
    return events.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def _next_month_midnight(event_date: str = "event_date"):
    return F.add_months(F.trunc(event_date, "month"), 1).cast("timestamp_ntz")


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """Per month of event_date: events, those recorded after the month closed, and how late."""
    late = F.col("recorded_at") >= _next_month_midnight()
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(late, 1)).alias("late_events"),
            F.max(F.datediff(F.to_date("recorded_at"), F.col("event_date"))).alias("max_lag_days"),
            money(F.sum(F.when(late, F.abs(F.coalesce(F.col("delta_mrr"), F.lit(0)))).otherwise(F.lit(0)))).alias(
                "late_abs_delta"
            ),
        )
        .select(
            "month_start",
            F.col("events").cast("bigint").alias("events"),
            F.col("late_events").cast("bigint").alias("late_events"),
            ratio("late_events", "events").alias("late_share"),
            F.col("max_lag_days").cast("int").alias("max_lag_days"),
            "late_abs_delta",
        )
    )


def late_event_restatement(events: DataFrame, spine: DataFrame) -> DataFrame:
    """Net MRR movement per spine month as known at month close, as known now, and the difference."""
    on_time = F.col("recorded_at") < _next_month_midnight()
    net = net_movement()
    sums = (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("month_start"))
        .agg(
            F.sum(F.when(on_time, net).otherwise(F.lit(0))).alias("net_at_close"),
            F.sum(net).alias("net_final"),
            F.count(F.when(~on_time, 1)).alias("late_rows"),
        )
    )
    zero = F.lit(0).cast("decimal(38,2)")
    out = spine.join(sums, "month_start", "left")
    at_close = F.coalesce(money("net_at_close"), zero)
    final = F.coalesce(money("net_final"), zero)
    return out.select(
        "month_start",
        at_close.alias("net_at_close"),
        final.alias("net_final"),
        money(final - at_close).alias("restated"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


def event_subscription_orphans(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Events without a subscription, and subscriptions whose start has no event.

    Both checks are joins on subscription id, which has only a handful of
    rows per key on either side.
    """
    sub_ids = subscriptions.where(F.col("subscription_id").isNotNull()).select("subscription_id").distinct()
    dedup = events.dropDuplicates(["event_id"])
    orphan_events = dedup.join(sub_ids, "subscription_id", "left_anti").select(
        F.lit("event_without_subscription").alias("kind"),
        "subscription_id",
        "event_id",
        "event_date",
    )
    starts = (
        subscriptions.where(F.col("start_date").isNotNull())
        .groupBy("subscription_id")
        .agg(F.min("start_date").alias("start_date"))
    )
    event_days = events.select("subscription_id", F.col("event_date").alias("start_date"))
    missing = starts.join(event_days, ["subscription_id", "start_date"], "left_anti").select(
        F.lit("subscription_without_start_event").alias("kind"),
        "subscription_id",
        F.lit(None).cast("bigint").alias("event_id"),
        F.col("start_date").alias("event_date"),
    )
    return orphan_events.unionByName(missing)


def events_from_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """A consistent MRR event log derived from subscription periods.

    Distinct periods with a customer, start and price, ordered per customer
    by start date then subscription id. Each period starts with 'new' (no
    previous period), 'reactivation' (after a gap), or 'upgrade' /
    'downgrade' by the price difference; it ends with 'churn' the day after
    its end when no next period starts by then.
    """
    rows = subscriptions.dropDuplicates().where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull() & F.col("price_mrr").isNotNull()
    )
    linked = neighbours_in_order(
        rows,
        key="customer_id",
        day="start_date",
        tiebreak="subscription_id",
        payload=["price_mrr", "end_date"],
    )
    prev, nxt = F.col("prev"), F.col("next")
    price = F.col("price_mrr")
    prev_stop = F.date_add(prev["end_date"], 1)
    stop = F.date_add(F.col("end_date"), 1)
    start_type = (
        F.when(prev.isNull(), "new")
        .when(prev_stop.isNotNull() & (prev_stop < F.col("start_date")), "reactivation")
        .when(price >= prev["price_mrr"], "upgrade")
        .otherwise("downgrade")
    )
    start_delta = F.when(start_type.isin("new", "reactivation"), price).otherwise(price - prev["price_mrr"])
    start_events = linked.select(
        "subscription_id",
        "customer_id",
        F.col("start_date").alias("event_date"),
        start_type.alias("event_type"),
        start_delta.cast("decimal(18,2)").alias("delta_mrr"),
    )
    churn_events = linked.where(stop.isNotNull() & (nxt.isNull() | (stop < nxt["start_date"]))).select(
        "subscription_id",
        "customer_id",
        stop.alias("event_date"),
        F.lit("churn").alias("event_type"),
        (-price).cast("decimal(18,2)").alias("delta_mrr"),
    )
    return start_events.unionByName(churn_events)
