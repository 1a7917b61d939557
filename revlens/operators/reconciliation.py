"""Why the event-based ARR bridge and the closing ARR differ, to the cent.

Closing ARR comes from subscription periods, the bridge's movements from the event log. Both are changed step by step
into their plain form, without repeated rows and without the event log's type and sign rules; what each step changes is
a cause. What then still differs is compared customer by customer.

A period raises revenue in its first month and lowers it after its last, so the change in revenue is a sum of such steps
and no period is expanded into months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.money import money
from revlens.functions.movements import net_movement

CAUSES = [
    "repeated_customers", "repeated_subscriptions", "repeated_events", "misread_events", "misdated", "missing", "wrong_amount",
]
CENT = "decimal(38,2)"


def open_amounts(amounts: DataFrame) -> DataFrame:
    """``amounts`` (customer_id, month_start, amount) with ``open``, the part that no later or earlier amount cancels.

    In month order, each amount cancels the customer's earliest open amounts of the opposite sign. What stays open in
    the end has the sign of the customer's total and is as large, and it lies in the latest amounts of that sign.
    """
    customer = Window.partitionBy("customer_id")
    total = F.sum("amount").over(customer)
    same = F.when(F.signum("amount") == F.signum("total"), F.abs("amount")).otherwise(F.lit(0))
    later = F.sum("same").over(customer.orderBy(F.desc("month_start")).rowsBetween(Window.unboundedPreceding, -1))
    left = F.least(F.col("same"), F.greatest(F.abs("total") - F.coalesce(later, F.lit(0)), F.lit(0)))
    rows = amounts.withColumn("total", total).withColumn("same", same)
    return rows.withColumn("open", (left * F.signum("total").cast("int")).cast(CENT)).drop("total", "same")


def bridge_gap_causes(
    spine: DataFrame, weighted_steps: DataFrame, customer_steps: DataFrame, distinct_steps: DataFrame, events: DataFrame
) -> DataFrame:
    """The gap of every month's ARR bridge and the seven causes that add up to it.

    The steps are changes in month-end revenue per customer: ``weighted_steps`` as the reports count them, once for each
    row of the customer (``w``), ``customer_steps`` without these repetitions and ``distinct_steps`` over distinct
    subscription rows. Causes: ``repeated_customers``, ``repeated_subscriptions`` and ``repeated_events`` (rows
    exported again), ``misread_events`` (types or signs that the movements ignore), ``misdated`` (amounts that the same
    customer's events show in another month), and what no other month explains: ``wrong_amount`` if the customer has
    events that month, else ``missing``. NULL amounts count as 0, and rows without a customer as one customer.
    """
    zero = F.lit(0).cast(CENT)
    delta = F.coalesce("delta_mrr", F.lit(0))
    in_spine = events.where("event_date is not null").withColumn("month_start", F.trunc("event_date", "month"))
    in_spine = in_spine.join(F.broadcast(spine), "month_start", "left_semi")
    distinct_events = in_spine.distinct().groupBy("customer_id", "month_start").agg(
        money(F.sum(delta)).alias("events"), money(F.sum(net_movement())).alias("moved"), F.count("*").alias("n")
    )
    plain = distinct_steps.select("customer_id", "month_start", money("mrr").alias("balance"), zero.alias("events"), F.lit(0).alias("n"))
    by_customer = plain.unionAll(
        distinct_events.select("customer_id", "month_start", zero.alias("balance"), "events", "n")
    ).groupBy("customer_id", "month_start").agg(
        money(F.sum("balance") - F.sum("events")).alias("amount"), F.sum("n").alias("n")
    )
    by_customer = open_amounts(by_customer.join(F.broadcast(spine), "month_start", "left_semi"))

    def monthly(rows: DataFrame, **sums: Column) -> DataFrame:
        """One row per month with all sums, those of other sources 0."""
        names = ["b1", "b2", "b3", "n1", "n2", "n3", "misdated", "missing", "wrong_amount"]
        found = rows.groupBy("month_start").agg(*[money(F.sum(v)).alias(k) for k, v in sums.items()])
        return found.select("month_start", *[F.col(k) if k in sums else zero.alias(k) for k in names])

    known = F.col("n") > 0
    parts = [
        monthly(weighted_steps, b1=F.col("mrr") * F.col("w")),
        monthly(customer_steps, b2=F.col("mrr")),
        monthly(distinct_steps, b3=F.col("mrr")),
        monthly(in_spine, n1=net_movement()),
        monthly(distinct_events, n2=F.col("moved"), n3=F.col("events")),
        monthly(
            by_customer, misdated=F.col("amount") - F.col("open"),
            missing=F.when(~known, F.col("open")), wrong_amount=F.when(known, F.col("open")),
        ),
    ]
    rows = spine.select("month_start", *[zero.alias(c) for c in parts[0].columns[1:]])
    for part in parts:
        rows = rows.unionAll(part)
    total = rows.join(F.broadcast(spine), "month_start", "left_semi").groupBy("month_start").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in parts[0].columns[1:]]
    )
    b1, b2, b3, n1, n2, n3 = (F.col(c) for c in ("b1", "b2", "b3", "n1", "n2", "n3"))
    causes = [b1 - b2, b2 - b3, n2 - n1, n3 - n2, F.col("misdated"), F.col("missing"), F.col("wrong_amount")]
    return total.select(
        "month_start",
        money((b1 - n1) * 12).alias("gap"),
        *[money(cause * 12).alias(name) for name, cause in zip(CAUSES, causes, strict=True)],
    )
