"""Each month's customers as small summaries that can be merged, intersected and subtracted.

A summary is a theta sketch of the customer ids: the ids themselves up to ``2 ** LG_SIZE`` of them, beyond that a
uniform sample of this size. It answers which customers two months share without the subscriptions being read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.intervals import FIRST, LAST

LG_SIZE = 14  # 128 KB at most; the standard error is 0.8 % of the customers in either month


def summaries(customer_spans: DataFrame, dimension: DataFrame, lg_size: int = LG_SIZE) -> DataFrame:
    """One summary per segment and month with customers: segment, month_start, customers (binary).

    ``customer_spans`` are runs of active months per customer. Customers without one agreed segment in ``dimension``
    (one row per customer) are in the NULL segment.
    """
    months = customer_spans.join(dimension.select("customer_id", "segment"), "customer_id", "left").select(
        "segment",
        "customer_id",
        F.explode(F.sequence(FIRST, LAST, F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    sketch = F.theta_sketch_agg("customer_id", lg_size)
    return months.groupBy("segment", "month_start").agg(sketch.alias("customers"))


def merged(parts: DataFrame, lg_size: int = LG_SIZE) -> DataFrame:
    """One summary per segment and month from those of several parts of the data, which may share customers."""
    return parts.groupBy("segment", "month_start").agg(F.theta_union_agg("customers", lg_size).alias("customers"))


def overlaps(stored: DataFrame) -> DataFrame:
    """Customers kept, lost and gained between any two months of a segment, estimated from its summaries."""
    a = stored.select("segment", F.col("month_start").alias("from_month"), F.col("customers").alias("a")).alias("a")
    b = stored.select("segment", F.col("month_start").alias("to_month"), F.col("customers").alias("b")).alias("b")
    same = F.col("a.segment").eqNullSafe(F.col("b.segment"))

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return a.join(b, same & (F.col("from_month") < F.col("to_month"))).select(
        "a.segment",
        "from_month",
        "to_month",
        size(F.theta_intersection("a", "b")).alias("kept"),
        size(F.theta_difference("a", "b")).alias("lost"),
        size(F.theta_difference("b", "a")).alias("gained"),
    )
