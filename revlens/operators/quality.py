"""Data-quality jobs for the raw export: quarantines, deduplication and a clean customer dimension.

Each quarantine returns one row per (input row, failed rule) with a
``reason``, and a companion ``clean_*`` function returns the rows that fail
no rule, one copy each. Identical rows are grouped first (one row plus a copy
count), so the row-level work after that touches each distinct row once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.movements import EVENT_TYPES, NEGATIVE_TYPES, POSITIVE_TYPES
from revlens.operators.calendar import date_spine
from revlens.operators.skew import hot_key_join

_N = "__copies"


def _grouped(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of identical copies (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_N))


def _explode_reasons(grouped: DataFrame, columns: list[str], rules: list[tuple[str, Column, bool]]) -> DataFrame:
    """Expand grouped rows into (row, reason) outputs.

    ``rules`` are (reason, condition, per_copy). A per-copy rule gives one
    output per copy; the 'repeated_row' rule is added here and gives copies-1.
    """
    parts = [
        F.array_repeat(F.lit(reason), F.when(F.coalesce(cond, F.lit(False)), F.col(_N)).otherwise(F.lit(0)).cast("int"))
        for reason, cond, _ in rules
    ]
    parts.append(F.array_repeat(F.lit("repeated_row"), (F.col(_N) - 1).cast("int")))
    return grouped.select(*columns, F.explode(F.concat(*parts)).alias("reason"))


def _clean(grouped: DataFrame, columns: list[str], rules: list[tuple[str, Column, bool]]) -> DataFrame:
    failed = F.lit(False)
    for _, cond, _ in rules:
        failed = failed | F.coalesce(cond, F.lit(False))
    return grouped.where(~failed).select(*columns)


def _customer_rules() -> list[tuple[str, Column, bool]]:
    return [
        ("null_signup_date", F.col("signup_date").isNull(), True),
        ("null_cac", F.col("cac").isNull(), True),
        ("negative_cac", F.col("cac") < 0, True),
        ("conflicting_duplicate", F.col("__distinct_rows") > 1, True),
    ]


def _customers_grouped(customers: DataFrame) -> DataFrame:
    grouped = _grouped(customers)
    distinct_rows = grouped.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__distinct_rows"))
    return grouped.join(distinct_rows, "customer_id", "left")


def customers_quarantine(customers: DataFrame) -> DataFrame:
    """Customer rows the metrics cannot use cleanly: NULL signup or CAC, negative CAC, conflicting or repeated rows."""
    return _explode_reasons(_customers_grouped(customers), customers.columns, _customer_rules())


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer rows that fail no quarantine rule, one copy each."""
    return _clean(_customers_grouped(customers), customers.columns, _customer_rules())


def _subscription_rules() -> list[tuple[str, Column, bool]]:
    return [
        ("null_customer_id", F.col("customer_id").isNull(), True),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("__known").isNull(), True),
        ("null_start_date", F.col("start_date").isNull(), True),
        ("null_price", F.col("price_mrr").isNull(), True),
        ("negative_price", F.col("price_mrr") < 0, True),
        ("end_before_start", F.col("end_date") < F.col("start_date"), True),
    ]


def _subscriptions_grouped(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    known = (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    return hot_key_join(_grouped(subscriptions), known, "customer_id", "left")


def subscriptions_quarantine(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscription rows with broken keys, dates or prices, or repeated, with a reason per row."""
    return _explode_reasons(
        _subscriptions_grouped(subscriptions, customers), subscriptions.columns, _subscription_rules()
    )


def clean_subscriptions(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscription rows that fail no quarantine rule, one copy each."""
    return _clean(_subscriptions_grouped(subscriptions, customers), subscriptions.columns, _subscription_rules())


def _event_rules() -> list[tuple[str, Column, bool]]:
    t, d = F.col("event_type"), F.col("delta_mrr")
    return [
        ("null_event_date", F.col("event_date").isNull(), True),
        ("null_delta", d.isNull(), True),
        ("unknown_type", t.isNull() | ~t.isin(*EVENT_TYPES), True),
        ("wrong_sign", (t.isin(*POSITIVE_TYPES) & (d < 0)) | (t.isin(*NEGATIVE_TYPES) & (d > 0)), True),
        ("out_of_span", F.col("event_date").isNotNull() & F.col("__span_month").isNull(), True),
        ("unknown_subscription", F.col("subscription_id").isNull() | F.col("__known").isNull(), True),
    ]


def _events_grouped(
    events: DataFrame, customers: DataFrame, subscriptions: DataFrame, as_of: dt.date | str
) -> DataFrame:
    known = (
        subscriptions.where(F.col("subscription_id").isNotNull())
        .select("subscription_id")
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    months = date_spine(customers, subscriptions, as_of).select(F.col("month_start").alias("__span_month"))
    grouped = hot_key_join(_grouped(events), known, "subscription_id", "left")
    return grouped.join(months, F.trunc(grouped["event_date"], "month") == months["__span_month"], "left")


def mrr_events_quarantine(
    events: DataFrame, customers: DataFrame, subscriptions: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Events the movement metrics would ignore or misread, with a reason per row."""
    return _explode_reasons(_events_grouped(events, customers, subscriptions, as_of), events.columns, _event_rules())


def clean_mrr_events(
    events: DataFrame, customers: DataFrame, subscriptions: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Events that fail no quarantine rule, one row per event_id."""
    clean = _clean(_events_grouped(events, customers, subscriptions, as_of), events.columns, _event_rules())
    return clean.dropDuplicates(["event_id"])


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One clean row per customer id: earliest signup, single agreed attributes, row count and conflict flag.

    An attribute with no value, or with several distinct values among the
    id's rows, is NULL. Text is kept exactly as exported.
    """
    def single(col: str) -> Column:
        return F.when(F.count_distinct(col) == 1, F.min(col))

    grouped = _grouped(customers)
    return grouped.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"),
        single("segment").alias("segment"),
        single("acquisition_channel").alias("acquisition_channel"),
        single("cac").alias("cac"),
        F.sum(_N).cast("bigint").alias("rows"),
        (F.count(F.lit(1)) > 1).alias("conflicting"),
    )


def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids exported more than once with differing attributes, for correction at the source."""
    grouped = _grouped(customers)
    return (
        grouped.groupBy("customer_id")
        .agg(
            F.sum(_N).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.array_sort(F.collect_set("segment")).alias("segments"),
            F.count_distinct("cac").cast("bigint").alias("cac_values"),
        )
        .where(F.col("distinct_rows") > 1)
    )
