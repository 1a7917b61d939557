"""The reporting calendar: one row per month from the first activity to as-of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import to_date_lit


def as_of_month(as_of: dt.date | str):
    """Month start of the as-of date, as a literal column."""
    return F.trunc(to_date_lit(as_of), "month")


def spine_bounds(customers: DataFrame, subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row: ``first_month`` and ``last_month`` of the reporting calendar.

    ``first_month`` is the month of the earliest non-NULL signup or
    subscription start (NULL when there is none); ``last_month`` is the month
    of ``as_of``. One partial aggregate over the two date columns.
    """
    dates = customers.select(F.col("signup_date").alias("d")).unionByName(
        subscriptions.select(F.col("start_date").alias("d"))
    )
    return dates.agg(
        F.trunc(F.min("d"), "month").alias("first_month"),
        as_of_month(as_of).alias("last_month"),
    )


def date_spine(customers: DataFrame, subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every calendar month from the first signup or start through the as-of month.

    ``month_start`` is the first day of each month. The spine is empty when
    there is no date at all or the first month lies after the as-of month.
    Events never move the bounds. ``as_of`` plays the part of today's date,
    so a rerun on the same export gives the same calendar.
    """
    bounds = spine_bounds(customers, subscriptions, as_of)
    return bounds.select(
        F.explode(
            F.when(
                F.col("first_month") <= F.col("last_month"),
                F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month_start")
    )


def latest_activity_date(customers: DataFrame, subscriptions: DataFrame) -> dt.date | None:
    """The latest signup or subscription start: the cut-off of an export.

    Used as the default as-of date when a job is run without one. Runs one
    small aggregate and returns a single date to the caller.
    """
    row = (
        customers.select(F.col("signup_date").alias("d"))
        .unionByName(subscriptions.select(F.col("start_date").alias("d")))
        .agg(F.max("d").alias("d"))
        .first()
    )
    return row["d"] if row else None
