"""Publishing: named results, dashboard tables, the incremental month snapshot, clean tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import events_sql
from revlens.plans import jobs, releases
from revlens.plans.model import RevenueModel
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_metric_publish_views_and_tables(spark):
    location = data_dir("sf0.001")
    report = {r.name: r.rows for r in jobs.metric_publish(spark, location).collect()}
    assert list(report) == list(RevenueModel.PUBLISHED)
    assert report["date_spine"] == spark.table("stg_date_spine").count() > 0
    again = {r.name: r.rows for r in jobs.metric_publish(spark, location, materialize=True, schema="stg_t").collect()}
    assert again == report
    assert spark.table("stg_t.kpi").count() == report["kpi"]


def test_landed_stream_matches_reference_sql(spark):
    location = data_dir("sf0.01")
    assert_same_rows(jobs.mrr_event_stream_landing(spark, location), events_sql.MRR_EVENTS_DEDUP, location)


def test_quarantine_jobs_write_clean_tables(spark):
    location = data_dir("odd")
    bad = jobs.customers_quarantine(spark, location, clean_table="clean_t.customers")
    clean = spark.table("clean_t.customers")
    assert clean.count() == clean.distinct().count()
    assert clean.where(F.col("signup_date").isNull() | F.col("cac").isNull() | (F.col("cac") < 0)).count() == 0
    assert bad.count() > 0
    jobs.mrr_events_quarantine(spark, location, clean_table="clean_t.mrr_events")
    events = spark.table("clean_t.mrr_events")
    assert events.count() == events.select("event_id").distinct().count()
    jobs.subscriptions_quarantine(spark, location, clean_table="clean_t.subscriptions")
    subs = spark.table("clean_t.subscriptions")
    assert subs.where(F.col("customer_id").isNull() | (F.col("price_mrr") < 0)).count() == 0
