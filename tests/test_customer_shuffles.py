"""Customer reports send each subscription to its customer's task once, before anything is summed by customer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators.intervals import tasks_for
from tests.test_golden import d, money
from tests.test_hand_worked_customers import export, same

SUBSCRIPTIONS = [(i, i % 4, "a", money(10 * i), d("01-05"), None) for i in range(1, 9)]


@pytest.mark.parametrize("report", ["customer_monthly_mrr", "customer_mrr_movements", "customer_tenure"])
def test_subscriptions_are_shuffled_once_and_not_summed_before(spark, report):
    frame = getattr(export(spark, SUBSCRIPTIONS), report)()
    plan = frame._jdf.queryExecution().sparkPlan().toString()
    prepared = frame._jdf.queryExecution().executedPlan().toString()
    assert prepared.count("Exchange ") == 1
    below = plan[plan.index("Exchange" if "Exchange" in plan else "RepartitionByExpression"):]
    assert "Aggregate" not in below


def test_more_subscriptions_are_dealt_into_more_tasks(spark):
    least = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(10)) == least and tasks_for(spark.range(1000), rows=10) == 100


def test_runs_below_the_top_of_all_their_months_do_not_count(spark):
    rows = [(1, 1, "a", money(5), d("01-05"), d("01-31")), *[(i, i, "a", money(10 * i), d("02-05"), None) for i in (2, 3)]]
    found = export(spark, rows).top_customers(k=1).where(F.col("month_start") < d("03-01"))
    same(found, "month_start customer_id customer_mrr share", [(d("01-01"), 1, money(5), 1.0), (d("02-01"), 3, money(30), 0.6)])


@pytest.mark.parametrize("report", ["segment_kpi", "channel_kpi"])
def test_kept_revenue_is_not_summed_again(spark, report):
    model = export(spark, SUBSCRIPTIONS).persist_core()
    try:
        leaves = getattr(model, report)()._jdf.queryExecution().optimizedPlan().collectLeaves()
        read = [leaves.apply(i).output().mkString(" ") for i in range(leaves.size())]
    finally:
        model.release_core()
    assert sum("subscription_id" in columns for columns in read) == 1  # for the calendar
