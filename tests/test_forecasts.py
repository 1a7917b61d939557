"""Forecasts against hand-worked tables, what really happened, and the same export cut off earlier."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.operators import forecasts
from revlens.plans import jobs
from revlens.plans.model import RevenueModel
from tests.conftest import data_dir

AS_OF = dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def model(spark):
    return jobs.revenue_model(spark, data_dir("sf0.01"), AS_OF, events=False)


def as_known(model: RevenueModel, day: dt.date) -> RevenueModel:
    """The export as it stood on ``day``: no later signups or starts, and later ends still open."""
    later = F.col("end_date") > F.lit(day)
    subscriptions = model.subscriptions.where(F.col("start_date") <= F.lit(day))
    return RevenueModel(
        model.spark,
        model.customers.where(F.col("signup_date") <= F.lit(day)),
        subscriptions.withColumn("end_date", F.when(~later, F.col("end_date"))),
        as_of=day,
    )


def test_churn_risk_holds_against_what_happened(model):
    rows = model.churn_risk().collect()
    now = [r for r in rows if r.month_start == dt.date(2025, 12, 1)]
    tested = [r for r in rows if r.month_start == dt.date(2025, 9, 1)]
    assert len(now) + len(tested) == len(rows) and all(r.churned is None for r in now)
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    gone, kept = ([r.churn_probability for r in tested if r.churned == c] for c in (True, False))
    assert len(gone) >= 200
    assert abs(sum(gone + kept) / len(tested) - len(gone) / len(tested)) < 0.02
    ordered = sum((g > k) + (g == k) / 2 for g in gone for k in kept)
    assert ordered / len(gone) / len(kept) >= 0.55


def test_later_rows_change_no_forecast(model):
    quarter = as_known(model, dt.date(2025, 9, 30)).churn_risk().where("month_start = '2025-09-01'")
    tested = model.churn_risk().where("month_start = '2025-09-01'")
    assert {r.customer_id: pytest.approx(r.churn_probability) for r in quarter.collect()} == {
        r.customer_id: r.churn_probability for r in tested.collect()
    }
    names = ("gained_arr", "lost_arr", "closing_arr")
    year = as_known(model, dt.date(2024, 12, 31)).arr_forecast().where("origin_month = '2024-12-01'")
    tested = model.arr_forecast().where("origin_month = '2024-12-01'")
    assert {r.month_start: pytest.approx([r[c] for c in names]) for r in year.collect()} == {
        r.month_start: [r[c] for c in names] for r in tested.collect()
    }


def test_arr_forecast_holds_against_what_happened(model):
    rows = sorted(model.arr_forecast().collect())
    assert [sum(r.origin_month == dt.date(y, 12, 1) for r in rows) for y in (2024, 2025)] == [12, 12]
    months = {r.month_start: r for r in model.balance_bridge().collect()}
    before = {dt.date(y, 12, 1): 12 * float(months[dt.date(y, 12, 1)].closing_mrr) for y in (2024, 2025)}
    for r in rows:
        assert r.closing_arr == pytest.approx(before[r.origin_month] + r.gained_arr - r.lost_arr)
        before[r.origin_month] = r.closing_arr
        assert r.actual_arr == (12 * months[r.month_start].closing_mrr if r.month_start in months else None)
    tested = rows[:12]
    actual = [months[r.month_start] for r in tested]
    assert sum(abs(r.closing_arr / float(r.actual_arr) - 1) for r in tested) / 12 < 0.04
    gained = 12 * float(sum(a.new_mrr + a.reactivation_mrr + a.expansion_mrr for a in actual))
    lost = 12 * float(sum(a.contraction_mrr + a.churn_mrr for a in actual))
    assert sum(r.gained_arr for r in tested) == pytest.approx(gained, rel=0.12)
    assert sum(r.lost_arr for r in tested) == pytest.approx(lost, rel=0.12)


def test_cohort_forecast_by_hand(spark):
    # The oldest cohort is at age 3. February has no revenue at age 1; April brought in nothing yet.
    months = [dt.date(2025, m, 1) for m in (1, 2, 3, 4)]
    triangle = {0: [100, 120, 60, 90], 1: [50, None, 30], 2: [40, 60], 3: [0]}
    cohorts = spark.createDataFrame(
        [(months[c], a, Decimal(m)) for c, row in triangle.items() for a, m in enumerate(row) if m is not None],
        "cohort_month date, months_since_signup int, cohort_mrr decimal(38,2)",
    )
    # growth to age 1: (120 + 0 + 60) / (100 + 50 + 40); to age 2: (60 + 30) / (120 + 0); to age 3: 90 / 60
    g1, g2, g3 = 180 / 190, 90 / 120, 90 / 60
    expected = {0: [90, 90, 90], 1: [30 * g3] * 3, 2: [60 * g2, 60 * g2 * g3, 60 * g2 * g3], 3: [0, 0, 0]}
    assert g1 < 1  # only April's cohort has yet to reach age 1
    found = sorted(forecasts.cohort_mrr_forecast(cohorts, "2025-04-30", months=3).collect())
    assert [(r.cohort_month, r.months_since_signup) for r in found] == [
        (months[c], 4 - c + k) for c in range(4) for k in range(3)
    ]
    assert [r.month_start.month for r in found] == [5, 6, 7] * 4
    assert [r.forecast_mrr for r in found] == pytest.approx([x for row in expected.values() for x in row])


def test_an_empty_export_forecasts_nothing(model):
    empty = RevenueModel(model.spark, model.customers.where("false"), model.subscriptions.where("false"), as_of=AS_OF)
    for df in (empty.churn_risk(), empty.cohort_mrr_forecast(), empty.arr_forecast()):
        assert df.collect() == []
