"""Reports, breakdowns and replayed closes over small exports with answers worked out by hand.

All rows are made up for the tests. Most use the export of :mod:`tests.test_golden`.
"""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.plans.model import RevenueModel
from revlens.sources.tables import CUSTOMERS, MRR_EVENTS, SUBSCRIPTIONS
from tests.test_golden import APR, FEB, JAN, JUN, MAR, MAY, MONTHS, close, d, model, money  # noqa: F401


def by_keys(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def small_model(spark, subscriptions, events=(), as_of="2024-03-31"):
    customers = [(1, d("01-05"), "SMB", "ads", money(10)), (2, d("01-05"), "ENT", "ads", money(10))]
    return RevenueModel(
        spark,
        spark.createDataFrame(customers, CUSTOMERS),
        spark.createDataFrame(subscriptions, SUBSCRIPTIONS),
        spark.createDataFrame(list(events), MRR_EVENTS),
        as_of=as_of,
    )


def test_trends(model):
    trend = by_keys(model.retention_trend(), "month_start")
    expected = {JAN: (0, 0), FEB: (0.375, 0.25), MAR: (1, 1), MAY: (1.434783, 1), JUN: (0.8, 1)}
    assert {k[0] for k in trend} == set(expected)
    for month, (nrr, grr) in expected.items():
        assert close(trend[month,].nrr, nrr) and close(trend[month,].grr, grr)
    revenue = {r.month_start: (r.mrr, r.arr) for r in model.revenue_trend().collect()}
    assert revenue == {JAN: (400, 4800), FEB: (450, 5400), MAR: (230, 2760), MAY: (300, 3600), JUN: (310, 3720)}


def test_health_flags_are_null_for_missing_figures(model):
    flags = {r.month_start: (r.nrr_healthy, r.payback_healthy) for r in model.kpi_health().collect()}
    assert flags == {
        JAN: (False, True), FEB: (False, True), MAR: (False, None), APR: (None, None), MAY: (True, True),
        JUN: (False, None),
    }


def test_growth_looks_up_calendar_months(model, spark):
    rows = by_keys(model.arr_growth(), "month_start")
    assert [rows[m,].prev_arr for m in MONTHS] == [None, 4800, 5400, 2760, None, 3600]
    for month, growth in zip(MONTHS, (None, 0.125, -0.488889, None, None, 0.033333), strict=True):
        assert close(rows[month,].mom_growth, growth) and rows[month,].yoy_growth is None
    longer = small_model(
        spark,
        [(1, 1, "basic", money(100), d("01-10", 2023), None), (2, 2, "basic", money(50), d("01-05"), None)],
        as_of="2024-01-31",
    )
    assert close(by_keys(longer.arr_growth(), "month_start")[JAN,].yoy_growth, 0.5)


def test_trailing_retention_follows_the_customers_of_a_year_ago(spark):
    rows = [
        (1, 1, "basic", money(100), d("01-10", 2023), None),
        (2, 1, "addon", money(20), d("01-05"), None),
        (3, 2, "basic", money(50), d("01-10", 2023), d("06-30", 2023)),
        (4, 7, "basic", money(900), d("01-05"), None),
    ]
    result = by_keys(small_model(spark, rows, as_of="2024-02-10").trailing_nrr(), "month_start")
    assert {k[0] for k in result} == {JAN, FEB}
    january = result[JAN,]
    assert (january.base_customers, january.base_mrr) == (2, 150)
    assert close(january.nrr_12m, 120 / 150) and close(january.grr_12m, 100 / 150)


def test_quick_ratio(model):
    rows = by_keys(model.quick_ratio(), "month_start")
    assert [rows[m,].gained_mrr for m in MONTHS] == [400, 50, 80, 50, 300, 90]
    assert [rows[m,].lost_mrr for m in MONTHS] == [0, 300, 0, 280, 0, 80]
    for month, ratio in zip(MONTHS, (None, 0.166667, None, 0.178571, None, 1.125), strict=True):
        assert close(rows[month,].quick_ratio, ratio)


def test_bridge_gap(model):
    rows = by_keys(model.bridge_reconciliation(), "month_start")
    assert [rows[m,].expected_end_arr for m in MONTHS] == [4800, 1800, 6360, 0, 3600, 3720]
    assert [rows[m,].gap for m in MONTHS] == [0, 3600, -3600, 0, 0, 0]
    assert [rows[m,].balanced for m in MONTHS] == [True, False, False, True, True, True]


def test_plans(model):
    got = {(r.month_start, r.plan): (r.plan_mrr, r.plan_arr, r.plan_customers) for r in model.plan_kpi().collect()}
    assert got == {
        (JAN, "basic"): (100, 1200, 1), (JAN, "ent"): (300, 3600, 1),
        (FEB, "pro"): (150, 1800, 1), (FEB, "ent"): (300, 3600, 1),
        (MAR, "pro"): (150, 1800, 1), (MAR, "basic"): (80, 960, 1),
        (MAY, "basic"): (100, 1200, 1), (MAY, "pro"): (200, 2400, 1),
        (JUN, "basic"): (290, 3480, 3), (JUN, "addon"): (20, 240, 1),
    }


def test_cube_keeps_null_apart_from_subtotals(model):
    flags = ("segment_all", "channel_all", "plan_all")
    cube = by_keys(model.arr_cube(), "month_start", *flags, "segment", "acquisition_channel", "plan")
    expected = {
        (JUN, True, True, True, None, None, None): (3720, 3),
        (JUN, True, True, False, None, None, "basic"): (3480, 3),
        (JUN, False, True, True, "SMB", None, None): (1440, 1),
        (JUN, False, True, True, None, None, None): (2280, 2),
        (JUN, True, False, True, None, "ads", None): (2880, 2),
        (JUN, False, False, False, "SMB", "ads", "addon"): (240, 1),
    }
    for key, figures in expected.items():
        assert (cube[key].arr, cube[key].active_customers) == figures


def test_segment_cohorts(model):
    got = {
        (r.segment, r.cohort_month, r.months_since_signup): (r.cohort_mrr, r.beg_cohort_mrr)
        for r in model.segment_retention_cohorts().collect()
    }
    assert got == {
        ("SMB", JAN, 0): (100, 100), ("SMB", JAN, 1): (150, 100), ("SMB", JAN, 2): (150, 100),
        ("SMB", JAN, 4): (100, 100), ("SMB", JAN, 5): (120, 100), ("ENT", JAN, 0): (300, 300),
        ("ENT", JAN, 1): (300, 300), ("SMB", FEB, 1): (80, None), (None, MAY, 0): (200, 200), (None, MAY, 1): (120, 200),
    }


def test_segment_movements(spark):
    events = [
        (1, 1, 1, d("01-10"), "new", money(100), dt.datetime(2024, 1, 10)),
        (2, 2, 99, d("01-11"), "new", money(70), dt.datetime(2024, 1, 11)),
        (3, 3, 2, d("02-03"), "churn", money(-300), dt.datetime(2024, 2, 3)),
    ]
    bridge = small_model(spark, [(1, 1, "basic", money(100), d("01-10"), None)], events).segment_arr_bridge()
    got = {(r.month_start, r.segment): (r.new_arr, r.churn_arr, r.net_new_arr) for r in bridge.collect()}
    assert got == {(JAN, "SMB"): (1200, 0, 1200), (JAN, None): (840, 0, 840), (FEB, "ENT"): (0, 3600, -3600)}


def test_replayed_closes_know_only_events_recorded_by_then(spark):
    late = [(1, 1, 1, d("02-20"), "churn", money(-40), dt.datetime(2024, 3, 5))]
    closes = small_model(spark, [(1, 1, "basic", money(100), d("01-10"), None)], late).nrr_as_reported()
    got = {(r.close_month, r.month_start): r.nrr for r in closes.collect()}
    assert got == {
        (JAN, JAN): 0, (FEB, JAN): 0, (FEB, FEB): 1, (MAR, JAN): 0, (MAR, FEB): pytest.approx(0.6), (MAR, MAR): 1,
    }


def test_event_log_is_scanned_once(tmp_path, model, spark):
    model.events.write.parquet(str(tmp_path / "events"))
    stored = RevenueModel(
        spark, model.customers, model.subscriptions, spark.read.parquet(str(tmp_path / "events")), as_of=model.as_of
    )
    for report in (stored.kpi(), stored.kpi_health()):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1
