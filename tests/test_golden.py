"""A small hand-worked export with known answers for every core monthly metric.

All rows are made up for the test; as-of is 2024-06-15 and dates are in 2024
unless written otherwise. Each row exercises one rule: activity on the last
day of the month, an empty month, reactivation, a NULL segment, an unknown
customer, a start after the as-of date, and events that must count zero.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revlens.plans.model import RevenueModel
from revlens.sources.tables import CUSTOMERS, MRR_EVENTS, SUBSCRIPTIONS

AS_OF = dt.date(2024, 6, 15)
JAN, FEB, MAR, APR, MAY, JUN = (dt.date(2024, m, 1) for m in range(1, 7))
MONTHS = [JAN, FEB, MAR, APR, MAY, JUN]


def d(mmdd: str, year: int = 2024) -> dt.date:
    m, day = mmdd.split("-")
    return dt.date(year, int(m), int(day))


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


CUSTOMER_ROWS = [
    (1, d("01-10"), "SMB", "ads", money(600)),
    (2, d("01-20"), "ENT", "sales", money(1800)),
    (3, d("02-05"), "SMB", "ads", money(300)),
    (4, d("04-08"), "MID", "referral", money(500)),
    (5, d("05-02"), None, "ads", money(400)),
]

SUBSCRIPTION_ROWS = [
    (101, 1, "basic", money(100), d("01-10"), d("02-14")),
    (102, 1, "pro", money(150), d("02-15"), d("04-09")),
    (103, 2, "ent", money(300), d("01-31"), d("02-29")),
    (104, 3, "basic", money(80), d("03-01"), d("04-19")),
    (105, 4, "basic", money(50), d("04-08"), d("04-20")),
    (106, 1, "basic", money(100), d("05-06"), None),
    (107, 5, "pro", money(200), d("05-02"), d("06-09")),
    (108, 5, "basic", money(120), d("06-10"), None),
    (109, 1, "addon", money(20), d("06-20"), None),
    (110, 99, "basic", money(70), d("06-01"), None),
]

EVENT_ROWS = [
    ("new", d("01-10"), 100), ("new", d("01-31"), 300), ("new", d("03-01"), 80), ("new", d("04-08"), 50),
    ("new", d("05-02"), 200), ("new", d("06-01"), 70),
    ("upgrade", d("02-15"), 50), ("upgrade", d("06-20"), 20),
    ("reactivation", d("05-06"), 100),
    ("downgrade", d("06-10"), -80),
    ("churn", d("02-29"), -300), ("churn", d("04-10"), -150), ("churn", d("04-20"), -80), ("churn", d("04-21"), -50),
    # rows that must have no effect
    ("new", d("12-15", 2023), 999), ("churn", d("03-05"), 40), ("Upgrade", d("03-06"), 10), ("new", d("03-07"), None),
]


@pytest.fixture(scope="module")
def model(spark):
    customers = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)
    subscriptions = spark.createDataFrame(SUBSCRIPTION_ROWS, SUBSCRIPTIONS)
    events = spark.createDataFrame(
        [
            (i, None, 0, day, kind, money(delta), dt.datetime.combine(day, dt.time()))
            for i, (kind, day, delta) in enumerate(EVENT_ROWS)
        ],
        MRR_EVENTS,
    )
    return RevenueModel(spark, customers, subscriptions, events, as_of=AS_OF)


def by_month(df, col):
    return {r["month_start"]: r[col] for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-6


def test_subscription_months(model):
    rows = model.mrr_extension().collect()
    got = {m: sorted(r.subscription_id for r in rows if r.month_start == m) for m in MONTHS}
    assert got == {
        JAN: [101, 103], FEB: [102, 103], MAR: [102, 104], APR: [], MAY: [106, 107], JUN: [106, 108, 109, 110]
    }


def test_balances(model):
    assert by_month(model.mrr(), "mrr") == {JAN: 400, FEB: 450, MAR: 230, MAY: 300, JUN: 310}
    assert by_month(model.arr(), "arr") == {JAN: 4800, FEB: 5400, MAR: 2760, MAY: 3600, JUN: 3720}
    assert by_month(model.active_customers(), "active_customers") == {JAN: 2, FEB: 2, MAR: 2, MAY: 2, JUN: 3}


def test_movements(model):
    change = model.mrr_change()
    assert [by_month(change, c)[m] for c in ("new_mrr",) for m in MONTHS] == [400, 0, 80, 50, 200, 70]
    assert [by_month(change, "expansion_mrr")[m] for m in MONTHS] == [0, 50, 0, 0, 100, 20]
    assert [by_month(change, "contraction_mrr")[m] for m in MONTHS] == [0, 0, 0, 0, 0, 80]
    assert [by_month(change, "churn_mrr")[m] for m in MONTHS] == [0, 300, 0, 280, 0, 0]
    assert [by_month(model.arr_change(), "churn_arr")[m] for m in MONTHS] == [0, 3600, 0, 3360, 0, 0]


def test_retention_rates(model):
    rates = {r.month_start: r for r in model.nrr_grr().collect()}
    assert sorted(rates) == [JAN, FEB, MAR, MAY, JUN]
    assert [rates[m].beg_mrr for m in (JAN, FEB, MAR, MAY, JUN)] == [0, 400, 450, 230, 300]
    expected = {
        JAN: (0, 0, 0), FEB: (0.25, 0.375, 0.75), MAR: (1, 1, 0), MAY: (1, 1.434783, 0), JUN: (1, 0.8, 0)
    }
    for m, (grr, nrr, churn) in expected.items():
        assert close(rates[m].grr, grr) and close(rates[m].nrr, nrr) and close(rates[m].churn_rate, churn)


def test_unit_economics(model):
    rows = {r.month_start: r for r in model.cac_ltv().collect()}
    expect = {
        JAN: (2, 2400, 1200, 200, 9600, 4.8),
        FEB: (1, 300, 300, 225, 240, 1.066667),
        MAR: (None, None, None, 115, 5520, None),
        APR: (1, 500, 500, None, None, None),
        MAY: (1, 400, 400, 150, 7200, 2.133333),
        JUN: (None, None, None, 103.333333, 4960, None),
    }
    for m, (new, total, per, arpu, ltv, payback) in expect.items():
        r = rows[m]
        assert r.new_customers == new
        assert close(r.cac_total, total) and close(r.cac_per_customer, per)
        assert close(r.arpu, arpu) and close(r.ltv, ltv) and close(r.payback_period, payback)


def test_bridge_and_kpi(model):
    bridge = {r.month_start: r for r in model.arr_revenue_bridge().collect()}
    assert [bridge[m].beg_arr for m in MONTHS] == [0, 4800, 5400, 2760, 0, 3600]
    assert [bridge[m].end_arr for m in MONTHS] == [4800, 5400, 2760, None, 3600, 3720]
    kpi = {r.month_start: r for r in model.kpi().collect()}
    assert kpi[APR].arr is None and kpi[APR].nrr is None and kpi[APR].new_customers == 1
    assert close(kpi[MAY].nrr, 1.434783) and kpi[JUN].new_customers is None


def test_cohorts(model):
    got = {
        (r.cohort_month, r.months_since_signup): (r.cohort_mrr, r.beg_cohort_mrr, r.retention_rate)
        for r in model.retention_cohorts().collect()
    }
    expected = {
        (JAN, 0): (400, 400, 1), (JAN, 1): (450, 400, 1.125), (JAN, 2): (150, 400, 0.375),
        (JAN, 4): (100, 400, 0.25), (JAN, 5): (120, 400, 0.3), (FEB, 1): (80, None, None),
        (MAY, 0): (200, 200, 1), (MAY, 1): (120, 200, 0.6),
    }
    assert set(got) == set(expected)
    for key, (mrr, base, rate) in expected.items():
        assert got[key][0] == mrr and got[key][1] == base and close(got[key][2], rate)


def _rows(df, dim, arr, arpu):
    out = {}
    for r in df.collect():
        out.setdefault(r.month_start, set()).add(
            (r[dim], None if r[arr] is None else int(r[arr]), None if r[arpu] is None else round(r[arpu], 6),
             r.new_customers, int(r.total_cac), r.cac_per_customer)
        )
    return out


def test_segment_and_channel_breakdowns(model):
    seg = _rows(model.segment_kpi(), "segment", "segment_arr", "segment_arpu")
    assert seg[JAN] == {("ENT", 3600, 300, 1, 1800, 1800), ("SMB", 1200, 100, 1, 600, 600)}
    assert seg[FEB] == {("ENT", 3600, 300, 0, 0, None), ("SMB", 1800, 150, 1, 300, 300)}
    assert seg[MAR] == {("SMB", 2760, 115, 0, 0, None)}
    assert seg[APR] == {(None, None, None, 0, 0, None)}
    assert seg[MAY] == {("SMB", 1200, 100, 0, 0, None), (None, 2400, None, 0, 0, None)}
    assert seg[JUN] == {("SMB", 1440, 120, 0, 0, None), (None, 2280, None, 0, 0, None)}
    ch = _rows(model.channel_kpi(), "acquisition_channel", "ch_arr", "ch_arpu")
    assert ch[JAN] == {("ads", 1200, 100, 1, 600, 600), ("sales", 3600, 300, 1, 1800, 1800)}
    assert ch[MAY] == {("ads", 3600, 150, 1, 400, 400)}
    assert ch[JUN] == {("ads", 2880, 120, 0, 0, None), (None, 840, None, 0, 0, None)}


def test_waterfall_closing_is_the_balance_not_the_sum(model):
    rows = {(r.month_start, r.step_no): r for r in model.arr_waterfall().collect()}
    # February: opening 4800 + new 0 + expansion 600 - churn 3600 = 1800, closing 5400
    assert rows[(FEB, 5)].level == 1800 and rows[(FEB, 6)].level == 5400
    assert rows[(APR, 6)].amount is None


def test_empty_inputs_give_an_empty_spine(spark):
    empty = RevenueModel(
        spark,
        spark.createDataFrame([], CUSTOMERS),
        spark.createDataFrame([], SUBSCRIPTIONS),
        spark.createDataFrame([], MRR_EVENTS),
        as_of=AS_OF,
    )
    assert empty.date_spine().count() == 0 and empty.kpi().count() == 0


def test_as_of_before_all_data_gives_an_empty_spine(spark, model):
    early = RevenueModel(spark, model.customers, model.subscriptions, model.events, as_of=dt.date(2023, 6, 30))
    assert early.date_spine().count() == 0 and early.mrr().count() == 0


def test_zero_prices_give_null_payback_and_retention(spark):
    customers = spark.createDataFrame([(1, d("01-10"), "SMB", "ads", money(100))], CUSTOMERS)
    subs = spark.createDataFrame([(1, 1, "free", money(0), d("01-10"), None)], SUBSCRIPTIONS)
    events = spark.createDataFrame([], MRR_EVENTS)
    m = RevenueModel(spark, customers, subs, events, as_of=d("03-31"))
    econ = {r.month_start: r for r in m.cac_ltv().collect()}
    assert econ[JAN].arpu == 0 and econ[JAN].payback_period is None
    assert all(r.retention_rate is None for r in m.retention_cohorts().collect())


def test_duplicated_customer_row_multiplies_revenue_and_counts_rows(spark):
    row = (1, d("01-10"), "SMB", "ads", money(100))
    customers = spark.createDataFrame([row, row], CUSTOMERS)
    subs = spark.createDataFrame([(1, 1, "basic", money(50), d("01-10"), None)], SUBSCRIPTIONS)
    m = RevenueModel(spark, customers, subs, spark.createDataFrame([], MRR_EVENTS), as_of=d("01-31"))
    assert by_month(m.mrr(), "mrr") == {JAN: 100}
    assert by_month(m.cac_ltv(), "new_customers") == {JAN: 1}
    assert {r.new_customers for r in m.segment_kpi().collect()} == {2}
    assert [r.cohort_mrr for r in m.retention_cohorts().collect()] == [200]


def test_low_churn_gives_lifetime_above_sixty_months(spark):
    customers = spark.createDataFrame([(i, d("01-01"), "SMB", "ads", money(10)) for i in range(1, 201)], CUSTOMERS)
    subs = spark.createDataFrame(
        [(i, i, "basic", money(10), d("01-01"), d("02-29") if i == 1 else None) for i in range(1, 201)], SUBSCRIPTIONS
    )
    events = spark.createDataFrame(
        [(1, 1, 1, d("03-01"), "churn", money(-10), dt.datetime(2024, 3, 1))], MRR_EVENTS
    )
    m = RevenueModel(spark, customers, subs, events, as_of=d("03-31"))
    mar = {r.month_start: r for r in m.cac_ltv().collect()}[MAR]
    assert mar.churn_rate == pytest.approx(1 / 200) and mar.ltv / (mar.arpu * 0.8) == pytest.approx(200)
