"""Causes of the bridge gap, drivers of ARPU and corrected KPIs, on an export with NULLs and repeated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from revlens.operators import reconciliation
from revlens.plans import jobs
from revlens.plans.model import RevenueModel
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return jobs.revenue_model(spark, data_dir("odd"), "2025-12-31")


def cancelled_in_order(amounts: list[int]) -> list[int]:
    """What stays open of each amount when each cancels the earliest open ones of the opposite sign."""
    left = list(amounts)
    for i, _ in enumerate(left):
        for j in range(i):
            if left[i] * left[j] < 0:
                part = min(abs(left[i]), abs(left[j]))
                left[i] += part if left[i] < 0 else -part
                left[j] += part if left[j] < 0 else -part
    return left


def test_open_amounts_are_those_left_by_cancelling_in_order(spark):
    rng = random.Random(2)
    rows, expected = [], {}
    for customer in (None, *range(80)):
        amounts = [rng.randint(-4, 4) for _ in range(rng.randint(1, 9))]
        months = [dt.date(2024, m + 1, 1) for m in range(len(amounts))]
        rows += [(customer, m, Decimal(x)) for m, x in zip(months, amounts, strict=True)]
        expected |= {(customer, m): x for m, x in zip(months, cancelled_in_order(amounts), strict=True)}
    df = spark.createDataFrame(rows, "customer_id long, month_start date, amount decimal(38,2)")
    assert {(r.customer_id, r.month_start): r.open for r in reconciliation.open_amounts(df).collect()} == expected


def test_causes_add_up_to_the_gap(model):
    gaps = {r.month_start: r.gap for r in model.bridge_reconciliation().collect()}
    causes = model.bridge_gap_causes().collect()
    assert {r.month_start: r.gap for r in causes} == gaps and len(causes) == len(gaps)
    assert all(sum(r[c] for c in reconciliation.CAUSES) == r.gap for r in causes)
    assert all(any(r[c] for r in causes) for c in reconciliation.CAUSES)
    assert sum(r.misdated for r in causes) == 0


def test_each_cause_by_hand(spark):
    from tests.test_golden import FEB, JAN, MAR, d, money
    from tests.test_hand_worked_customers import export

    at = dt.datetime(2024, 1, 1)
    subscriptions = [
        (1, 1, "basic", money(10), d("01-05"), None),
        (1, 1, "basic", money(10), d("01-05"), None),
        (2, 2, "basic", money(7), d("02-05"), None),
        (3, 3, "basic", money(5), d("02-05"), None),
        (4, 4, "basic", money(9), d("03-05"), None),
    ]
    events = [
        (1, 1, 1, d("01-05"), "new", money(10), at),
        (1, 1, 1, d("01-05"), "new", money(10), at),
        (2, 2, 2, d("03-01"), "New", money(7), at),  # a month late, and its type is not read
        (3, 3, 3, d("02-05"), "new", money(4), at),  # 1 short
    ]
    customers = [(i, d("01-05"), "SMB", "ads", money(1)) for i in (1, 2, 2, 3, 4)]
    found = {r.month_start: r for r in export(spark, subscriptions, events, customers).bridge_gap_causes().collect()}
    named = {m: {c: int(found[m][c]) // 12 for c in reconciliation.CAUSES if found[m][c]} for m in (JAN, FEB, MAR)}
    assert named == {
        JAN: {"repeated_subscriptions": 10, "repeated_events": -10},
        FEB: {"repeated_customers": 7, "misdated": 7, "wrong_amount": 1},
        MAR: {"misread_events": 7, "misdated": -7, "missing": 9},
    }


def test_arpu_effects_add_up_and_match_a_plain_version(model):
    dimension = {r.customer_id: r for r in model.customer_dimension().collect()}
    sums: dict = defaultdict(lambda: [0, 0.0])
    months = set()
    for r in model.customer_monthly_mrr().collect():
        months.add(r.month_start)
        for name in ("segment", "acquisition_channel"):
            value = dimension[r.customer_id][name] if r.customer_id in dimension else None
            for key in ((name, r.month_start, value), (name, r.month_start)):
                sums[key][0] += 1
                sums[key][1] += float(r.customer_mrr)
    expected = {}
    for name in ("segment", "acquisition_channel"):
        values = {k[2] for k in sums if len(k) == 3 and k[0] == name}
        for month in months:
            last = (month - dt.timedelta(days=1)).replace(day=1)
            if last not in months:
                continue
            overall = [sums[name, m][1] / sums[name, m][0] for m in (last, month)]
            for value in values:
                own = [sums.get((name, m, value)) for m in (last, month)]
                if not any(own):
                    continue
                share = [o[0] / sums[name, m][0] if o else 0 for o, m in zip(own, (last, month), strict=True)]
                arpu = [o[1] / o[0] if o else None for o in own]
                arpu = [a if a is not None else arpu[1 - i] for i, a in enumerate(arpu)]
                mix = (share[1] - share[0]) * (sum(arpu) / 2 - sum(overall) / 2)
                rate = (arpu[1] - arpu[0]) * sum(share) / 2
                expected[name, month, value] = (own[1][0] if own[1] else 0, mix, rate)
    found = {(r.dimension, r.month_start, r.group_value): tuple(r)[3:] for r in model.arpu_change_drivers().collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], abs=2e-6) for k in found)


def test_corrected_kpis_ignore_repeated_rows(spark, model):
    def versions(model: RevenueModel) -> dict[str, list]:
        out = defaultdict(list)
        for r in sorted(model.kpi_corrected().collect()):
            out[r.version].append((r.month_start, *tuple(r)[2:]))
        return out

    twice = RevenueModel(
        spark, model.customers.unionAll(model.customers), model.subscriptions.unionAll(model.subscriptions.limit(200)),
        model.events.unionAll(model.events), as_of=model.as_of,
    )
    once, again = versions(model), versions(twice)
    assert once["reported"] == sorted(tuple(r) for r in model.kpi().collect())
    assert once["corrected"] == again["corrected"] != once["reported"]
    assert again["reported"] != once["reported"]
