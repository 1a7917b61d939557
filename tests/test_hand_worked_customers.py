"""Customer, cohort and event-log reports over small exports with answers worked out by hand.

All rows are made up for the tests. Some tests use the export of :mod:`tests.test_golden`.
"""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.plans.model import RevenueModel
from revlens.sources.tables import CUSTOMERS, MRR_EVENTS, SUBSCRIPTIONS
from tests.test_golden import APR, FEB, JAN, JUN, MAR, MAY, d, model, money  # noqa: F401

BOTH = [(1, d("01-05"), "SMB", "ads", money(10)), (2, d("01-05"), "ENT", "ads", money(10))]


def export(spark, subscriptions=(), events=(), customers=BOTH):
    return RevenueModel(
        spark,
        spark.createDataFrame(list(customers), CUSTOMERS),
        spark.createDataFrame(list(subscriptions), SUBSCRIPTIONS),
        spark.createDataFrame(list(events), MRR_EVENTS),
        as_of="2024-03-31",
    )


def rows(df, *columns):
    """All rows as tuples, in an order that NULLs don't break."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def same(df, columns, expected):
    assert rows(df, *columns.split()) == sorted(expected, key=repr)


def test_tenure(model):
    same(
        model.customer_tenure(),
        "customer_id first_active_month last_active_month active_months total_mrr current_mrr",
        [
            (1, JAN, JUN, 5, money(620), money(120)),
            (2, JAN, FEB, 2, money(600), money(0)),
            (3, MAR, MAR, 1, money(80), money(0)),
            (5, MAY, JUN, 2, money(320), money(120)),
            (99, JUN, JUN, 1, money(70), money(70)),
        ],
    )


def test_churned_customers(model):
    same(
        model.churned_customers(),
        "month_start customer_id lost_mrr tenure_months segment",
        [(MAR, 2, money(300), 2, "ENT"), (APR, 1, money(150), 3, "SMB"), (APR, 3, money(80), 1, "SMB")],
    )


def test_scheduled_churn_drops_out_the_day_after_the_end(spark):
    ending_in_april = (1, 1, "basic", money(100), d("01-01"), d("04-30"))
    subscriptions = [
        ending_in_april,
        ending_in_april,
        (2, None, "basic", None, d("01-01"), d("05-15")),
        (3, 2, "basic", money(50), d("01-01"), d("03-31")),
        (4, 2, "basic", money(70), d("02-01"), d("04-29")),
        (5, 2, "basic", money(10), d("06-10"), d("06-01")),
        (6, 2, "basic", money(10), d("01-01"), None),
    ]
    same(
        export(spark, subscriptions).scheduled_churn(),
        "drop_month subscriptions customers scheduled_churn_mrr",
        [(APR, 1, 1, money(70)), (MAY, 3, 1, money(200))],
    )


def test_spells_join_periods_that_touch(spark):
    first = (1, 1, "basic", money(1), d("01-01"), d("01-31"))
    subscriptions = [
        first,
        first,
        (2, 1, "pro", money(1), d("02-01"), d("02-10")),
        (3, 1, "pro", money(1), d("02-05"), d("02-20")),
        (4, 1, "pro", money(1), d("03-01"), None),
        (5, 1, "pro", money(1), d("04-01"), d("04-30")),
        (6, 2, "pro", money(1), d("01-01"), d("01-10")),
        (7, 2, "pro", money(1), d("01-12"), d("01-20")),
        (8, 2, "pro", money(1), d("01-11"), d("01-10")),
        (9, 2, "pro", money(1), None, d("01-11")),
        (10, None, "pro", money(1), d("01-01"), None),
    ]
    same(
        export(spark, subscriptions).active_spells(),
        "customer_id spell_no spell_start spell_end periods",
        [
            (1, 1, d("01-01"), d("02-20"), 4), (1, 2, d("03-01"), None, 2),
            (2, 1, d("01-01"), d("01-10"), 1), (2, 2, d("01-12"), d("01-20"), 1),
        ],
    )


def test_plan_transitions_need_periods_without_a_gap(spark):
    first = (1, 1, "basic", money(100), d("01-01"), d("01-31"))
    subscriptions = [
        first,
        first,
        (2, 1, "pro", money(150), d("02-01"), d("02-10")),
        (3, 1, "pro", money(120), d("02-11"), d("03-01")),
        (4, 1, None, money(120), d("03-02"), d("03-10")),
        (5, 1, "basic", money(10), d("04-01"), None),
        (6, 2, "basic", money(10), d("01-01"), d("01-31")),
        (7, 2, "pro", money(20), d("02-01"), None),
    ]
    same(
        export(spark, subscriptions).plan_transitions(),
        "from_plan to_plan transitions upgrades mrr_delta",
        [("basic", "pro", 2, 2, money(60)), ("pro", "pro", 1, 0, money(-30)), ("pro", None, 1, 0, money(0))],
    )


def test_logo_cohorts_have_a_row_for_every_age(model):
    active = {JAN: (2, [2, 2, 1, 0, 1, 1]), FEB: (1, [0, 1, 0, 0, 0]), APR: (1, [0, 0, 0]), MAY: (1, [1, 1])}
    same(
        model.logo_retention_cohorts(),
        "cohort_month months_since_signup cohort_size active_customers logo_retention",
        [(cohort, age, size, n, n / size) for cohort, (size, ages) in active.items() for age, n in enumerate(ages)],
    )


def test_payback_of_cohorts_and_channels(spark):
    customers = [
        (1, d("01-05"), "SMB", "ads", money(20)),
        (2, d("01-06"), "SMB", "ads", money(5)),
        (2, d("01-07"), "SMB", "seo", money(5)),
        (3, d("02-01"), "SMB", "ads", money(0)),
    ]
    paid = export(spark, [(1, 1, "basic", money(20), d("01-05"), None)], customers=customers)
    figures = "customers cohort_cac realized_margin payback_months"
    same(
        paid.realized_payback(),
        f"cohort_month {figures}",
        [(JAN, 2, money(25), pytest.approx(48), 1), (FEB, 1, money(0), 0.0, 0)],
    )
    same(
        paid.channel_realized_payback(),
        f"acquisition_channel cohort_month {figures}",
        [
            ("ads", JAN, 1, money(20), pytest.approx(48), 1), (None, JAN, 1, money(5), 0.0, None),
            ("ads", FEB, 1, money(0), 0.0, 0),
        ],
    )


def test_late_events(spark):
    events = [
        (1, 1, 1, d("01-10"), "new", money(100), dt.datetime(2024, 1, 10)),
        (2, 1, 1, d("01-20"), "upgrade", money(30), dt.datetime(2024, 2, 1)),
        (3, 1, 1, d("02-10"), "churn", money(-40), dt.datetime(2024, 2, 29, 23, 59)),
        (4, 1, 1, d("02-11"), "downgrade", money(-5), dt.datetime(2024, 3, 3)),
        (5, 1, 1, None, "new", money(7), dt.datetime(2024, 3, 3)),
    ]
    late = export(spark, events=events)
    same(
        late.late_event_restatement(),
        "month_start net_at_close net_final restated late_rows",
        [
            (JAN, money(100), money(130), money(30), 1), (FEB, money(-40), money(-45), money(-5), 1),
            (MAR, money(0), money(0), money(0), 0),
        ],
    )
    same(
        late.event_lateness_profile(),
        "month_start events late_events late_share max_lag_days late_abs_delta",
        [(JAN, 2, 1, 0.5, 12, money(30)), (FEB, 2, 1, 0.5, 21, money(5))],
    )


def test_orphans_on_both_sides(spark):
    subscriptions = [
        (1, 1, "basic", money(1), d("01-10"), None),
        (2, 2, "basic", money(1), d("01-15"), None),
        (2, 2, "basic", money(1), d("01-12"), None),
        (3, 2, "basic", money(1), None, None),
    ]
    unknown = (3, 77, 1, d("01-12"), "new", money(1), dt.datetime(2024, 1, 12))
    events = [
        (1, 1, 1, d("01-10"), "pause", money(1), dt.datetime(2024, 1, 10)),
        (2, None, 1, d("01-11"), "new", money(1), dt.datetime(2024, 1, 11)),
        unknown,
        unknown,
    ]
    same(
        export(spark, subscriptions, events).event_subscription_orphans(),
        "kind subscription_id event_id event_date",
        [
            ("event_without_subscription", None, 2, d("01-11")),
            ("event_without_subscription", 77, 3, d("01-12")),
            ("subscription_without_start_event", 2, None, d("01-12")),
        ],
    )


def test_one_row_per_customer_and_its_conflicts(spark):
    repeated = (1, d("01-05"), "SMB", "ads", money(10))
    customers = [
        repeated,
        repeated,
        (2, d("01-05"), "SMB", "ads", money(10)),
        (2, d("01-03"), "SMB ", None, money(10)),
        (3, None, None, None, None),
    ]
    exported = export(spark, customers=customers)
    same(
        exported.customer_dimension(),
        "customer_id signup_date segment acquisition_channel cac rows conflicting",
        [
            (1, d("01-05"), "SMB", "ads", money(10), 2, False), (2, d("01-03"), None, "ads", money(10), 2, True),
            (3, None, None, None, None, 1, False),
        ],
    )
    same(
        exported.customer_conflicts(),
        "customer_id rows distinct_rows segments cac_values",
        [(2, 2, 2, ["SMB", "SMB "], 1)],
    )


def sorted_months(df, capsys) -> list[str]:
    """The windows by customer in the plan of ``df`` that sort one row per customer and month."""
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*(0123456789)")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        inside = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        if "Window" in line and "customer_id" in line and any("sequence(" in x for x in lines[i + 1 : inside]):
            found.append(line)
    return found


@pytest.mark.parametrize(
    "metric",
    ["customer_mrr_movements", "balance_bridge", "arr_forecast", "churned_customers", "trailing_nrr", "churn_risk"],
)
def test_customer_windows_sort_runs_of_months_and_not_months(spark, capsys, metric):
    customers = spark.createDataFrame([(1, dt.date(2024, 1, 5), "SMB", "ads", None)], CUSTOMERS)
    periods = spark.createDataFrame([(7, 1, "pro", None, dt.date(2024, 1, 5), None)], SUBSCRIPTIONS)
    model = RevenueModel(spark, customers, periods, as_of="2025-03-31")
    assert sorted_months(getattr(model, metric)(), capsys) == []
