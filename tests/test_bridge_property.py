"""Property: with events derived from clean subscription chains, the event-based ARR bridge adds up.

Subscription chains are generated (made up for the test): per customer, periods follow each other either the
day after the previous end (a price change) or after a gap (a lapse), and the last may stay open.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.operators.events import events_from_subscriptions
from revlens.plans.model import RevenueModel
from revlens.sources.tables import CUSTOMERS, MRR_EVENTS, SUBSCRIPTIONS

START = dt.date(2023, 1, 1)
AS_OF = dt.date(2024, 12, 31)

period = st.tuples(
    st.integers(min_value=0, max_value=60),  # gap in days before the period (0: the next day)
    st.integers(min_value=1, max_value=300),  # length in days
    st.integers(min_value=1, max_value=500),  # price
)
chain = st.tuples(st.lists(period, min_size=1, max_size=4), st.booleans(), st.integers(min_value=0, max_value=200))


def build(chains):
    customers, subs = [], []
    sid = 1
    for cid, (periods, open_last, offset) in enumerate(chains, start=1):
        day = START + dt.timedelta(days=offset)
        first = None
        for i, (gap, length, price) in enumerate(periods):
            start = day + dt.timedelta(days=gap if i else 0)
            end = start + dt.timedelta(days=length - 1)
            is_last = i == len(periods) - 1
            subs.append((sid, cid, "basic", Decimal(price).quantize(Decimal("0.01")), start, None if (is_last and open_last) else end))
            first = first or start
            sid += 1
            day = end + dt.timedelta(days=1)
        customers.append((cid, first, "SMB", "ads", Decimal("10.00")))
    return customers, subs


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(chain, min_size=1, max_size=6))
def test_bridge_balances_with_derived_events(spark, chains):
    customers, subs = build(chains)
    cdf = spark.createDataFrame(customers, CUSTOMERS)
    sdf = spark.createDataFrame(subs, SUBSCRIPTIONS)
    derived = events_from_subscriptions(sdf)
    events = derived.selectExpr(
        "monotonically_increasing_id() as event_id", "subscription_id", "customer_id", "event_date", "event_type",
        "delta_mrr", "cast(event_date as timestamp_ntz) as recorded_at",
    )
    events = spark.createDataFrame(events.collect(), MRR_EVENTS)
    model = RevenueModel(spark, cdf, sdf, events, as_of=AS_OF)
    unbalanced = model.bridge_reconciliation().where("NOT balanced").collect()
    assert unbalanced == []
