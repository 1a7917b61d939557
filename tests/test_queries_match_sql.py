"""Jobs against their reference SQL, on the sample export and on the odd-rows copy."""

from __future__ import annotations

import pytest

from revlens.operators import (
    calendar_sql,
    customers_sql,
    economics_sql,
    events_sql,
    quality_sql,
    retention_sql,
    revenue_sql,
)
from revlens.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "load_customers": (jobs.load_customers, quality_sql.LOAD_CUSTOMERS),
    "load_subscriptions": (jobs.load_subscriptions, quality_sql.LOAD_SUBSCRIPTIONS),
    "load_mrr_events": (jobs.load_mrr_events, quality_sql.LOAD_MRR_EVENTS),
    "assumptions": (jobs.assumptions, economics_sql.ASSUMPTIONS),
    "date_spine": (jobs.date_spine, calendar_sql.DATE_SPINE),
    "scheduled_churn": (jobs.scheduled_churn, revenue_sql.SCHEDULED_CHURN),
    "customer_monthly_mrr": (jobs.customer_monthly_mrr, customers_sql.CUSTOMER_MONTHLY_MRR),
    "customer_mrr_movements": (jobs.customer_mrr_movements, customers_sql.CUSTOMER_MRR_MOVEMENTS),
    "balance_bridge": (jobs.balance_bridge, customers_sql.BALANCE_BRIDGE),
    "customer_tenure": (jobs.customer_tenure, customers_sql.CUSTOMER_TENURE),
    "churned_customers": (jobs.churned_customers, customers_sql.CHURNED_CUSTOMERS),
    "top_customers": (jobs.top_customers, customers_sql.TOP_CUSTOMERS),
    "revenue_concentration": (jobs.revenue_concentration, customers_sql.REVENUE_CONCENTRATION),
    "active_spells": (jobs.active_spells, customers_sql.ACTIVE_SPELLS),
    "plan_transitions": (jobs.plan_transitions, customers_sql.PLAN_TRANSITIONS),
    "logo_retention_cohorts": (jobs.logo_retention_cohorts, retention_sql.LOGO_RETENTION_COHORTS),
    "trailing_nrr": (jobs.trailing_nrr, retention_sql.TRAILING_NRR),
    "realized_payback": (jobs.realized_payback, economics_sql.REALIZED_PAYBACK),
    "channel_realized_payback": (jobs.channel_realized_payback, economics_sql.CHANNEL_REALIZED_PAYBACK),
    "event_lateness_profile": (jobs.event_lateness_profile, events_sql.EVENT_LATENESS_PROFILE),
    "event_subscription_orphans": (jobs.event_subscription_orphans, events_sql.EVENT_SUBSCRIPTION_ORPHANS),
    "events_from_subscriptions": (jobs.events_from_subscriptions, events_sql.EVENTS_FROM_SUBSCRIPTIONS),
    "mrr_events_dedup": (jobs.mrr_events_dedup, events_sql.MRR_EVENTS_DEDUP),
    "customers_quarantine": (jobs.customers_quarantine, quality_sql.CUSTOMERS_QUARANTINE),
    "subscriptions_quarantine": (jobs.subscriptions_quarantine, quality_sql.SUBSCRIPTIONS_QUARANTINE),
    "mrr_events_quarantine": (jobs.mrr_events_quarantine, quality_sql.MRR_EVENTS_QUARANTINE),
    "customer_dimension": (jobs.customer_dimension, quality_sql.CUSTOMER_DIMENSION),
    "customer_conflicts": (jobs.customer_conflicts, quality_sql.CUSTOMER_CONFLICTS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    location = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, location), sql, location)
