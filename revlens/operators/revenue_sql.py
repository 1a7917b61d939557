"""Reference SQL (DuckDB dialect) for scheduled churn."""

from revlens.operators.calendar_sql import SPINE_CTES

SCHEDULED_CHURN = "with " + SPINE_CTES + """
select date_trunc('month', end_date + 1)::date as drop_month,
       count(*)::bigint as subscriptions,
       count(distinct customer_id)::bigint as customers,
       sum(coalesce(price_mrr, 0))::decimal(38,2) as scheduled_churn_mrr
from subscriptions
where end_date > (select as_of from params) and start_date <= end_date
group by 1"""
