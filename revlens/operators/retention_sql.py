"""Reference SQL (DuckDB dialect) for logo retention and twelve-month retention."""

from revlens.operators.customers_sql import CMM_CTES

LOGO_RETENTION_COHORTS = "with " + CMM_CTES + """,
cohorts as (
    select customer_id, date_trunc('month', min(signup_date))::date as cohort_month
    from customers where signup_date is not null group by customer_id
),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by cohort_month),
grid as (
    select z.cohort_month, z.cohort_size, s.month_start
    from sizes z join spine s on s.month_start >= z.cohort_month
)
select g.cohort_month, datediff('month', g.cohort_month, g.month_start)::int as months_since_signup,
       g.cohort_size::bigint as cohort_size,
       count(m.customer_id)::bigint as active_customers,
       count(m.customer_id)::double / g.cohort_size::double as logo_retention
from grid g
left join cohorts c on c.cohort_month = g.cohort_month
left join cmm m on m.customer_id = c.customer_id and m.month_start = g.month_start
group by g.cohort_month, g.month_start, g.cohort_size"""

TRAILING_NRR = "with " + CMM_CTES + """,
base as (
    select month_start as b, customer_id, customer_mrr from cmm where customer_mrr > 0
),
months as (
    select s.month_start from spine s
    where exists (select 1 from spine p where p.month_start = (s.month_start - interval 12 month)::date)
)
select m.month_start,
       count(b.customer_id)::bigint as base_customers,
       coalesce(sum(b.customer_mrr), 0)::decimal(38,2) as base_mrr,
       coalesce(sum(coalesce(n.customer_mrr, 0)), 0)::decimal(38,2) as retained_mrr,
       coalesce(sum(coalesce(n.customer_mrr, 0)), 0)::double / nullif(coalesce(sum(b.customer_mrr), 0)::double, 0)
           as nrr_12m,
       coalesce(sum(least(b.customer_mrr, greatest(coalesce(n.customer_mrr, 0), 0))), 0)::double
           / nullif(coalesce(sum(b.customer_mrr), 0)::double, 0) as grr_12m
from months m
left join base b on b.b = (m.month_start - interval 12 month)::date
left join cmm n on n.customer_id = b.customer_id and n.month_start = m.month_start
group by m.month_start"""
