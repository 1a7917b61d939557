"""Reference SQL (DuckDB dialect) for realized payback."""

from revlens.operators.customers_sql import CMM_CTES

ASSUMPTIONS = "select 0.8::double as gross_margin"

# Realized payback per cohort; {keys} is empty or a channel column.
_PAYBACK = "with " + CMM_CTES + """,
profile as (
    select customer_id,
           date_trunc('month', min(signup_date))::date as cohort_month,
           case when count(distinct cac) = 1 then min(cac) end as cac,
           case when count(distinct acquisition_channel) = 1 then min(acquisition_channel) end as acquisition_channel
    from customers
    group by customer_id
    having min(signup_date) is not null
),
cohorts as (
    select {keys} cohort_month, count(*) as customers, coalesce(sum(cac), 0) as cohort_cac
    from profile group by {keys} cohort_month
),
ages as (
    select {keys_c} c.cohort_month, s.month_start, c.cohort_cac
    from cohorts c join spine s on s.month_start >= c.cohort_month
),
monthly as (
    select {keys_a} a.cohort_month, a.month_start, a.cohort_cac,
           coalesce((select sum(m.customer_mrr) from cmm m join profile p on p.customer_id = m.customer_id
                     where p.cohort_month = a.cohort_month {match} and m.month_start = a.month_start), 0) as mrr
    from ages a
),
cum as (
    select *, sum(mrr) over (partition by {keys} cohort_month order by month_start
                             rows between unbounded preceding and current row)::double * 0.8 as margin
    from monthly
)
select {keys_c} c.cohort_month, c.customers::bigint as customers, c.cohort_cac::decimal(38,2) as cohort_cac,
       (select margin from cum x where x.cohort_month = c.cohort_month {match_x}
        order by x.month_start desc limit 1) as realized_margin,
       (case when c.cohort_cac <= 0 then 0
             else (select min(datediff('month', x.cohort_month, x.month_start)) from cum x
                   where x.cohort_month = c.cohort_month {match_x} and x.margin >= x.cohort_cac::double) end)::int
           as payback_months
from cohorts c"""

REALIZED_PAYBACK = _PAYBACK.format(keys="", keys_c="", keys_a="", match="", match_x="")

CHANNEL_REALIZED_PAYBACK = _PAYBACK.format(
    keys="acquisition_channel,",
    keys_c="c.acquisition_channel,",
    keys_a="a.acquisition_channel,",
    match="and p.acquisition_channel is not distinct from a.acquisition_channel",
    match_x="and x.acquisition_channel is not distinct from c.acquisition_channel",
)
