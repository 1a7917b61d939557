"""Reference SQL (DuckDB dialect) for the quarantines and the customer dimension."""

from revlens.operators.calendar_sql import SPINE_CTES

CUSTOMERS_QUARANTINE = """
with r as (
    select *,
           row_number() over (partition by customer_id, signup_date, segment, acquisition_channel, cac) as copy_no,
           count(*) over (partition by customer_id) as id_rows
    from customers
),
d as (
    select customer_id, count(*) as distinct_rows
    from (select distinct * from customers) group by customer_id
),
x as (select r.*, d.distinct_rows from r join d using (customer_id))
select customer_id, signup_date, segment, acquisition_channel, cac, 'null_signup_date' as reason
from x where signup_date is null
union all select customer_id, signup_date, segment, acquisition_channel, cac, 'null_cac' from x where cac is null
union all select customer_id, signup_date, segment, acquisition_channel, cac, 'negative_cac' from x where cac < 0
union all select customer_id, signup_date, segment, acquisition_channel, cac, 'conflicting_duplicate'
from x where distinct_rows > 1
union all select customer_id, signup_date, segment, acquisition_channel, cac, 'repeated_row' from x where copy_no > 1"""

SUBSCRIPTIONS_QUARANTINE = """
with x as (
    select *,
           row_number() over (partition by subscription_id, customer_id, plan, price_mrr, start_date, end_date)
               as copy_no,
           customer_id is not null
               and not exists (select 1 from customers c where c.customer_id = s.customer_id) as unknown
    from subscriptions s
)
select subscription_id, customer_id, plan, price_mrr, start_date, end_date, 'null_customer_id' as reason
from x where customer_id is null
union all select subscription_id, customer_id, plan, price_mrr, start_date, end_date, 'unknown_customer'
from x where unknown
union all select subscription_id, customer_id, plan, price_mrr, start_date, end_date, 'null_start_date'
from x where start_date is null
union all select subscription_id, customer_id, plan, price_mrr, start_date, end_date, 'null_price'
from x where price_mrr is null
union all select subscription_id, customer_id, plan, price_mrr, start_date, end_date, 'negative_price'
from x where price_mrr < 0
union all select subscription_id, customer_id, plan, price_mrr, start_date, end_date, 'end_before_start'
from x where end_date < start_date
union all select subscription_id, customer_id, plan, price_mrr, start_date, end_date, 'repeated_row'
from x where copy_no > 1"""

MRR_EVENTS_QUARANTINE = "with " + SPINE_CTES + """,
x as (
    select e.*,
           row_number() over (partition by e.event_id) as copy_no,
           e.subscription_id is null
               or not exists (select 1 from subscriptions s where s.subscription_id = e.subscription_id)
               as unknown_sub,
           e.event_date is not null
               and date_trunc('month', e.event_date)::date not in (select month_start from spine) as outside
    from mrr_events e
)
select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at,
       'null_event_date' as reason
from x where event_date is null
union all select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at, 'null_delta'
from x where delta_mrr is null
union all select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at,
       'unknown_type'
from x where event_type is null
          or event_type not in ('new', 'upgrade', 'reactivation', 'downgrade', 'churn')
union all select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at, 'wrong_sign'
from x where (event_type in ('new', 'upgrade', 'reactivation') and delta_mrr < 0)
          or (event_type in ('downgrade', 'churn') and delta_mrr > 0)
union all select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at, 'out_of_span'
from x where outside
union all select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at,
       'unknown_subscription'
from x where unknown_sub
union all select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at,
       'repeated_row'
from x where copy_no > 1"""

CUSTOMER_DIMENSION = """
select customer_id, min(signup_date) as signup_date,
       case when count(distinct segment) = 1 then min(segment) end as segment,
       case when count(distinct acquisition_channel) = 1 then min(acquisition_channel) end as acquisition_channel,
       case when count(distinct cac) = 1 then min(cac) end as cac,
       count(*)::bigint as rows,
       (select count(*) from (select distinct * from customers d where d.customer_id = c.customer_id)) > 1
           as conflicting
from customers c
group by customer_id"""

CUSTOMER_CONFLICTS = """
with d as (
    select customer_id, count(*) as distinct_rows from (select distinct * from customers) group by customer_id
)
select c.customer_id, count(*)::bigint as rows, d.distinct_rows::bigint as distinct_rows,
       coalesce(list_sort(list_distinct(list(c.segment) filter (where c.segment is not null))), []::varchar[]) as segments,
       count(distinct c.cac)::bigint as cac_values
from customers c join d using (customer_id)
where d.distinct_rows > 1
group by c.customer_id, d.distinct_rows"""

LOAD_CUSTOMERS = """
select customer_id::bigint as customer_id, signup_date::date as signup_date, segment::varchar as segment,
       acquisition_channel::varchar as acquisition_channel, cac::decimal(18,2) as cac
from customers"""

LOAD_SUBSCRIPTIONS = """
select subscription_id::bigint as subscription_id, customer_id::bigint as customer_id, plan::varchar as plan,
       price_mrr::decimal(18,2) as price_mrr, start_date::date as start_date, end_date::date as end_date
from subscriptions"""

LOAD_MRR_EVENTS = """
select event_id::bigint as event_id, subscription_id::bigint as subscription_id, customer_id::bigint as customer_id,
       event_date::date as event_date, event_type::varchar as event_type, delta_mrr::decimal(18,2) as delta_mrr,
       recorded_at::timestamp as recorded_at
from mrr_events"""
