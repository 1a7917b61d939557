"""Reference SQL (DuckDB dialect) for the event-log analyses."""

MRR_EVENTS_DEDUP = """
select event_id, subscription_id, customer_id, event_date, event_type, delta_mrr, recorded_at
from (select *, row_number() over (partition by event_id) as rn from mrr_events)
where rn = 1"""

EVENT_LATENESS_PROFILE = """
select date_trunc('month', event_date)::date as month_start,
       count(*)::bigint as events,
       count(case when recorded_at >= date_trunc('month', event_date) + interval 1 month then 1 end)::bigint
           as late_events,
       count(case when recorded_at >= date_trunc('month', event_date) + interval 1 month then 1 end)::double
           / count(*)::double as late_share,
       max(datediff('day', event_date, recorded_at::date))::int as max_lag_days,
       sum(case when recorded_at >= date_trunc('month', event_date) + interval 1 month
                then abs(coalesce(delta_mrr, 0)) else 0 end)::decimal(38,2) as late_abs_delta
from mrr_events
where event_date is not null
group by 1"""

EVENT_SUBSCRIPTION_ORPHANS = """
select distinct 'event_without_subscription' as kind, e.subscription_id, e.event_id, e.event_date
from mrr_events e
where e.subscription_id is null
   or not exists (select 1 from subscriptions s where s.subscription_id = e.subscription_id)
union all
select 'subscription_without_start_event', s.subscription_id, null::bigint, min(s.start_date)
from subscriptions s
where s.start_date is not null
group by s.subscription_id
having not exists (select 1 from mrr_events e
                   where e.subscription_id = s.subscription_id and e.event_date = min(s.start_date))"""

EVENTS_FROM_SUBSCRIPTIONS = """
with rows as (
    select distinct * from subscriptions
    where customer_id is not null and start_date is not null and price_mrr is not null
),
linked as (
    select *, lag(price_mrr) over w as prev_price, lag(end_date) over w as prev_end,
           lag(subscription_id) over w as prev_id, lead(start_date) over w as next_start,
           lead(subscription_id) over w as next_id
    from rows
    window w as (partition by customer_id order by start_date, subscription_id)
)
select subscription_id, customer_id, start_date as event_date,
       case when prev_id is null then 'new'
            when prev_end is not null and prev_end + 1 < start_date then 'reactivation'
            when price_mrr >= prev_price then 'upgrade'
            else 'downgrade' end as event_type,
       (case when prev_id is null then price_mrr
             when prev_end is not null and prev_end + 1 < start_date then price_mrr
             else price_mrr - prev_price end)::decimal(18,2) as delta_mrr
from linked
union all
select subscription_id, customer_id, end_date + 1, 'churn', (-price_mrr)::decimal(18,2)
from linked
where end_date is not null and (next_id is null or end_date + 1 < next_start)"""
