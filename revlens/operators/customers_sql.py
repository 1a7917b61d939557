"""Reference SQL (DuckDB dialect) for customer-level analytics.

Movements are stated over the full dense grid of customers times spine
months, the brute-force form of the definition.
"""

from revlens.operators.calendar_sql import SPINE_CTES

# Each customer's month-end MRR and active rows per spine month (subscriptions only).
CMM_CTES = SPINE_CTES + """,
cmm as (
    select m.month_start, s.customer_id,
           sum(coalesce(s.price_mrr, 0))::decimal(38,2) as customer_mrr,
           count(*)::bigint as subscriptions
    from (select month_start, last_day(month_start) as month_end from spine) m
    join subscriptions s
      on s.start_date <= m.month_end
     and (s.end_date is null or s.end_date >= m.month_end)
    where s.customer_id is not null
    group by m.month_start, s.customer_id
)"""

# Dense grid of every customer with a row and every spine month, and the classified changes.
MOVEMENT_CTES = CMM_CTES + """,
grid as (
    select i.customer_id, s.month_start, coalesce(c.customer_mrr, 0) as mrr
    from (select distinct customer_id from cmm) i
    cross join spine s
    left join cmm c on c.customer_id = i.customer_id and c.month_start = s.month_start
),
seq as (
    select customer_id, month_start, mrr,
           coalesce(lag(mrr) over (partition by customer_id order by month_start), 0) as prev_mrr,
           coalesce(max(case when mrr > 0 then 1 else 0 end) over (
               partition by customer_id order by month_start
               rows between unbounded preceding and 1 preceding), 0) as was_positive
    from grid
),
movements as (
    select month_start, customer_id, prev_mrr::decimal(38,2) as prev_mrr, mrr::decimal(38,2) as mrr,
           case when prev_mrr <= 0 and mrr > 0 and was_positive = 0 then 'new'
                when prev_mrr <= 0 and mrr > 0 then 'reactivation'
                when prev_mrr > 0 and mrr > prev_mrr then 'expansion'
                when mrr > 0 and mrr < prev_mrr then 'contraction'
                when prev_mrr > 0 and mrr <= 0 then 'churn'
                else 'other' end as movement,
           (mrr - prev_mrr)::decimal(38,2) as amount
    from seq
    where mrr <> prev_mrr
)"""

CUSTOMER_MONTHLY_MRR = "with " + CMM_CTES + "\nselect * from cmm"

CUSTOMER_MRR_MOVEMENTS = "with " + MOVEMENT_CTES + "\nselect * from movements"

BALANCE_BRIDGE = "with " + MOVEMENT_CTES + """,
closing as (select month_start, sum(customer_mrr) as closing from cmm group by month_start),
sums as (
    select month_start,
           sum(case when movement = 'new' then amount end) as new_mrr,
           sum(case when movement = 'reactivation' then amount end) as reactivation_mrr,
           sum(case when movement = 'expansion' then amount end) as expansion_mrr,
           sum(case when movement = 'contraction' then -amount end) as contraction_mrr,
           sum(case when movement = 'churn' then -amount end) as churn_mrr,
           sum(case when movement = 'other' then amount end) as other_mrr
    from movements group by month_start
)
select s.month_start,
       coalesce(lag(coalesce(c.closing, 0)) over (order by s.month_start), 0)::decimal(38,2) as opening_mrr,
       coalesce(m.new_mrr, 0)::decimal(38,2) as new_mrr,
       coalesce(m.reactivation_mrr, 0)::decimal(38,2) as reactivation_mrr,
       coalesce(m.expansion_mrr, 0)::decimal(38,2) as expansion_mrr,
       coalesce(m.contraction_mrr, 0)::decimal(38,2) as contraction_mrr,
       coalesce(m.churn_mrr, 0)::decimal(38,2) as churn_mrr,
       coalesce(m.other_mrr, 0)::decimal(38,2) as other_mrr,
       coalesce(c.closing, 0)::decimal(38,2) as closing_mrr
from spine s left join closing c using (month_start) left join sums m using (month_start)"""

CUSTOMER_TENURE = "with " + CMM_CTES + """
select customer_id, min(month_start) as first_active_month, max(month_start) as last_active_month,
       count(*)::bigint as active_months, sum(customer_mrr)::decimal(38,2) as total_mrr,
       coalesce(sum(case when month_start = date_trunc('month', (select as_of from params)) then customer_mrr end), 0)
           ::decimal(38,2) as current_mrr
from cmm group by customer_id"""

CHURNED_CUSTOMERS = "with " + MOVEMENT_CTES + """,
seg as (
    select customer_id, case when count(distinct segment) = 1 then min(segment) end as segment
    from customers group by customer_id
)
select m.month_start, m.customer_id, m.prev_mrr as lost_mrr,
       (select count(*) from cmm c
         where c.customer_id = m.customer_id and c.customer_mrr > 0 and c.month_start < m.month_start)::bigint
           as tenure_months,
       g.segment
from movements m left join seg g on g.customer_id = m.customer_id
where m.movement = 'churn'"""

TOP_CUSTOMERS = "with " + CMM_CTES + """,
ranked as (
    select month_start, customer_id, customer_mrr,
           row_number() over (partition by month_start order by customer_mrr desc, customer_id asc) as rank,
           sum(customer_mrr) over (partition by month_start) as total
    from cmm
)
select month_start, rank::int as rank, customer_id, customer_mrr,
       case when total <> 0 then customer_mrr::double / total::double end as share
from ranked where rank <= 10"""

REVENUE_CONCENTRATION = "with " + CMM_CTES + """,
ranked as (
    select month_start, customer_mrr,
           row_number() over (partition by month_start order by customer_mrr desc) as rn,
           count(*) over (partition by month_start) as n
    from cmm
)
select month_start, count(*)::bigint as customers, sum(customer_mrr)::decimal(38,2) as total_mrr,
       case when sum(customer_mrr) > 0
            then sum(case when rn <= 10 then customer_mrr else 0 end)::double / sum(customer_mrr)::double end
           as top10_share,
       case when sum(customer_mrr) > 0
            then sum(case when rn <= ceil(n / 10.0) then customer_mrr else 0 end)::double / sum(customer_mrr)::double
       end as top_decile_share,
       case when sum(customer_mrr) > 0
            then sum(customer_mrr * customer_mrr)::double
                 / (sum(customer_mrr)::double * sum(customer_mrr)::double) end as hhi
from ranked group by month_start"""

ACTIVE_SPELLS = """
with rows as (
    select customer_id, start_date, coalesce(end_date, date '9999-12-31') as end_date
    from subscriptions
    where customer_id is not null and start_date is not null and (end_date is null or end_date >= start_date)
),
flagged as (
    select *, case when max(end_date) over (partition by customer_id order by start_date, end_date
                                          rows between unbounded preceding and 1 preceding) + 1 >= start_date
                   then 0 else 1 end as is_new
    from rows
),
numbered as (
    select *, sum(is_new) over (partition by customer_id order by start_date, end_date
                                rows between unbounded preceding and current row) as spell_no
    from flagged
)
select customer_id, spell_no::int as spell_no, min(start_date) as spell_start,
       case when max(end_date) = date '9999-12-31' then null else max(end_date) end as spell_end,
       count(*)::bigint as periods
from numbered group by customer_id, spell_no"""

PLAN_TRANSITIONS = """
with rows as (
    select distinct * from subscriptions where customer_id is not null and start_date is not null
),
linked as (
    select *, lag(plan) over w as prev_plan, lag(price_mrr) over w as prev_price, lag(end_date) over w as prev_end
    from rows
    window w as (partition by customer_id order by start_date, subscription_id)
)
select prev_plan as from_plan, plan as to_plan, count(*)::bigint as transitions,
       count(case when price_mrr > prev_price then 1 end)::bigint as upgrades,
       sum(price_mrr - prev_price)::decimal(38,2) as mrr_delta
from linked
where prev_end is not null and start_date = prev_end + 1
group by prev_plan, plan"""
