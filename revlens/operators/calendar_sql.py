"""Reference SQL (DuckDB dialect) for the reporting calendar.

Each constant is a self-contained query over tables named ``customers``,
``subscriptions`` and ``mrr_events``. They state the definitions directly,
with no attention to performance, and the tests compare the Spark jobs with
them. The as-of date is the jobs' default: the latest signup or subscription
start.
"""

# Common table expressions: the as-of date, the calendar bounds and the spine.
SPINE_CTES = """
params as (
    select greatest((select max(signup_date) from customers),
                    (select max(start_date) from subscriptions)) as as_of
),
bounds as (
    select date_trunc('month', least((select min(signup_date) from customers),
                                     (select min(start_date) from subscriptions)))::date as lo,
           date_trunc('month', (select as_of from params))::date as hi
),
spine as (
    select unnest(generate_series(lo, hi, interval 1 month))::date as month_start
    from bounds
    where lo <= hi
)"""

DATE_SPINE = "with " + SPINE_CTES + "\nselect month_start from spine"
