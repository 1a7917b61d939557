"""Laws the results must obey, approximate queries within tolerance, and plan shapes that matter at scale."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.plans import jobs
from revlens.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return jobs.revenue_model(spark, data_dir("odd"))


def test_arr_is_twelve_times_mrr(model):
    joined = model.mrr().join(model.arr(), "month_start")
    assert joined.where(F.col("arr") != F.col("mrr") * 12).count() == 0


def test_breakdowns_sum_to_total_arr(model):
    total = {r.month_start: r.arr for r in model.arr().collect()}
    for df, col in ((model.segment_kpi(), "segment_arr"), (model.channel_kpi(), "ch_arr"), (model.plan_kpi(), "plan_arr")):
        sums = {r.month_start: r.s for r in df.groupBy("month_start").agg(F.sum(col).alias("s")).collect()}
        assert {m: v for m, v in sums.items() if v is not None} == total


def test_arr_cube_grand_total_matches(model):
    top = model.arr_cube().where("segment_all AND channel_all AND plan_all")
    got = {r.month_start: (r.arr, r.active_customers) for r in top.collect()}
    want = {
        r.month_start: (r.arr, r.active_customers)
        for r in model.arr().join(model.active_customers(), "month_start").collect()
    }
    assert got == want


def test_balance_bridge_adds_up(model):
    b = model.balance_bridge()
    off = b.where(
        F.col("opening_mrr") + F.col("new_mrr") + F.col("reactivation_mrr") + F.col("expansion_mrr")
        - F.col("contraction_mrr") - F.col("churn_mrr") + F.col("other_mrr") != F.col("closing_mrr")
    )
    assert off.count() == 0


def test_segment_event_bridge_sums_to_arr_change(model):
    seg = model.segment_arr_bridge().groupBy("month_start").agg(F.sum("churn_arr").alias("c"), F.sum("new_arr").alias("n"))
    change = {r.month_start: (r.churn_arr, r.new_arr) for r in model.arr_change().collect()}
    for r in seg.collect():
        assert (r.c, r.n) == change[r.month_start]


def test_approx_active_customers_within_five_percent(model):
    exact = {r.month_start: r.active_customers for r in model.active_customers().collect()}
    approx = {r.month_start: r.approx_active_customers for r in model.approx_active_customers().collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert (approx[m] == 0) if n == 0 else abs(approx[m] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(model):
    cm = model.customer_monthly_mrr()
    values = {}
    for r in cm.select("month_start", "customer_mrr").collect():
        values.setdefault(r.month_start, []).append(float(r.customer_mrr))
    for r in model.approx_customer_mrr_quantiles().collect():
        xs = sorted(values[r.month_start])
        n = len(xs)
        assert r.customers == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ok = [xs[k - 1] for k in range(1, n + 1) if abs(k - target) <= 0.01 * n]
            assert got in ok


def test_top_customers_match_a_single_window(model):
    cm = model.customer_monthly_mrr()
    w = Window.partitionBy("month_start").orderBy(F.col("customer_mrr").desc(), F.col("customer_id"))
    brute = cm.withColumn("rank", F.row_number().over(w)).where("rank <= 10").select("month_start", "rank", "customer_id")
    got = model.top_customers().select("month_start", "rank", "customer_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_concentration_matches_a_single_window(model):
    cm = model.customer_monthly_mrr()
    w = Window.partitionBy("month_start").orderBy(F.col("customer_mrr").desc())
    ranked = cm.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count("*").over(Window.partitionBy("month_start")))
    brute = ranked.groupBy("month_start").agg(
        F.sum(F.when(F.col("rn") <= F.ceil(F.col("n") / 10), F.col("customer_mrr")).otherwise(0)).alias("dec")
    )
    want = {r.month_start: r.dec for r in brute.collect()}
    got = model.revenue_concentration().join(cm.groupBy("month_start").agg(F.sum("customer_mrr").alias("t")), "month_start")
    for r in got.collect():
        if r.t > 0:
            assert r.top_decile_share == pytest.approx(float(want[r.month_start]) / float(r.t), rel=1e-12)


def test_results_do_not_depend_on_partitioning(spark):
    location = data_dir("sf0.01")
    base = jobs.revenue_model(spark, location)
    shuffled = jobs.RevenueModel(
        spark,
        tables.load_customers(spark, location).repartition(13),
        tables.load_subscriptions(spark, location).repartition(7, "plan"),
        tables.load_mrr_events(spark, location).repartition(5),
        as_of=base.as_of,
    )
    for name in ("kpi", "retention_cohorts", "segment_kpi", "customer_mrr_movements"):
        a = sorted(map(tuple, getattr(base, name)().collect()), key=repr)
        b = sorted(map(tuple, getattr(shuffled, name)().collect()), key=repr)
        assert a == b, name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_nested_loop_joins_or_python_udfs(model):
    for name in ("mrr_extension", "kpi", "segment_kpi", "retention_cohorts", "customer_mrr_movements", "arr_waterfall"):
        plan = _plan(getattr(model, name)())
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


@pytest.mark.parametrize(
    "name",
    ["kpi", "segment_kpi", "channel_kpi", "plan_kpi", "retention_cohorts", "arr_cube", "approx_active_customers",
     "customer_monthly_mrr"],
)
def test_monthly_metrics_never_expand_periods_into_months(model, name):
    plan = _plan(getattr(model, name)())
    assert "sequence(trunc(start_date" not in plan


def test_salted_hot_keys_give_the_same_rows(spark):
    from revlens.operators.quality import subscriptions_quarantine
    from revlens.operators.skew import hot_key_join

    location = data_dir("odd")
    plain = jobs.revenue_model(spark, location, events=False)
    salted = jobs.RevenueModel(spark, plain.customers, plain.subscriptions, as_of=plain.as_of, hot_rows=3)
    a = sorted(map(tuple, plain.mrr_extension().collect()), key=repr)
    b = sorted(map(tuple, salted.mrr_extension().collect()), key=repr)
    assert a == b
    known = plain.customers.select("customer_id").distinct()
    for how in ("inner", "left", "left_semi", "left_anti"):
        x = plain.subscriptions.join(known, "customer_id", how)
        y = hot_key_join(plain.subscriptions, known, "customer_id", how, min_rows=3, rows_per_salt=2)
        assert sorted(map(tuple, x.collect()), key=repr) == sorted(map(tuple, y.select(*x.columns).collect()), key=repr), how
    assert subscriptions_quarantine(plain.subscriptions, plain.customers).count() > 0
