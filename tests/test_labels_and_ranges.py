"""Standard labels, customer sets and error ranges against plain Python versions of the same questions."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import customer_sets, labels, resampling
from revlens.plans import jobs
from revlens.plans.model import RevenueModel
from revlens.sources import tables
from revlens.sources.workbooks import slug
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_labels(texts: list[str]) -> dict[str, str]:
    counts, by_slug = Counter(texts), Counter(map(slug, texts))
    spelling = {s: min((-counts[t], t) for t in counts if slug(t) == s)[1] for s in by_slug}
    standard = [s for s in by_slug if s and by_slug[s] * 100 >= len(texts)]

    def led(s: str) -> str:
        begun = [x for x in standard if s.startswith(x + "_")]
        near = [(d, -by_slug[x], x) for x in standard if (d := edits(x, s)) <= 2]
        if not s or not (begun or near):
            return "other"
        if s in standard:
            return spelling[s]
        return spelling[max(begun, key=len) if begun else min(near)[2]]

    return {t: led(slug(t)) for t in counts}


def test_labels_match_a_plain_version(spark):
    made_up = (
        ["paid"] * 60 + ["Paid Social"] * 40 + ["paid_social "] * 40 + ["ab"] * 5 + ["abcd"] * 5 + ["SMB"] * 9 + ["smb"] * 9
        + ["paid social utm 1", "paid-x", "pald", "abc", "Şmb", "smbxyz", "  ", "%%", "", "unknown", "a" * 5000]
    )
    values = labels.spellings(spark.createDataFrame([(t,) for t in [*made_up, None, None]], "plan string"), "plan")
    found = {r.value: r.standard_value for r in labels.standard_labels(values).collect()}
    assert found == plain_labels(made_up)
    assert found["abc"] == "ab" and found["paid social utm 1"] == "Paid Social" and found["  "] == "other"
    assert labels.standard_labels(values.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_tables_are_rewritten_with_standard_labels(spark, scale):
    location = data_dir(scale)
    found = {(r.column_name, r.value): (r.standard_value, r.rows) for r in jobs.standard_labels(spark, location).collect()}
    for name, load, columns in (
        ("customers", tables.load_customers, ["segment", "acquisition_channel"]),
        ("subscriptions", tables.load_subscriptions, ["plan"]),
    ):
        before = [r.asDict() for r in load(spark, location).collect()]
        for column in columns:
            texts = [r[column] for r in before if r[column] is not None]
            expected = {(column, t): (s, texts.count(t)) for t, s in plain_labels(texts).items()}
            assert expected == {k: v for k, v in found.items() if k[0] == column}
            for r in before:
                r[column] = r[column] and found[column, r[column]][0]
        after = [r.asDict() for r in spark.table(f"clean.{name}_standard").collect()]
        assert sorted(map(repr, after)) == sorted(map(repr, before))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_small_customer_sets_are_exact(spark, scale):
    location = data_dir(scale)
    model = jobs.revenue_model(spark, location, events=False)
    segment = {r.customer_id: r.segment for r in model.customer_dimension().collect()}
    active: dict[tuple, set] = {}
    for r in model.customer_monthly_mrr().collect():
        active.setdefault((segment.get(r.customer_id), r.month_start), set()).add(r.customer_id)
    expected = {
        (s, m, n): (len(a & b), len(a - b), len(b - a))
        for (s, m), a in active.items() for (t, n), b in active.items() if s == t and m < n
    }
    found = jobs.customer_set_overlap(spark, location).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_large_customer_sets_stay_close_and_parts_merge(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    spans = spark.range(150_000).selectExpr(
        "id AS customer_id",
        "IF(id < 100000, DATE'2024-01-01', DATE'2024-02-01') AS first_month",
        "IF(id < 50000, DATE'2024-01-01', DATE'2024-02-01') AS last_month",
    )
    nobody = spark.createDataFrame([], "customer_id bigint, segment string")
    parts = [customer_sets.summaries(spans.where(part), nobody) for part in ("id % 3 = 0", "id % 3 > 0", "id % 2 = 0")]
    whole = customer_sets.merged(parts[0].unionAll(parts[1]).unionAll(parts[2]))
    (row,) = customer_sets.overlaps(whole).collect()
    assert tuple(row[:3]) == (None, first, second)
    assert all(abs(x - 50_000) < 0.03 * 150_000 for x in row[3:])


def test_ranges_hold_the_middle_of_all_possible_draws(spark):
    """Five customers have 3125 equally likely draws; the range is held against all of them."""
    day = dt.date
    prices = {1: 10, 2: 20, 3: 40, 4: 80, 5: 160}
    ends = {2: day(2024, 2, 10)}
    customers = spark.createDataFrame(
        [(c, day(2024, 1, 5), None, None, None) for c in prices],
        "customer_id bigint, signup_date date, segment string, acquisition_channel string, cac decimal(18,2)",
    )
    subscriptions = spark.createDataFrame(
        [(c, c, "pro", Decimal(p), day(2024, 1, 5), ends.get(c)) for c, p in prices.items()]
        + [(9, None, "pro", Decimal(7), day(2024, 1, 5), None)],
        "subscription_id bigint, customer_id bigint, plan string, price_mrr decimal(18,2), start_date date, end_date date",
    )
    events = spark.createDataFrame(
        [(1, 2, 2, day(2024, 2, 11), "churn", Decimal(-20), None), (2, 3, 3, day(2024, 2, 3), "upgrade", Decimal(5), None)],
        "event_id bigint, subscription_id bigint, customer_id bigint, event_date date, event_type string, "
        "delta_mrr decimal(18,2), recorded_at timestamp_ntz",
    )
    model = RevenueModel(spark, customers, subscriptions, events, as_of=day(2024, 2, 29))
    rows = {(r.month_start.month, r.metric): r for r in model.kpi_error_ranges().collect()}
    assert len(rows) == 6
    possible: dict[tuple, list] = {k: [] for k in rows}
    for draw in itertools.product(prices, repeat=5):
        before = 7 + sum(prices[c] for c in draw)
        staying = [c for c in draw if c != 2]
        churn, growth = 20 * draw.count(2), 5 * draw.count(3)
        possible[1, "nrr"].append(0.0)
        possible[1, "arpu"].append(before / 5)
        possible[1, "ltv"].append(before / 5 * 0.8 * 60)
        possible[2, "nrr"].append((before - churn + growth) / before)
        if staying:
            arpu = (7 + sum(prices[c] for c in staying)) / len(staying)
            possible[2, "arpu"].append(arpu)
            possible[2, "ltv"].append(arpu * 0.8 * before / churn if churn else arpu * 0.8 * 60)
    for key, values in possible.items():
        r, n = rows[key], len(values)
        slack = 1e-9 * abs(r.high)
        assert sum(v < r.low - slack for v in values) <= 0.06 * n
        assert sum(v <= r.low + slack for v in values) >= 0.005 * n
        assert sum(v > r.high + slack for v in values) <= 0.06 * n
        assert sum(v >= r.high - slack for v in values) >= 0.005 * n
    shuffled = [df.orderBy(df.columns[0], ascending=False).repartition(3) for df in (customers, subscriptions, events)]
    again = RevenueModel(spark, *shuffled, as_of=day(2024, 2, 29)).kpi_error_ranges().collect()
    assert {(r.month_start.month, r.metric): r for r in again} == rows


def test_every_draw_takes_all_picks():
    sizes = np.random.default_rng(1).integers(0, 5, 64)
    picks = sum(resampling.block_picks(sizes, b, 200, 7) for b in range(64))
    assert (picks == sizes.sum()).all()
    known = [b for b in range(64) if sizes[b]]
    drawn = np.concatenate([resampling.times_drawn(sizes, b, sizes[b], 2000, 7) for b in known], axis=1)
    assert (drawn.sum(axis=1) == sizes.sum()).all()
    assert abs(drawn.var(axis=0).mean() - (1 - 1 / sizes.sum())) < 0.05


def test_more_customers_are_drawn_in_more_tasks(spark, monkeypatch):
    ids = spark.range(5000).withColumnRenamed("id", "customer_id")
    month = F.lit("2024-01-01").cast("date").alias("month_start")
    amounts = ids.select("customer_id", month, *[F.lit(1).cast("bigint").alias(c) for c in resampling.AMOUNTS])
    spine = spark.range(1).select(month)
    few = resampling.drawn_totals(amounts, ids, spine, draws=20)
    monkeypatch.setattr(resampling, "TASK_CUSTOMERS", 700)
    many = resampling.drawn_totals(amounts, ids, spine, draws=20)
    tasks = [re.findall(r"hashpartitioning\(block\S*, (\d+)\)", df._jdf.queryExecution().executedPlan().toString()) for df in (few, many)]
    assert tasks == [[str(spark.sparkContext.defaultParallelism)], ["8"]]
    assert sorted(few.collect()) == sorted(many.collect()) and {r.mrr for r in many.collect()} == {5000}
