"""Tables that grow by closes, exports and releases, and KPIs computed from workbooks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.plans import history, jobs, releases
from revlens.plans.model import RevenueModel
from revlens.sources.tables import SUBSCRIPTIONS
from tests.conftest import data_dir
from tests.test_golden import APR, FEB, JAN, MAR, d, model, money
from tests.test_hand_worked_customers import export, same
from tests.xlsx_writer import workbook_bytes


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_export_history_keeps_changes_once(spark, scratch_dir):
    first = (1, 7, "pro", money(10), d("01-05"), None)
    ended = (*first[:5], d("03-09"))
    unnamed = (2, None, None, None, d("01-06"), None)
    exports = {JAN: [first, unnamed], FEB: [first, unnamed], MAR: [ended], APR: [ended, unnamed]}
    frames = {m: spark.createDataFrame(rows, SUBSCRIPTIONS) for m, rows in exports.items()}
    path = f"{scratch_dir}/history"
    for month in (JAN, FEB, FEB, MAR, APR, MAR):  # two are taken in again
        history.take_in(frames[month], month, path)
    versions = history.versions(frames[JAN], path)
    columns = [*SUBSCRIPTIONS.names, "valid_from", "valid_to"]
    assert bag(versions.select(*columns)) == Counter(
        [(*first, JAN, MAR), (*ended, MAR, None), (*unnamed, JAN, MAR), (*unnamed, APR, None)]
    )
    for month, rows in exports.items():
        known = versions.where(f"valid_from <= '{month}' and (valid_to is null or valid_to > '{month}')")
        assert bag(known.select(*SUBSCRIPTIONS.names)) == Counter(rows)


def test_exports_are_compared_with_the_history_without_shuffling(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([(i, i % 7, "pro", money(i), d("01-05"), None) for i in range(50)] * 2, SUBSCRIPTIONS)
    dealt = history.by_key(rows, 3).persist()
    plans, difference = [], history.difference

    def seen(*compared):
        found = difference(*compared)
        plans.append(found._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return found

    monkeypatch.setattr(history, "difference", seen)
    path = f"{scratch_dir}/it's new"
    for month, least, parts in ((JAN, 10, 3), (FEB, 0, 5), (MAR, 20, None)):  # the history keeps its first number of buckets
        history.take_in(dealt.where(F.col("subscription_id") >= least), month, path, parts=parts)
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans[1:])  # the first one fills the cache
    found = Counter((r.valid_from, r.valid_to) for r in history.versions(rows, path).collect())
    assert found == {(JAN, MAR): 10, (JAN, None): 30, (FEB, MAR): 10}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("history")]


def test_a_release_is_seen_whole_or_not_at_all(spark, model, monkeypatch):
    schema = "released"
    releases.publish_release(model, schema)
    june = bag(spark.table(f"{schema}.kpi"))
    assert june == bag(model.kpi())

    july = RevenueModel(spark, model.customers, model.subscriptions, model.events, as_of=dt.date(2024, 7, 31))
    fails = july.segment_kpi().withColumn("segment", F.expr("cast(raise_error('stopped halfway') as string)"))
    monkeypatch.setattr(july, "segment_kpi", lambda: fails)
    with pytest.raises(Exception, match="stopped halfway"):
        releases.publish_release(july, schema)
    assert bag(spark.table(f"{schema}.kpi")) == june and releases.releases(spark, schema).count() == 1

    monkeypatch.undo()
    for _ in range(2):
        releases.publish_release(july, schema)
    assert bag(spark.table(f"{schema}.kpi")) == bag(july.kpi()) != june
    assert bag(releases.read_release(spark, "kpi", model.as_of, schema)) == june
    report = releases.release_report(spark, list(model.PUBLISHED), schema).collect()
    assert {(r.release_date, r.name, r.rows, r.current) for r in report} == {
        (m.as_of, name, df.count(), m is july) for m in (model, july) for name, df in m.published().items()
    }
    assert len(report) == 30


def workbooks(spark, path, *sheets):
    content = [(f"{i}.xlsx", dt.datetime(2024, 1, 1), 1, workbook_bytes(s)) for i, s in enumerate(sheets)]
    files = spark.createDataFrame(content, "path string, modified_at timestamp_ntz, size_bytes long, content binary")
    files.write.parquet(f"{path}/workbook_files.parquet")


def test_kpis_from_workbooks_lose_single_cells_only(spark, scratch_dir):
    # Invented exports: the second names its columns otherwise, and single cells can't be read.
    workbooks(
        spark, scratch_dir,
        [
            ("Customers", [["Customer ID", "Signup Date", "CAC ($)"], [1, dt.date(2024, 1, 10), 600.004], [None, None, None]]),
            ("Subscriptions", [
                ["subscription_id", "customer_id", "price_mrr", "start_date", "end_date"],
                [1, 1, 100, "01/10/2024", "soon"], [2, 2, "50.005", "2024-01-15", "2024-02-29"], [3, 2, "n/a", "2024-02-30", None],
            ]),
        ],
        [("customers", [["CustomerID", "Signup Date UTC", "cac"], [2, dt.datetime(2024, 2, 3, 9, 30), "12 EUR"]])],
    )
    found = jobs.workbook_kpi(spark, scratch_dir, as_of="2024-03-31", schema="raw_kpi")
    same(
        found, "month_start arr new_customers cac_total arpu",
        [(JAN, money(1800.12), 1, money(600), 75.005), (FEB, money(1800.12), 1, None, 75.005), (MAR, money(1200), None, None, 100.0)],
    )
    assert spark.table("raw_kpi.subscriptions").schema["end_date"].dataType.simpleString() == "string"


def test_long_numbers_land_digit_by_digit(spark, scratch_dir):
    account = "12345678901234567890"
    workbooks(spark, scratch_dir, [("Accounts", [["account", "n"], [account, 1], ["7", 2], [None, None]])])
    report = jobs.workbook_landing(spark, scratch_dir, schema="raw_long").collect()
    assert [tuple(r) for r in report] == [("accounts", spark.table("raw_long.accounts").count(), 2, None)]
    assert {r.account for r in spark.table("raw_long.accounts").collect()} >= {account, "7"}


def test_spells_that_end_on_the_last_date_are_not_open(spark):
    last = dt.date(9999, 12, 31)
    subscriptions = [(1, 1, "a", money(1), d("01-05"), last), (2, 2, "a", money(1), d("01-05"), None)]
    same(
        export(spark, subscriptions).active_spells(), "customer_id spell_start spell_end periods",
        [(1, d("01-05"), last, 1), (2, d("01-05"), None, 1)],
    )


def test_revenue_equal_to_the_cost_pays_it_back(spark):
    found = export(
        spark, [(1, 1, "a", money(11.20), d("01-05"), None)], customers=[(1, d("01-05"), "SMB", "ads", money(8.96))]
    ).realized_payback()
    assert [(r.cohort_cac, r.payback_months) for r in found.collect()] == [(money(8.96), 0)]


def test_an_empty_feed_gives_no_events(spark, scratch_dir):
    location = data_dir("sf0.001")
    jobs.load_mrr_events(spark, location).where("false").write.parquet(f"{scratch_dir}/mrr_events.parquet")
    for job in (jobs.mrr_event_stream_landing, jobs.stream_mrr_change):
        assert job(spark, scratch_dir, run_dir=f"{scratch_dir}/{job.__name__}").collect() == []
