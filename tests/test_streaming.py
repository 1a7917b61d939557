"""Streaming jobs: exactly-once landing across restarts, live movement totals, workbook folders."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from revlens.operators.events import mrr_events_dedup
from revlens.functions.movements import movement_sums
from revlens.plans import jobs
from revlens.sources import tables
from revlens.streaming import events as stream
from revlens.streaming.workbooks import land_workbook_stream, landed_sheet_rows
from tests.conftest import data_dir
from tests.xlsx_writer import workbook_bytes


def _write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_{name}"))
    part = [f for f in os.listdir(os.path.join(folder, f"_{name}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"_{name}", part), os.path.join(folder, f"{name}.parquet"))


def _feed_in_parts(spark, scratch):
    events = tables.load_mrr_events(spark, data_dir("sf0.001"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    first = events.where(F.pmod(F.col("event_id"), F.lit(3)) != 0)
    second = events.where(F.pmod(F.col("event_id"), F.lit(3)) == 0)
    # the second part also redelivers a slice of events already sent in the first
    redelivered = first.where(F.pmod(F.col("event_id"), F.lit(5)) == 0)
    return events, feed, first, second.unionByName(redelivered)


def test_event_landing_survives_a_restart_without_loss_or_duplicates(spark, scratch_dir):
    events, feed, first, second = _feed_in_parts(spark, scratch_dir)
    target, checkpoint = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "ck")
    _write_part(first, feed, "part1")
    stream.land_event_stream(spark, feed, target, checkpoint).awaitTermination()
    _write_part(second, feed, "part2")
    stream.land_event_stream(spark, feed, target, checkpoint).awaitTermination()
    landed = stream.landed_events(spark, target)
    assert landed.count() == landed.select("event_id").distinct().count()
    expected = mrr_events_dedup(events)
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_event_landing_replayed_batch_adds_nothing(spark, scratch_dir):
    events, feed, first, _ = _feed_in_parts(spark, scratch_dir)
    _write_part(first, feed, "part1")
    target = os.path.join(scratch_dir, "landed")
    stream.land_event_stream(spark, feed, target, os.path.join(scratch_dir, "ck1")).awaitTermination()
    # a fresh checkpoint replays the same files, as after a lost commit
    stream.land_event_stream(spark, feed, target, os.path.join(scratch_dir, "ck2")).awaitTermination()
    landed = stream.landed_events(spark, target)
    assert landed.count() == first.select("event_id").distinct().count()


def test_movement_totals_count_each_event_once_and_take_late_events(spark, scratch_dir):
    events, feed, first, second = _feed_in_parts(spark, scratch_dir)
    target, checkpoint = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ck")
    _write_part(first, feed, "part1")
    stream.stream_movement_totals(spark, feed, target, checkpoint).awaitTermination()
    _write_part(second, feed, "part2")
    stream.stream_movement_totals(spark, feed, target, checkpoint).awaitTermination()
    got = stream.movement_totals(spark, target)
    expected = (
        mrr_events_dedup(events)
        .where(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("month_start"))
        .agg(*movement_sums())
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_workbook_folder_lands_each_file_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "drop")
    os.makedirs(folder)
    target, checkpoint = os.path.join(scratch_dir, "sheets"), os.path.join(scratch_dir, "ck")
    with open(os.path.join(folder, "a.xlsx"), "wb") as f:
        f.write(workbook_bytes([("Customers", [["id"], [1], [2]])]))
    land_workbook_stream(spark, folder, target, checkpoint).awaitTermination()
    with open(os.path.join(folder, "b.xlsx"), "wb") as f:
        f.write(workbook_bytes([("Customers", [["id"], [3]])]))
    land_workbook_stream(spark, folder, target, checkpoint).awaitTermination()
    rows = landed_sheet_rows(spark, target)
    assert rows.count() == 5
    assert rows.select("path").distinct().count() == 2


def test_feed_jobs_read_any_layout_and_resume(spark, scratch_dir):
    events = tables.load_mrr_events(spark, data_dir("sf0.001")).where("event_date >= '2025-10-01'")
    folder, single = os.path.join(scratch_dir, "folder"), os.path.join(scratch_dir, "single")
    events.repartition(3).write.parquet(os.path.join(folder, "mrr_events.parquet"))
    os.makedirs(single)
    _write_part(events, single, "mrr_events")
    for job in (jobs.mrr_event_stream_landing, jobs.stream_mrr_change):
        results = [sorted(map(repr, job(spark, place).collect())) for place in (folder, single, folder)]
        assert results[0] and results[1] == results[0]
        assert results[2] == results[0]
    mrr_events_dedup(events).limit(50).withColumn("event_id", F.col("event_id") + 10**15).write.mode("append").parquet(
        os.path.join(folder, "mrr_events.parquet")
    )
    assert jobs.mrr_event_stream_landing(spark, folder).count() == mrr_events_dedup(events).count() + 50


def test_workbook_table_lands_each_file_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "workbook_files.parquet")
    for name, rows in (("a", [["id"], [1], [2]]), ("b", [["id"], [3]])):
        content = bytearray(workbook_bytes([("Customers", rows)]))
        spark.createDataFrame([(f"{name}.xlsx", content)], "path string, content binary").write.mode("append").parquet(path)
        landed = jobs.workbook_stream_landing(spark, scratch_dir)
    assert landed.count() == 5 and landed.select("path").distinct().count() == 2


def test_rewritten_exports_are_read_again(spark, scratch_dir):
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "mrr_events.parquet"))
    for n in (40, 70):
        pq.write_table(events.orderBy("event_id").limit(n).toArrow(), f"{scratch_dir}/mrr_events.parquet")
        book = workbook_bytes([("plans", [["name"], *[["x"]] * n])])
        files = spark.createDataFrame([("book.xlsx", bytearray(book))], "path string, content binary")
        pq.write_table(files.toArrow(), f"{scratch_dir}/workbook_files.parquet")
        expected = mrr_events_dedup(tables.load_mrr_events(spark, scratch_dir))
        for _ in range(2):
            assert jobs.mrr_event_stream_landing(spark, scratch_dir).count() == expected.count()
            assert jobs.workbook_stream_landing(spark, scratch_dir).count() == n + 1
            totals = jobs.stream_mrr_change(spark, scratch_dir).agg(F.sum("new_mrr")).first()
            assert totals == expected.agg(*movement_sums()).select("new_mrr").first()
