"""Streaming jobs over the MRR event feed.

* :func:`land_event_stream` lands the feed into a Parquet table partitioned
  by event month, dropping redelivered event ids, also across restarts.
* :func:`stream_movement_totals` keeps monthly movement totals current,
  counting each event id once and updating a month when a late event arrives.

Both keep their progress in a checkpoint folder, so a stopped job resumes
where it left off. Input files may arrive in any order and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from revlens.functions.movements import movement_sums
from revlens.sources.tables import MRR_EVENTS, stored_rows

MOVEMENT_TOTALS = (
    "month_start date, new_mrr decimal(38,2), expansion_mrr decimal(38,2), contraction_mrr decimal(38,2), churn_mrr decimal(38,2)"
)


def _event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(MRR_EVENTS).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (a first batch may not have written one yet)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _land(batch: DataFrame, target: str, rows_per_file: int) -> list:
    """Append the events of a batch that ``target`` lacks; returns the months of the batch's events."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["event_id"]).withColumn("event_month", F.trunc("event_date", "month"))
    counts = {r["event_month"]: r["count"] for r in rows.groupBy("event_month").count().collect()}
    if table_exists(spark, target):
        landed = spark.read.parquet(target).where(in_months("event_month", list(counts))).select("event_id")
        rows = rows.join(landed, "event_id", "left_anti")
    # As many files for a month as its events need, rather than one per task and month.
    files = F.lit(1)
    for month, n in counts.items():
        if n > rows_per_file:
            files = F.when(F.col("event_month").eqNullSafe(F.lit(month)), -(-n // rows_per_file)).otherwise(files)
    spread = F.pmod(F.xxhash64("event_id"), files)
    rows.repartition("event_month", spread).write.mode("append").partitionBy("event_month").parquet(target)
    return list(counts)


def in_months(column: str, months: list) -> Column:
    """Whether ``column`` is one of ``months``, which may hold None."""
    known = F.coalesce(F.col(column).isin([m for m in months if m is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in months else known


def land_event_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    rows_per_file: int = 1_000_000,
) -> StreamingQuery:
    """Start landing the Parquet files of ``source`` into ``target`` (Parquet, partitioned by ``event_month``).

    ``source`` is a folder or a pattern that matches files or folders. Each
    micro-batch keeps one row per event id, drops ids already landed
    (looking only at the month partitions the batch touches) and appends.
    A batch replayed after a failure finds its own rows and adds nothing, so
    every event id lands exactly once. Bound the batch size with
    ``max_files_per_trigger`` when replaying a large backlog.
    """

    def land(batch: DataFrame, epoch_id: int) -> None:
        _land(batch, target, rows_per_file)

    query = (
        _event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def landed_events(spark: SparkSession, target: str) -> DataFrame:
    """The landed events: one row per event id with the feed's columns."""
    return stored_rows(spark, target, MRR_EVENTS)


def stream_movement_totals(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    rows_per_file: int = 1_000_000,
) -> StreamingQuery:
    """Keep monthly new, expansion, contraction and churn MRR of the feed in ``source`` current under ``target``.

    Each micro-batch lands its new events in ``target/events``, as
    :func:`land_event_stream` does, then sums up again the months it touched
    and replaces only these in ``target/totals``. An id counts once however
    often it is redelivered, and nothing is held in a state store. Every month
    appears, back-dated ones included.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        months = [m for m in _land(batch, f"{target}/events", rows_per_file) if m is not None]
        if not months:
            return
        events = batch.sparkSession.read.parquet(f"{target}/events").where(in_months("event_month", months))
        totals = events.groupBy(F.col("event_month").alias("month_start")).agg(*movement_sums())
        writer = totals.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month_start").parquet(f"{target}/totals")

    query = (
        _event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def movement_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current monthly movement totals written by :func:`stream_movement_totals`; none if no event has a date."""
    return stored_rows(spark, f"{target}/totals", MOVEMENT_TOTALS)
