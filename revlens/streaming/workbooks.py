"""Landing workbook files as they arrive in a folder.

The file source remembers which files it has handed out in its checkpoint, so
each workbook is decoded once even across restarts. Decoded rows are appended
to a Parquet table of sheet rows; a replayed batch finds its paths already
landed and adds nothing. The typed tables can be rebuilt from that table at
any time with :func:`revlens.sources.landing.land_tables`-style jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revlens.sources.workbooks import decode_workbooks
from revlens.streaming.events import table_exists

# The columns Spark's binary file source produces.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def land_workbook_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start decoding every ``.xlsx`` arriving under ``folder`` into the sheet-row table ``target``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _land_files(spark, reader.load(folder), target, checkpoint, available_now)


def land_workbook_table_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start decoding the workbooks in the Parquet files of ``source`` (path, content) as these files arrive."""
    reader = spark.readStream.schema("path string, content binary").option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _land_files(spark, reader.parquet(source), target, checkpoint, available_now)


def _land_files(
    spark: SparkSession, files: DataFrame, target: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    def land(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.select("path", "content")
        if table_exists(spark, target):
            fresh = fresh.join(spark.read.parquet(target).select("path").distinct(), "path", "left_anti")
        decode_workbooks(fresh).write.mode("append").parquet(target)

    query = files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def landed_sheet_rows(spark: SparkSession, target: str) -> DataFrame:
    """The landed sheet rows: path, sheet, row_no, cells."""
    return spark.read.parquet(target).select("path", "sheet", "row_no", "cells")
