"""Where a resuming stream keeps its progress when source files may be rewritten in place.

Spark's file source knows files by path only and never reads a path twice. The versions of the files are therefore
kept beside the progress, and a rewritten file starts a new folder of progress and results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.streaming.events import table_exists


def file_versions(spark: SparkSession, source: str) -> DataFrame:
    """(path, modified, length) of the Parquet files that match ``source``; their content is not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source)
    return files.select("path", F.col("modificationTime").alias("modified"), "length")


def current_dir(spark: SparkSession, source: str, base: str) -> str:
    """The folder under ``base`` for the files of ``source``: that of the last run unless one of its files has changed.

    Files that are new since the last run keep the folder, and so do files that are gone.
    """
    versions = f"{base}/versions"
    now = file_versions(spark, source)
    run = 0
    if table_exists(spark, versions):
        known = spark.read.parquet(versions)
        run = known.agg(F.max("run")).first()[0] or 0
        known = known.where(F.col("run") == run).select("path", F.struct("modified", "length").alias("version"))
        if now.join(known, "path").where(F.struct("modified", "length") != F.col("version")).isEmpty():
            now = now.join(known, "path", "left_anti")
        else:
            run += 1
    now = now.withColumn("run", F.lit(run)).coalesce(1)
    if not now.isEmpty():
        now.write.mode("append").parquet(versions)
    return f"{base}/{run}"
