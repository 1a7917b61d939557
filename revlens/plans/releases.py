"""Releases: all metric results of one date, which readers see whole or not at all.

Every result has one table, in which each publication is a partition of its own that never changes. A log says which
publication belongs to which release date. A release becomes current by one appended log row, after all of its results
are stored; until then, and if the run stops, readers stay with the release before. Views named after the results show
the current release.

Publishing a date again adds a publication and a log row; the last one counts for its date.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.plans.model import RevenueModel
from revlens.sources.tables import in_free_folder

LOG = "release_log"


def results_table(schema: str, name: str) -> str:
    return f"`{schema}`.`{name}_publications`"


def append(rows: DataFrame, table: str, *partitions: str) -> None:
    writer = rows.write.mode("append").format("parquet").partitionBy(*partitions)
    in_free_folder(rows.sparkSession, table, lambda o: writer.saveAsTable(table, **o))


def publish_release(model: RevenueModel, schema: str = "releases") -> None:
    """Store all results of ``model`` and then make them the current release, for its as-of date."""
    spark = model.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    publication = uuid.uuid4().hex
    results = model.published()
    for name, df in results.items():
        rows = df.withColumn("publication", F.lit(publication))
        append(rows, results_table(schema, name), "publication")
    entry = spark.range(1).select(
        F.lit(time.time_ns()).alias("logged"), F.lit(model.as_of).alias("release_date"), F.lit(publication).alias("publication")
    )
    append(entry, f"`{schema}`.{LOG}")
    for name, df in results.items():
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS SELECT {columns} FROM {results_table(schema, name)} "
            f"WHERE publication = (SELECT max_by(publication, logged) FROM `{schema}`.{LOG})"
        )


def releases(spark: SparkSession, schema: str = "releases") -> DataFrame:
    """Each release date with its ``publication`` and whether it is ``current``, the last one published."""
    log = spark.table(f"`{schema}`.{LOG}")
    latest = Window.orderBy(F.desc("logged"))  # one row per date
    return (
        log.groupBy("release_date")
        .agg(F.max_by("publication", "logged").alias("publication"), F.max("logged").alias("logged"))
        .select("release_date", "publication", (F.row_number().over(latest) == 1).alias("current"))
    )


def read_release(spark: SparkSession, name: str, release_date, schema: str = "releases") -> DataFrame:
    """Result ``name`` as it was released for ``release_date``."""
    known = releases(spark, schema).where(F.col("release_date") == F.lit(release_date)).select("publication")
    rows = spark.table(results_table(schema, name))
    return rows.join(F.broadcast(known), "publication", "left_semi").drop("publication")


def release_report(spark: SparkSession, names: list[str], schema: str = "releases") -> DataFrame:
    """The stored rows of every release and result: release_date, name, rows, current."""
    counts = None
    for name in names:
        own = spark.table(results_table(schema, name)).groupBy("publication").agg(F.count("*").alias("rows"))
        own = own.withColumn("name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    named = releases(spark, schema).withColumn("name", F.explode(F.array(*map(F.lit, names))))
    return named.join(counts, ["publication", "name"], "left").select(
        "release_date", "name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "current"
    )
