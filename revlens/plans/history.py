"""A stored history of successive exports, in which unchanged rows are kept once.

The history is a folder of changes, one partition per export: the rows that an export shows for the first time or
differently, and marks for those that it no longer shows. An export is compared with the latest change of each row in the
partitions before its own, so taking it in again writes the same partition again.

Changes are stored in buckets by key, as many in every partition. The history is thus read where it is compared, and only
the export is shuffled; not even that if it comes from rows that :func:`by_key` dealt into the same number of parts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from revlens.operators.intervals import tasks_for
from revlens.sources.tables import stored_rows


def changes_schema(like: DataFrame) -> StructType:
    return StructType([*like.schema.fields, StructField("gone", BooleanType()), StructField("valid_from", DateType())])


def changes(like: DataFrame, path: str) -> DataFrame:
    """All changes stored at ``path``, of exports with the columns of ``like``."""
    return stored_rows(like.sparkSession, path, changes_schema(like))


def by_key(rows: DataFrame, parts: int, key: str = "subscription_id") -> DataFrame:
    """``rows`` without copies, dealt by ``key`` into ``parts`` and sorted, as comparing them with a history takes them."""
    return rows.repartition(parts, key).distinct().sortWithinPartitions(key)


def parts_of(path: str, export: DataFrame, parts: int | None) -> int:
    """The buckets per partition of the history at ``path``. A new history gets ``parts``, or as many as ``export`` needs."""
    spark = export.sparkSession
    stored = stored_rows(spark, f"{path}/_parts", "parts int").head()
    if stored is None:
        stored = (parts or tasks_for(export),)
        spark.createDataFrame([stored], "parts int").coalesce(1).write.mode("overwrite").parquet(f"{path}/_parts")
    return stored[0]


def difference(export: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    """The rows of ``export`` that are new or other than their latest change in ``earlier``, and marks for those gone."""
    row = F.struct(*[c for c in export.columns if c != key])
    known = earlier.groupBy(key).agg(F.max_by(F.when(~F.col("gone"), row), "valid_from").alias("known"))
    now = export.select(key, row.alias("now"))
    compared = known.where("known is not null").join(now, key, "full").where(~F.col("known").eqNullSafe(F.col("now")))
    return compared.select(
        *[F.col(key) if c == key else F.col(f"now.{c}").alias(c) for c in export.columns], F.col("now").isNull().alias("gone")
    )


def take_in(export: DataFrame, month: dt.date, path: str, key: str = "subscription_id", parts: int | None = None) -> None:
    """Compare the ``export`` of ``month`` with the history at ``path`` and store what changed.

    ``key`` is unique in an export. Exports are taken in by month; a stop between two loses nothing. ``parts`` is the number
    of buckets of a history that begins with this export. Only catalog tables have buckets, so the catalog names the
    history while this runs.
    """
    spark = export.sparkSession
    parts = parts_of(path, export, parts)
    stored, added = (f"{name}_{uuid.uuid4().hex}" for name in ("history", "history_changes"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes_schema(export))
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {stored} ({columns}) USING parquet PARTITIONED BY (valid_from) "
        f"CLUSTERED BY (`{key}`) INTO {parts} BUCKETS LOCATION '{location}'"
    )
    try:
        spark.catalog.recoverPartitions(stored)
        earlier = spark.table(stored).where(F.col("valid_from") < F.lit(month))
        changed = difference(export, earlier, key)
        writer = changed.write.mode("overwrite").format("parquet").bucketBy(parts, key)
        writer.saveAsTable(added, path=f"{path}/valid_from={month.isoformat()}")
    finally:
        for table in (stored, added):  # the files stay: the catalog doesn't own them
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def versions(like: DataFrame, path: str, key: str = "subscription_id") -> DataFrame:
    """Every version of every row, valid from ``valid_from`` up to ``valid_to`` (NULL: still), both months of exports.

    The versions with valid_from <= m and valid_to NULL or > m are exactly the export of month m. ``like`` has the columns
    of an export.
    """
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return changes(like, path).withColumn("valid_to", until).where("not gone").drop("gone")
