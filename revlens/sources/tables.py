"""Typed loads of the three raw input tables.

Each loader reads a table, checks that every declared column exists with a
type that can be cast to the declared one, and casts. Rows are never
filtered, deduplicated or trimmed here: cleaning is a separate, explicit step
(:mod:`revlens.operators.quality`), so every metric sees the export as it is.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import work_dir

Stored = TypeVar("Stored")

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("segment", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("cac", T.DecimalType(18, 2)),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan", T.StringType()),
        T.StructField("price_mrr", T.DecimalType(18, 2)),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

MRR_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("delta_mrr", T.DecimalType(18, 2)),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {"customers": CUSTOMERS, "subscriptions": SUBSCRIPTIONS, "mrr_events": MRR_EVENTS}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_DATELIKE = (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it in an uncastable type."""


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target or isinstance(source, T.NullType):
        return True
    if isinstance(target, (T.LongType, T.DecimalType)):
        return isinstance(source, _NUMERIC + (T.StringType,))
    if isinstance(target, (T.DateType, T.TimestampNTZType)):
        return isinstance(source, _DATELIKE)
    if isinstance(target, T.StringType):
        return not isinstance(source, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` cast to ``schema``.

    Raises :class:`SchemaMismatch` naming every missing or uncastable column.
    Extra columns are dropped; rows are untouched.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in fields:
            problems.append(f"{f.name}: missing")
        elif not _castable(fields[f.name], f.dataType):
            problems.append(f"{f.name}: {fields[f.name].simpleString()} cannot become {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(
        [
            (F.col(f.name) if fields[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under a folder of Parquet tables."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``name`` from a Parquet folder, or from the catalog when ``location`` is ``catalog:<db>``."""
    if location.startswith("catalog:"):
        db = location.split(":", 1)[1]
        return spark.table(f"{db}.{name}" if db else name)
    return spark.read.parquet(table_path(location, name))


def load_customers(spark: SparkSession, location: str) -> DataFrame:
    """Every customers row, typed: customer_id, signup_date, segment, acquisition_channel, cac."""
    return conform(read_table(spark, location, "customers"), CUSTOMERS, "customers")


def load_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    """Every subscriptions row, typed; ``end_date`` is inclusive and NULL while open."""
    return conform(read_table(spark, location, "subscriptions"), SUBSCRIPTIONS, "subscriptions")


def load_mrr_events(spark: SparkSession, location: str) -> DataFrame:
    """Every MRR event row, typed; ``delta_mrr`` is signed."""
    return conform(read_table(spark, location, "mrr_events"), MRR_EVENTS, "mrr_events")


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The columns of ``schema`` of the Parquet rows stored at ``path``; no rows if nothing was stored yet."""
    none = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*none.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


def in_free_folder(spark: SparkSession, table: str, store: Callable[[dict[str, str]], Stored]) -> Stored:
    """``store`` catalog table ``table`` with the given writer options, and return what ``store`` returns.

    A catalog that ends with its session forgets its tables, whose files stay in the warehouse. Where such files lie in
    the place of a new table, it gets a new folder; they are left alone.
    """
    try:
        return store({})
    except SparkRuntimeException as taken:
        if taken.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        return store({"path": work_dir(spark, table.replace("`", ""))})
