"""Landed workbook tables as the typed inputs of the revenue metrics.

A landed column has the type that suits all of its cells, so one bad value turns a date column into text. Here each cell
is read by itself: a bad value costs that cell and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources import workbooks as wb

#: Columns that some workbooks call otherwise: the table's column, and the one that stands in where it is NULL.
STAND_INS = {"customer_id": "customerid", "signup_date": "signup_date_utc"}


def read_cell(cell: Column, held: T.DataType, wanted: T.DataType) -> Column:
    """``cell``, landed as type ``held``, as type ``wanted``; NULL if it can't be read so.

    Dates lose their time of day; amounts are rounded to cents, halves away from zero.
    """
    if isinstance(wanted, (T.DateType, T.TimestampNTZType)):
        if isinstance(held, T.TimestampNTZType):
            return cell.cast(wanted)
        return wb.parse_date_text(cell).cast(wanted) if isinstance(held, T.StringType) else F.lit(None).cast(wanted)
    text = cell.cast("string")
    if isinstance(wanted, T.LongType):
        return wb.whole_number(text)
    if isinstance(wanted, T.DecimalType):
        return F.round(wb.number(text), wanted.scale).try_cast(wanted)
    return text


def typed_export(landed: DataFrame, schema: T.StructType, stand_ins: dict[str, str] | None = None) -> DataFrame:
    """``landed`` with the columns of ``schema``, found by name. Missing columns are NULL."""
    held = {f.name: f.dataType for f in landed.schema}

    def column(field: T.StructField) -> Column:
        names = [field.name, (stand_ins or {}).get(field.name)]
        found = [read_cell(F.col(n), held[n], field.dataType) for n in names if n in held]
        return F.coalesce(*found, F.lit(None).cast(field.dataType)).alias(field.name)

    return landed.select(*[column(f) for f in schema])


def landed_export(spark: SparkSession, report: DataFrame, schema: str, table: str, columns: T.StructType) -> DataFrame:
    """Table ``table`` of a landing with that ``report``, typed; empty if no sheet gave it."""
    if report.where(F.col("table_name") == table).isEmpty():
        return spark.createDataFrame([], columns)
    return typed_export(spark.table(f"`{schema}`.`{table}`"), columns, STAND_INS if table == "customers" else None)
