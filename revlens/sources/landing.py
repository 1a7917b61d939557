"""Landing decoded workbooks as typed tables: in the catalog or in a relational database over JDBC.

The plan (table names, columns and types) is decided by Spark aggregates
over all sheets; only that small plan, one row per landed column, reaches
the driver. Each table is then written by its own Spark job. A failed table
does not stop the others; the per-table report says what happened.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources import workbooks as wb
from revlens.sources.tables import in_free_folder

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


class LandingFailed(RuntimeError):
    """At least one table failed to land; ``report`` lists every table."""

    def __init__(self, report: list[tuple]) -> None:
        failed = [r for r in report if r[3] is not None]
        super().__init__(f"{len(failed)} of {len(report)} tables failed: " + "; ".join(f"{r[0]}: {r[3]}" for r in failed))
        self.report = report


@dataclass
class LandedTable:
    name: str
    columns: list[tuple[str, str]] = field(default_factory=list)


@dataclass
class LandingPlan:
    decoded: DataFrame
    sheets: DataFrame
    tables: list[LandedTable]

    def frame(self, table: LandedTable) -> DataFrame:
        """The typed rows of one landed table, every data row kept (blank ones too)."""
        sheets = self.sheets.where(F.col("table_name") == table.name).select("path", "sheet_index", "names")
        rows = self.decoded.where(F.col("row_no") > 1).join(sheets, ["path", "sheet_index"], "inner")
        mapped = rows.select(F.map_from_arrays("names", "cells").alias("m"))
        return mapped.select([wb.typed_value(F.col("m")[name], dtype).alias(name) for name, dtype in table.columns])

    def release(self) -> None:
        self.decoded.unpersist()


def plan_landing(files: DataFrame, rename: Mapping[str, str] | None = None) -> LandingPlan:
    """Decode all workbooks once and decide the landed tables, their columns and types.

    Fails with :class:`revlens.sources.workbooks.NoSheetWithData` when no
    sheet holds data.
    """
    decoded = wb.decode_workbooks(files).persist(StorageLevel.MEMORY_AND_DISK)
    sheets = wb.landed_sheets(decoded, rename)
    profile = wb.column_profiles(decoded, rename)
    tables: dict[str, LandedTable] = {}
    for r in profile.orderBy("table_name", "position").collect():
        t = tables.setdefault(r["table_name"], LandedTable(r["table_name"]))
        t.columns.append((r["column_name"], r["data_type"]))
    if not tables:
        decoded.unpersist()
        raise wb.NoSheetWithData("no sheet of any workbook holds data below its header row")
    return LandingPlan(decoded, sheets, list(tables.values()))


def count_written(rows: DataFrame, write: Callable[[DataFrameWriter], None]) -> int:
    """``write`` the rows; returns how many went by."""
    seen = Observation()
    write(rows.observe(seen, F.count(F.lit(1)).alias("rows")).write)
    return seen.get["rows"]


def land_tables(
    spark: SparkSession,
    files: DataFrame,
    schema: str = "raw",
    rename: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    raise_on_error: bool = True,
) -> DataFrame:
    """Land every non-empty sheet as a catalog table ``<schema>.<table>``; return the per-table report.

    Creates the schema if missing, replaces each table (or appends with
    ``mode="append"``), tries every table, then raises :class:`LandingFailed`
    with the full report if any failed.
    """
    plan = plan_landing(files, rename)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    report = []
    try:
        for table in plan.tables:
            try:
                name = f"`{schema}`.`{table.name}`"

                def store(options: dict[str, str], rows: DataFrame = plan.frame(table), name: str = name) -> int:
                    return count_written(rows, lambda w: w.mode(mode).format("parquet").saveAsTable(name, **options))

                report.append((table.name, in_free_folder(spark, name, store), len(table.columns), None))
            except Exception as exc:  # every table is tried; the failure goes into the report
                report.append((table.name, 0, len(table.columns), f"{type(exc).__name__}: {exc}"))
    finally:
        plan.release()
    if raise_on_error and any(r[3] is not None for r in report):
        raise LandingFailed(report)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def create_schema(spark: SparkSession, url: str, properties: Mapping[str, str], schema: str) -> None:
    """Create ``schema`` in the database at ``url`` unless it exists, through Spark's catalog for JDBC."""
    catalog = f"landing_{uuid.uuid4().hex}"
    prefix = f"spark.sql.catalog.{catalog}"
    spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    for key, value in {**properties, "url": url}.items():
        spark.conf.set(f"{prefix}.{key}", value)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.`{schema}`")


def write_jdbc(
    spark: SparkSession,
    files: DataFrame,
    url: str,
    properties: Mapping[str, str] | None = None,
    schema: str = "raw",
    rename: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
) -> DataFrame:
    """Write the landed tables to a database over JDBC, replacing each, in batches.

    ``mode="overwrite"`` drops and recreates each table (no index column is
    added). The schema is created if it is missing.
    Returns one row per table: table_name, rows_written, error; a failed table
    does not stop the others.
    """
    plan = plan_landing(files, rename)
    create_schema(spark, url, properties or {}, schema)
    props = {**(properties or {}), "batchsize": str(batch_size), "truncate": "false"}
    report = []
    try:
        for table in plan.tables:
            try:
                name = f"{schema}.{table.name}"
                rows = count_written(
                    plan.frame(table), lambda w, name=name: w.jdbc(url, name, mode=mode, properties=props)
                )
                report.append((table.name, rows, None))
            except Exception as exc:  # every table is tried; the failure goes into the report
                report.append((table.name, 0, f"{type(exc).__name__}: {exc}"))
    finally:
        plan.release()
    return spark.createDataFrame(report, "table_name string, rows_written bigint, error string")
