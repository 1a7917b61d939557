"""Workbook ingest as Spark jobs: decode, drop empty sheets, name columns and tables, infer types.

Input is a DataFrame of files with ``path`` and ``content`` (the bytes of an
``.xlsx``), such as ``spark.read.format("binaryFile")`` output or a table of
exported files. Each workbook is decoded inside one task by
:mod:`revlens.sources.xlsx` through ``mapInPandas``; a workbook cannot be
split, so parallelism is across files. Everything after the decode is
DataFrame work: header slugs are a vectorised pandas UDF over one row per
sheet, and type inference is one aggregate over the cells of all sheets.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from revlens.sources.xlsx import workbook_rows

DECODED_SCHEMA = "path string, sheet_index int, sheet string, row_no int, cells array<string>"

# Words a table may not be named after; such names get the suffix "_t".
RESERVED_TABLE_NAMES = ("user", "order", "select", "table", "group", "where")

# Column-name fragments that mark a column as a date candidate.
DATE_NAME_HINTS = ("date", "dt", "timestamp", "time")

# Accepted date texts: pattern of the text and its parts in the order year, month, day.
DATE_TEXT_FORMATS = (
    (r"^(\d{4}-\d{2}-\d{2})\z", "$1"),
    (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\z", "$1"),
    (r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$1-$2"),
)

_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_NON_ALNUM = re.compile(r"[^a-z0-9]+")


class NoSheetWithData(ValueError):
    """No sheet of any workbook holds data below its header row."""


def slug(text: str | None) -> str:
    """Lower-case underscore slug: accents removed, runs of other characters become one underscore."""
    if text is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", text)
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _NON_ALNUM.sub("_", plain.lower()).strip("_")


def unique_column_names(headers: list[str | None]) -> list[str]:
    """Column names for one sheet's header cells (see :func:`normalize_columns`)."""
    names: list[str] = []
    used: set[str] = set()
    for i, raw in enumerate(headers):
        base = slug(raw if raw is not None else f"Unnamed: {i}")
        if not base:
            base = f"col_{i + 1}"
        name = base
        k = 2
        while name in used:
            name = f"{base}_{k}"
            k += 1
        used.add(name)
        names.append(name)
    return names


def table_name_for(sheet: str, rename: Mapping[str, str] | None = None) -> str:
    """A safe table name for a sheet, by the naming rules of :func:`table_names`."""
    if rename and sheet in rename:
        return rename[sheet]
    name = slug(sheet)
    if not name:
        return "t_sheet"
    if not name[0].isalpha():
        name = f"t_{name}"
    if name in RESERVED_TABLE_NAMES:
        name = f"{name}_t"
    return name


@pandas_udf(T.ArrayType(T.StringType()))
def _column_names_udf(headers: pd.Series) -> pd.Series:
    return headers.map(lambda h: unique_column_names(list(h) if h is not None else []))


@pandas_udf(T.StringType())
def _table_name_udf(sheets: pd.Series) -> pd.Series:
    return sheets.map(table_name_for)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Every sheet row of every workbook: path, sheet_index, sheet, row_no, cells."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [(path, i, name, r, cells) for i, name, r, cells in workbook_rows(bytes(content))]
                if rows:
                    yield pd.DataFrame(rows, columns=["path", "sheet_index", "sheet", "row_no", "cells"])

    return files.select("path", "content").mapInPandas(decode, DECODED_SCHEMA)


def read_workbooks(files: DataFrame) -> DataFrame:
    """Rows of cell texts of every sheet: path, sheet, row_no, cells (first row is the header)."""
    return decode_workbooks(files).select("path", "sheet", "row_no", "cells")


def _has_value(cells: Column) -> Column:
    return F.exists(cells, lambda c: c.isNotNull())


def kept_sheets(decoded: DataFrame) -> DataFrame:
    """Sheets with data below the header: path, sheet_index, sheet, width, data_rows."""
    return (
        decoded.groupBy("path", "sheet_index", "sheet")
        .agg(
            F.max(F.when((F.col("row_no") > 1) & _has_value(F.col("cells")), F.col("row_no"))).alias("last"),
            F.max(F.size("cells")).alias("width"),
        )
        .where(F.col("last").isNotNull())
        .select("path", "sheet_index", "sheet", "width", (F.col("last") - 1).cast("bigint").alias("data_rows"))
    )


def _fail_when_empty(df: DataFrame, message: str) -> DataFrame:
    """``df`` unchanged, but evaluating it raises ``message`` when it has no rows."""
    guard = (
        df.agg(F.count(F.lit(1)).alias("__n"))
        .where(F.when(F.col("__n") == 0, F.raise_error(F.lit(message))).otherwise(F.lit(False)))
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    )
    return df.unionByName(guard)


def drop_empty_sheets(decoded: DataFrame) -> DataFrame:
    """One row per sheet holding data below its header: path, sheet, data_rows.

    Blank and header-only sheets are dropped; blank rows between data rows
    count. Evaluating the result fails when no sheet qualifies.
    """
    kept = kept_sheets(decoded).select("path", "sheet", "data_rows")
    return _fail_when_empty(kept, "no sheet of any workbook holds data below its header row")


def sheet_headers(decoded: DataFrame) -> DataFrame:
    """Kept sheets with their header cells and unique column names (one row per sheet)."""
    kept = kept_sheets(decoded)
    header = decoded.where(F.col("row_no") == 1).select("path", "sheet_index", F.col("cells").alias("header"))
    return kept.join(header, ["path", "sheet_index"], "left").select(
        "path",
        "sheet_index",
        "sheet",
        "width",
        "data_rows",
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
    ).withColumn(
        "names",
        _column_names_udf(
            F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get(F.col("header"), i))
        ),
    )


def normalize_columns(decoded: DataFrame) -> DataFrame:
    """One row per kept sheet and column position: path, sheet, position, raw_header, column_name."""
    heads = sheet_headers(decoded)
    return heads.select(
        "path",
        "sheet",
        F.posexplode("names").alias("pos", "column_name"),
        "header",
    ).select(
        "path",
        "sheet",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get(F.col("header"), F.col("pos")).alias("raw_header"),
        "column_name",
    )


def _table_name_column(rename: Mapping[str, str] | None) -> Column:
    derived = _table_name_udf(F.col("sheet"))
    if not rename:
        return derived
    mapping = F.create_map(*[F.lit(x) for kv in rename.items() for x in kv])
    return F.coalesce(mapping[F.col("sheet")], derived)


def table_names(decoded: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """One row per kept sheet: path, sheet, table_name (an explicit rename wins unchanged)."""
    return kept_sheets(decoded).select("path", "sheet", _table_name_column(rename).alias("table_name"))


def landed_sheets(decoded: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Kept sheets that form the landed tables, with table and column names.

    Within one workbook a later sheet with the same table name replaces an
    earlier one; across workbooks, sheets of one table are unioned by column
    name.
    """
    heads = sheet_headers(decoded).withColumn("table_name", _table_name_column(rename))
    w = Window.partitionBy("path", "table_name").orderBy(F.col("sheet_index").desc())
    return heads.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def landed_cells(decoded: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every data cell of the landed sheets in long form: table_name, column_name, value."""
    rows = decoded.where(F.col("row_no") > 1).join(
        sheets.select("path", "sheet_index", "table_name", "names"), ["path", "sheet_index"], "inner"
    )
    return rows.select(
        "table_name", F.explode(F.arrays_zip(F.col("names").alias("n"), F.col("cells").alias("v"))).alias("z")
    ).select("table_name", F.col("z.n").alias("column_name"), F.col("z.v").alias("value"))


def _date_like(name: Column) -> Column:
    out = F.lit(False)
    for hint in DATE_NAME_HINTS:
        out = out | name.contains(hint)
    return out


def parse_date_text(value: Column) -> Column:
    """A date text in one of the accepted formats as a timestamp without time zone, else NULL.

    The session's time zone plays no part, so hours that it skips are kept.
    """
    return F.coalesce(
        *[
            F.when(value.rlike(pattern), F.regexp_replace(value, pattern, parts).try_cast("timestamp_ntz"))
            for pattern, parts in DATE_TEXT_FORMATS
        ]
    )


def number(value: Column) -> Column:
    """A cell text as an exact number, NULL if it is none or has over 20 digits before the point."""
    return F.when(value.rlike(_NUMBER), value.try_cast("decimal(38,18)"))


def whole_number(value: Column) -> Column:
    """A cell text as a bigint, NULL if it is no whole number or too large for one."""
    exact = number(value)
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def column_profiles(decoded: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Per landed table column: position, date decision and narrowest type.

    ``position`` orders columns by first appearance across the table's
    sheets in path order. One aggregate over all cells decides every type.
    """
    sheets = landed_sheets(decoded, rename)
    columns = sheets.select(
        "table_name", "path", "sheet_index", F.posexplode("names").alias("pos", "column_name")
    ).groupBy("table_name", "column_name").agg(F.min(F.struct("path", "sheet_index", "pos")).alias("first"))
    w = Window.partitionBy("table_name").orderBy("first")
    columns = columns.select("table_name", "column_name", F.row_number().over(w).cast("int").alias("position"))

    v = F.col("value")
    present = v.isNotNull()
    is_number = v.rlike(_NUMBER)
    as_double = v.try_cast("double")
    stats = (
        landed_cells(decoded, sheets)
        .groupBy("table_name", "column_name")
        .agg(
            F.count(v).alias("values"),
            F.count(F.when(present & parse_date_text(v).isNull(), 1)).alias("not_date"),
            F.count(F.when(present & ~is_number, 1)).alias("not_number"),
            F.count(F.when(present & is_number & (as_double % 1 != 0), 1)).alias("fractional"),
            F.count(F.when(present & is_number & whole_number(v).isNull(), 1)).alias("not_bigint"),
            F.count(F.when(present & ~v.isin("TRUE", "FALSE"), 1)).alias("not_boolean"),
        )
    )
    profile = columns.join(stats, ["table_name", "column_name"], "left").fillna(
        0, ["values", "not_date", "not_number", "fractional", "not_bigint", "not_boolean"]
    )
    parsed = _date_like(F.col("column_name")) & (F.col("not_date") == 0)
    data_type = (
        F.when(parsed, "timestamp")
        .when(F.col("values") == 0, "string")
        .when((F.col("not_number") == 0) & (F.col("not_bigint") == 0), "bigint")
        .when((F.col("not_number") == 0) & (F.col("fractional") > 0), "double")
        .when(F.col("not_boolean") == 0, "boolean")
        .otherwise("string")
    )
    return profile.select(
        "table_name",
        "position",
        "column_name",
        _date_like(F.col("column_name")).alias("date_like"),
        parsed.alias("parsed"),
        data_type.alias("data_type"),
    )


def coerce_dates(decoded: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Date-named landed columns and whether every value parses as a date (empty counts as parsed)."""
    return (
        column_profiles(decoded, rename)
        .where("date_like")
        .select("table_name", "column_name", "parsed")
    )


def narrow_types(decoded: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Every landed column with its narrowest type: timestamp, bigint, double, boolean or string.

    Whole numbers that a bigint can't hold, such as 20-digit account numbers, keep their column text, so no digit is lost.
    """
    return column_profiles(decoded, rename).select("table_name", "position", "column_name", "data_type")


def typed_value(value: Column, data_type: str) -> Column:
    """A cell text converted to a landed column type."""
    if data_type == "timestamp":
        return parse_date_text(value)
    if data_type == "bigint":
        return whole_number(value)
    if data_type == "double":
        return value.try_cast("double")
    if data_type == "boolean":
        return F.when(value == "TRUE", True).when(value == "FALSE", False)
    return value
