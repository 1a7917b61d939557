"""Workbook ingest: decoding, empty sheets, column and table names, types, landing and JDBC."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.sources import landing
from revlens.sources import workbooks as wb
from revlens.sources.xlsx import number_text, serial_text, workbook_rows
from tests.conftest import data_dir
from tests.xlsx_writer import files_frame, workbook_bytes


def test_cell_texts_follow_the_decoding_rules():
    book = workbook_bytes(
        [
            (
                "Data ",
                [
                    ["id", "amount", "day", "stamp", "flag", "note"],
                    [700000000017, 123.45, dt.date(2024, 1, 10), dt.datetime(2024, 1, 10, 6, 30, 0), True, "x"],
                    None,
                    [4047.0, None, None, None, None, ""],
                ],
            ),
            ("Empty", []),
        ]
    )
    rows = list(workbook_rows(book))
    assert [r[:3] for r in rows] == [(0, "Data ", 1), (0, "Data ", 2), (0, "Data ", 3), (0, "Data ", 4)]
    assert rows[1][3] == ["700000000017", "123.45", "2024-01-10", "2024-01-10 06:30:00", "TRUE", "x"]
    assert rows[2][3] == [None] * 6
    assert rows[3][3] == ["4047", None, None, None, None, ""]


def test_number_and_serial_texts():
    assert number_text(1.0) == "1"
    assert number_text(0.1) == "0.1"
    assert number_text(-2.5) == "-2.5"
    assert serial_text(45396.0, False) == "2024-04-14"
    assert serial_text(45396.5, False) == "2024-04-14 12:00:00"
    assert serial_text(0.0, True) == "1904-01-01"


def _decoded(spark, books):
    return wb.decode_workbooks(files_frame(spark, books))


def test_empty_and_header_only_sheets_are_dropped(spark):
    book = workbook_bytes(
        [
            ("Sheet4", []),
            ("Archive 2023", [["a", "b"]]),
            ("Notes", [["a", "b"], None, [None, "x"]]),
        ]
    )
    kept = wb.drop_empty_sheets(_decoded(spark, {"/x/a.xlsx": book})).collect()
    assert [(r.sheet, r.data_rows) for r in kept] == [("Notes", 2)]


def test_no_sheet_with_data_fails(spark):
    book = workbook_bytes([("Sheet1", []), ("Only header", [["a"]])])
    with pytest.raises(Exception, match="no sheet"):
        wb.drop_empty_sheets(_decoded(spark, {"/x/a.xlsx": book})).collect()


def test_column_names_are_unique_slugs(spark):
    header = ["Customer ID", "customer-id", "%%%", "Signup Date (UTC)", None, "CAC ($)", "Entreprisé"]
    book = workbook_bytes([("Customers", [header, [1, 2, 3, 4, 5, 6, 7]])])
    rows = wb.normalize_columns(_decoded(spark, {"/x/a.xlsx": book})).orderBy("position").collect()
    assert [r.column_name for r in rows] == [
        "customer_id",
        "customer_id_2",
        "col_3",
        "signup_date_utc",
        "unnamed_4",
        "cac",
        "entreprise",
    ]
    assert rows[4].raw_header is None


def test_table_names_follow_the_naming_rules(spark):
    names = ["Customers", "2024 Ads", "!!!", "Order", "events ", "Clientes Ñandú", "Users"]
    book = workbook_bytes([(n, [["a"], [1]]) for n in names])
    got = {
        r.sheet: r.table_name
        for r in wb.table_names(_decoded(spark, {"/x/a.xlsx": book}), rename={"Users": "app users"}).collect()
    }
    assert got == {
        "Customers": "customers",
        "2024 Ads": "t_2024_ads",
        "!!!": "t_sheet",
        "Order": "order_t",
        "events ": "events",
        "Clientes Ñandú": "clientes_nandu",
        "Users": "app users",
    }


def test_date_columns_and_narrow_types(spark):
    book = workbook_bytes(
        [
            (
                "T",
                [
                    ["start_date", "end_date", "lifetime_value", "whole", "frac", "flag", "text", "empty_dt"],
                    ["2024-01-10", "2024-01-10", 10, 1.0, 1.5, "TRUE", "a", None],
                    [None, "soon", 20, 2.0, 2.0, "FALSE", "1", None],
                    ["01/05/2024", None, None, None, None, None, None, None],
                ],
            )
        ]
    )
    decoded = _decoded(spark, {"/x/a.xlsx": book})
    parsed = {r.column_name: r.parsed for r in wb.coerce_dates(decoded).collect()}
    assert parsed == {"start_date": True, "end_date": False, "lifetime_value": False, "empty_dt": True}
    types = {r.column_name: r.data_type for r in wb.narrow_types(decoded).collect()}
    assert types == {
        "start_date": "timestamp",
        "end_date": "string",
        "lifetime_value": "bigint",
        "whole": "bigint",
        "frac": "double",
        "flag": "boolean",
        "text": "string",
        "empty_dt": "timestamp",
    }


def test_landing_unions_sheets_by_name_and_replaces_on_rerun(spark):
    a = workbook_bytes([("Customers", [["Customer ID", "Segment"], [1, "SMB"], [2, "ENT"]])])
    b = workbook_bytes([("customers", [["segment", "customer_id", "CAC"], ["MID", 3, 9.5]])])
    files = files_frame(spark, {"/x/a.xlsx": a, "/x/b.xlsx": b})
    report = landing.land_tables(spark, files, schema="raw_test").collect()
    assert [(r.table_name, r.rows_written, r.columns, r.error) for r in report] == [("customers", 3, 3, None)]
    rows = spark.table("raw_test.customers").orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [(1, "SMB", None), (2, "ENT", None), (3, "MID", 9.5)]
    again = files_frame(spark, {"/x/b.xlsx": b})
    landing.land_tables(spark, again, schema="raw_test")
    assert spark.table("raw_test.customers").count() == 1


def test_landing_works_where_a_forgotten_table_left_its_files(spark):
    spark.range(3).write.parquet(f"{spark.conf.get('spark.sql.warehouse.dir')}/raw_forgotten.db/customers")
    files = files_frame(spark, {"/x/a.xlsx": workbook_bytes([("Customers", [["Customer ID"], [1], [2]])])})
    report = landing.land_tables(spark, files, schema="raw_forgotten").collect()
    assert [(r.table_name, r.rows_written, r.error) for r in report] == [("customers", 2, None)]
    assert spark.table("raw_forgotten.customers").count() == 2


def test_jdbc_landing_round_trip(spark):
    url = "jdbc:derby:memory:revlens_test;create=true"
    a = workbook_bytes([("Plans", [["Plan", "Price"], ["pro", 10], ["growth", 20.5]])])
    report = landing.write_jdbc(spark, files_frame(spark, {"/x/a.xlsx": a}), url).collect()
    assert [(r.table_name, r.rows_written, r.error) for r in report] == [("plans", 2, None)]
    back = spark.read.jdbc(url, "raw.plans").orderBy("plan").collect()
    assert [tuple(r) for r in back] == [("growth", 20.5), ("pro", 10.0)]
    b = workbook_bytes([("Plans", [["Plan", "Price"], ["starter", 1]])])
    landing.write_jdbc(spark, files_frame(spark, {"/x/b.xlsx": b}), url)
    assert spark.read.jdbc(url, "raw.plans").count() == 1


def test_parquet_tables_round_trip_through_workbooks(spark):
    location = data_dir("sf0.001")
    nation = spark.read.parquet(f"{location}/nation.parquet")
    region = spark.read.parquet(f"{location}/region.parquet")
    sheets = []
    for name, df in (("nation", nation), ("region", region)):
        sheets.append((name, [df.columns] + [list(r) for r in df.collect()]))
    files = files_frame(spark, {"/x/n.xlsx": workbook_bytes(sheets[:1]), "/x/r.xlsx": workbook_bytes(sheets[1:])})
    landing.land_tables(spark, files, schema="raw_rt")
    for name, df in (("nation", nation), ("region", region)):
        landed = spark.table(f"raw_rt.{name}")
        assert landed.columns == df.columns
        assert landed.exceptAll(df).count() == 0 and df.exceptAll(landed).count() == 0


def test_real_exports_decode_and_land(spark):
    location = data_dir("sf0.001")
    files = spark.read.parquet(f"{location}/workbook_files.parquet")
    kept = wb.drop_empty_sheets(wb.decode_workbooks(files))
    assert kept.count() > 0
    types = wb.narrow_types(wb.decode_workbooks(files))
    assert types.where(F.col("column_name") == "customer_id").select("data_type").distinct().collect()[0][0] == "bigint"


def test_date_texts_keep_hours_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = spark.createDataFrame([("2024-03-10 02:30:00",), ("01/05/2024",), ("2024-02-30",), ("soon",)], "t string")
        parsed = [r.d for r in texts.select(wb.parse_date_text(F.col("t")).cast("string").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert parsed == ["2024-03-10 02:30:00", "2024-01-05 00:00:00", None, None]
