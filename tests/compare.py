"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duckdb_rows(sql: str, location: str, tables=("customers", "subscriptions", "mrr_events")) -> tuple[list, list]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"create view {t} as select * from read_parquet('{location}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(_norm(x))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return fa == fb or math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, sql: str, location: str, sort_cols: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(sql, location)
    got_df = spark_df
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols], (got_df.columns, cols)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected), f"rows: spark {len(got)} vs sql {len(expected)}"

    def sort_key(row):
        if sort_cols:
            idx = [cols.index(c) for c in sort_cols]
            return _key(tuple(row[i] for i in idx)) + _key(row)
        return _key(row)

    got.sort(key=sort_key)
    expected = sorted(expected, key=sort_key)
    for g, e in zip(got, expected):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row differs:\n spark {g}\n sql   {e}")
