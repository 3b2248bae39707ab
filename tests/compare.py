"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("sheet_files", "order_lines", "sku_catalog", "surcharge_zips", "sku_catalog_periods", "surcharge_zip_periods", "label_tracking",
          "water_tracking")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the desk's tables under ``root`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the difference."""
    cols, want = rows_of_duck(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    got = rows_of_spark(spark_df)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"rows spark={sum(got.values())} sql={sum(want.values())}; "
            f"only in spark: {extra}; only in sql: {missing}")
