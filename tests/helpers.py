"""Shared test helpers: table folders, DuckDB views and order-insensitive result comparison."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_behavior", "marketing_events", "ad_clicks", "order_events", "payment_receipts",
          "water_readings", "level_store", "raw_lines"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(folder_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder_path}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows; else a report."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    if srows == drows:
        return None
    extra = list((srows - drows).elements())[:limit]
    missing = list((drows - srows).elements())[:limit]
    return (f"rows differ: spark {sum(srows.values())} vs sql {sum(drows.values())}; "
            f"only in spark {extra}; only in sql {missing}")
