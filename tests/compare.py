"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "studies", "samples", "stock_resource", "qc_result", "flat_events", "event_metadata", "iseq_runs",
    "iseq_run_lane_metrics", "iseq_run_status", "iseq_flowcell", "iseq_product_metrics", "irods_locations",
    "refresh_log", "plate_snapshots",
]


def duck(folder: str, extra: dict | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def rows_of_sql(con, sql: str, cols: list[str]) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return names, Counter(tuple(_norm(r[i]) for i in idx) for r in data)


def compare(df, con, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, got = rows_of_spark(df)
    names, want = rows_of_sql(con, sql, cols) if set(cols) <= set(con.sql(sql).columns) else (None, None)
    if want is None:
        return f"columns differ: spark={cols} sql={con.sql(sql).columns}"
    if sorted(names) != sorted(cols):
        return f"columns differ: spark={cols} sql={names}"
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return (f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"  only in spark: {extra}\n  only in sql: {missing}")
