"""Comparing a Spark result with a DuckDB result as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

RAW_TABLES = ["subscribers", "acquisitions", "growth_history", "campaigns", "click_events",
              "click_totals", "placements", "articles", "quiz_responses", "sponsor_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    key = repr
    return sorted(a, key=key) == sorted(b, key=key)
