"""Multiset comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["raw_transactions", "app_users", "merchants", "payment_instruments", "fx_rates"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when they agree)."""
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s = normalise(spark_df.collect())
    d = normalise(d_rows)
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs sql {len(d)}")
    mismatched = [(x, y) for x, y in zip(s, d)
                  if len(x) != len(y) or not all(close(p, q) for p, q in zip(x, y))]
    for x, y in mismatched[:limit]:
        problems.append(f"spark {x}\n   sql {y}")
    if len(s) != len(d):
        only_s = set(s) - set(d)
        only_d = set(d) - set(s)
        problems += [f"only spark: {r}" for r in list(only_s)[:limit]]
        problems += [f"only sql: {r}" for r in list(only_d)[:limit]]
    return problems
