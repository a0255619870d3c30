"""Compare a Spark result with a DuckDB SQL statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ("service_desk", "service_desk_activity", "lists", "contacts", "dept_hierarchy",
          "bills", "bill_details", "accounts", "activity_assignees")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            target = path if os.path.isfile(path) else os.path.join(path, "**", "*.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 if not isinstance(x, (float, tuple)) else (x is None, "", 0) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_df, root: str, sql: str, rel=1e-9, exact: bool = False):
    """Assert the two results hold the same multiset of rows (floats within tolerance)."""
    cols, expected = duckdb_rows(root, sql)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_rows.sort(key=_key)
    exp_rows.sort(key=_key)
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert (a == b) if exact else _close(a, b, rel), (g, e)
    return len(got_rows)
