"""Compare a Spark result with DuckDB SQL over the same Parquet inputs, as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

INPUTS = ("rental_transactions", "vehicles", "locations", "users", "rental_deliveries", "user_versions", "vehicle_service_periods")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-12) + 1e-9
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    cols = [d[0] for d in cur.description]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
