"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["finance_facts", "table_catalog", "row_groups", "recorded_counts",
          "stat_catalog", "user_sessions", "exec_requests", "request_steps",
          "query_catalog", "query_plans", "plan_runtime", "command_log", "event_log"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, list):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b):
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return False


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    """Rows of ``df`` equal the DuckDB result, by column name, as multisets."""
    cols, rows = duck(folder, sql)
    got_df = df.select(*cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in got_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in rows]
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        ok = all((gv[1] is None and wv[1] is None) or _close(gv, wv) for gv, wv in zip(g, w))
        assert ok, f"row differs:\n spark  {g}\n duckdb {w}"
