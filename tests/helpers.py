"""Shared comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["quote_requests", "pricing_factors", "customer_purchases", "customer_revenue", "procurement_awards",
          "firm_financials", "factor_returns", "asset_returns", "price_bars", "reward_log", "report_pages", "rag_questions"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _close(a, b, tol):
    if isinstance(a, float) and math.isnan(a):
        a = None
    if isinstance(b, float) and math.isnan(b):
        b = None
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_matches_sql(df, con, sql: str, tol: float = 1e-9) -> None:
    cols = df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in res.fetchall()]

    def key(t):
        return tuple((x is None, x if isinstance(x, (int, float)) else str(x)) for x in t)

    got.sort(key=key)
    want.sort(key=key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for c, x, y in zip(cols, g, w):
            assert _close(x, y, tol), (c, g, w)
