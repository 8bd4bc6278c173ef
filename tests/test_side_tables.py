"""Ordinary but awkward data, and the tables that jobs write beside their main one. All rows here are made up for the tests."""

import datetime as dt
import glob
import math

import pytest
from caudal.plans import markets
from caudal.session import run_dir
from caudal.sources.files import export_table, read_csv


@pytest.fixture(scope="module")
def observed(spark):
    rows = []
    for t in range(60):
        mkt, smb, hml = math.sin(t), math.cos(3 * t), math.sin(t * t)
        period = dt.date(2000 + t // 12, t % 12 + 1, 1)
        noise = math.sin(7 * t) ** 3
        rows += [("halted", period, 0.1, mkt, smb, hml), ("exact", period, 2 * mkt + 1, mkt, smb, hml), ("usual", period, mkt - hml + noise, mkt, smb, hml),
                 ("scaled", period, 100 * (mkt - hml + noise), mkt, smb, hml)]
        if t < 7:
            rows.append(("short", period, noise, mkt, smb, hml))
    return spark.createDataFrame(rows, "asset_id string, period date, ri double, mkt double, smb double, hml double")


def test_a_price_of_zero_stops_nothing(spark):
    bars = [(s, dt.date(2024, 1, d), p) for s, prices in (("a", (1.0, 0.0, 2.0, 3.0)), ("b", (1.0, 2.0))) for d, p in enumerate(prices, 1)]
    raw = spark.createDataFrame(bars, "symbol string, bar_date date, close double").selectExpr("*", "1L AS volume", "timestamp_ntz'2024-02-01' AS ingested_at")
    got = {r.symbol: (r.n, r.mean_r) for r in markets.daily_returns_sharpe(markets.series(raw)).collect()}
    assert got == {"a": (2, -0.25), "b": (1, 1.0)}


def test_csv_files_lose_nothing(spark):
    rows = [(1, 'a, "b" \\'), (2, " padded "), (3, ""), (4, None), (5, "two\nlines\r\nor three"), (6, "Ñandú"), (7, '"'), (8, "\\"), (9, "#x"), (10, "null")]
    table = spark.createDataFrame([(i, t, i / 7) for i, t in rows], "id long, name string, share double")
    path = run_dir(spark, "csv")
    export_table(table, path, "csv")
    assert sorted(read_csv(spark, path, table.schema).collect()) == sorted(table.collect())
