"""Daily price bars: upserts, next moves, model windows, a momentum ledger and policies.

After the upsert a symbol has at most one bar per trading day, so a symbol's history is
bounded by the calendar (about 260 bars a year) no matter how large the table grows; the
per-symbol windows and the per-symbol sequential folds below rely on that bound, and run in
parallel over symbols.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.operators.stats import sharpe_table
from caudal.session import path_exists, run_dir
from caudal.sources.tables import SCHEMAS, read_table

FEE = 0.05
START_CASH = 100.0


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def current_bars(raw: DataFrame, *ties: Column) -> DataFrame:
    """One bar per symbol and day: latest ingested_at wins, then the larger close (a null
    close loses a tie), then the order of ``ties``. Exact repeats collapse."""
    w = Window.partitionBy("symbol", "bar_date").orderBy(
        F.col("ingested_at").desc(), F.col("close").desc_nulls_last(), *ties
    )
    return raw.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def _stored_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*SCHEMAS["price_bars"].fields, T.StructField("month", T.StringType())])).parquet(path)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The current bars of a table that :func:`merge_bars` keeps."""
    return current_bars(_stored_bars(spark, path)).select(*SCHEMAS["price_bars"].names)


def merge_bars(batch: DataFrame, path: str) -> DataFrame:
    """Merge a batch of raw bars into the table at ``path``, which may not exist yet, and return its current bars.

    The table is partitioned by month. Only bars that win against those it holds for the same symbol and day are
    appended, so a batch reads and writes its own months, and the same batch again adds nothing. Replaced
    bars stay in the files, where :func:`read_bars` passes over them; nothing is overwritten while others read.
    """
    spark = batch.sparkSession
    rows = batch.select(*SCHEMAS["price_bars"].names, F.coalesce(F.date_format("bar_date", "yyyy-MM"), F.lit("none")).alias("month"))
    new = rows.withColumn("is_new", F.lit(True))
    if path_exists(spark, path):
        # The calendar bounds the number of months.
        months = [r.month for r in rows.select("month").distinct().collect()]
        new = new.unionByName(_stored_bars(spark, path).where(F.col("month").isin(months)).withColumn("is_new", F.lit(False)))
    won = current_bars(new, F.col("is_new")).where("is_new").drop("is_new")
    # Ranges keep a month's files few, and cut a month that is too large for one task.
    won.repartitionByRange("month", "symbol").write.mode("append").partitionBy("month").parquet(path)
    return read_bars(spark, path)


def series(raw: DataFrame) -> DataFrame:
    """Current bars with a close, numbered per symbol in date order with prev/next close."""
    bars = current_bars(raw).where(F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("bar_date")
    return (
        bars.withColumn("t", F.row_number().over(w))
        .withColumn("prev_close", F.lag("close").over(w))
        .withColumn("next_close", F.lead("close").over(w))
        .withColumn("next_date", F.lead("bar_date").over(w))
    )


def next_moves(s: DataFrame) -> DataFrame:
    return s.where(F.col("next_close").isNotNull()).select(
        "symbol", "bar_date", "close", "next_date", "next_close", (F.col("next_close") - F.col("close")).alias("change")
    )


def windows(s: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(-(n - 1), 0)
    return s.withColumn("prices", F.collect_list("close").over(w)).where(F.col("t") >= n).select(
        "symbol", F.col("bar_date").alias("end_date"), "prices"
    )


def _signal():
    up = F.col("close") > F.col("prev_close")
    down = F.col("close") < F.col("prev_close")
    return F.when(up, F.lit("BUY")).when(down, F.lit("SELL")).otherwise(F.lit("HOLD"))


def trade_ledger(s: DataFrame, fee: float = FEE, cash0: float = START_CASH) -> DataFrame:
    """Long-only ledger of one share following the momentum signal, as window expressions:
    the position is the last BUY/SELL seen; trades happen where it changes."""
    steps = s.where(F.col("next_close").isNotNull()).withColumn("signal", _signal())
    w = Window.partitionBy("symbol").orderBy("bar_date")
    w_cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_dir = F.last(F.when(F.col("signal") != "HOLD", F.col("signal")), ignorenulls=True).over(w_cum)
    steps = steps.withColumn("shares", F.when(last_dir == "BUY", 1).otherwise(0))
    steps = steps.withColumn("__prev_shares", F.coalesce(F.lag("shares").over(w), F.lit(0)))
    steps = steps.withColumn("traded", F.col("shares") != F.col("__prev_shares"))
    flow = (
        F.when(F.col("traded") & (F.col("shares") == 1), -(F.col("close") + fee))
        .when(F.col("traded") & (F.col("shares") == 0), F.col("close") - fee)
        .otherwise(F.lit(0.0))
    )
    steps = steps.withColumn("cash", F.lit(cash0) + F.sum(flow).over(w_cum))
    steps = steps.withColumn("__prev_cash", F.coalesce(F.lag("cash").over(w), F.lit(cash0)))
    wealth = F.col("cash") + F.col("shares") * F.col("next_close")
    before = F.col("__prev_cash") + F.col("__prev_shares") * F.col("close")
    return steps.select(
        "symbol", "bar_date", "signal", "traded", F.col("shares").cast("int").alias("shares"), "cash",
        wealth.alias("wealth"), (wealth - before).alias("reward"),
    )


def final_wealth(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("symbol").agg(F.max_by("wealth", "bar_date").alias("final_wealth"))


def hit_rates(s: DataFrame) -> DataFrame:
    sig = s.withColumn("signal", _signal()).where(F.col("next_close").isNotNull() & (F.col("signal") != "HOLD"))
    hit = ((F.col("signal") == "BUY") & (F.col("next_close") > F.col("close"))) | (
        (F.col("signal") == "SELL") & (F.col("next_close") < F.col("close"))
    )
    return sig.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_signals"), F.count_if(hit).alias("n_hits")).withColumn(
        "hit_rate", F.col("n_hits") / F.col("n_signals")
    )


def _matching_path(pdf: pd.DataFrame, step: float, lo: float, hi: float) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date")
    close = pdf["close"].to_numpy()
    up, down = 0.5, 0.5
    out_p, out_o = [], []
    for t in range(1, len(close)):
        o = 1 if close[t] > close[t - 1] else 0
        if o:
            up, down = up + step, down - step
        else:
            up, down = up - step, down + step
        up, down = min(max(up, lo), hi), min(max(down, lo), hi)
        total = up + down
        up, down = up / total, down / total
        out_p.append(up)
        out_o.append(o)
    return pd.DataFrame({
        "symbol": pdf["symbol"].iloc[1:].to_numpy() if len(pdf) > 1 else [],
        "bar_date": pdf["bar_date"].iloc[1:].to_numpy() if len(pdf) > 1 else [],
        "outcome": np.array(out_o, dtype="int32"),
        "p_up": np.array(out_p, dtype="float64"),
    })


def probability_matching(s: DataFrame, step: float = 0.04, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Per symbol, p(up) moved toward each observed move, clipped and renormalised.

    The update is a clipped, renormalised sequential fold, so it runs per symbol in a
    grouped pandas function; the group is one symbol's calendar-bounded history."""
    return s.select("symbol", "bar_date", "close").groupBy("symbol").applyInPandas(
        lambda pdf: _matching_path(pdf, step, lo, hi), "symbol string, bar_date date, outcome int, p_up double"
    )


SELL, HOLD, BUY = 0, 1, 2


def trade_at_random(close: np.ndarray, policy: str, runs: int, rng: np.random.Generator, step: float, fee: float, cash0: float) -> np.ndarray:
    """Final wealth of each run of a policy over the closing prices. All runs take a bar together.

    On each bar but the last, a run sells, holds or buys, with at most one share. Its reward is how much its
    wealth changes by the next close, fees included. ``probability_matching`` draws the action from its
    probabilities and moves that of the action by ``step``, up after a gain and down otherwise, within 0.01 to 0.99
    before they are made to sum to 1. ``thompson`` takes the largest of three Beta draws and counts gains and other rewards.
    """
    each = np.arange(runs)
    cash, shares = np.full(runs, cash0), np.zeros(runs)
    chances, wins, others = np.full((runs, 3), 1 / 3), np.ones((runs, 3)), np.ones((runs, 3))
    for price, after in zip(close[:-1], close[1:]):
        if policy == "thompson":
            action = rng.beta(wins, others).argmax(1)
        else:
            action = (rng.random(runs)[:, None] > chances.cumsum(1)[:, :2]).sum(1)
        traded = ((action == BUY) & (shares == 0)).astype(float) - ((action == SELL) & (shares == 1))
        reward = (shares + traded) * (after - price) - np.abs(traded) * fee
        cash, shares = cash - traded * price - np.abs(traded) * fee, shares + traded
        gain = reward > 0
        wins[each, action] += gain
        others[each, action] += ~gain
        chances[each, action] += np.where(gain, step, -step)
        chances = chances.clip(0.01, 0.99)
        chances /= chances.sum(1, keepdims=True)
    return cash + shares * close[-1]


def backtest(s: DataFrame, runs: int = 50, seed: int = 42, step: float = 0.1, fee: float = FEE, cash0: float = START_CASH) -> DataFrame:
    """Mean and population standard deviation of the final wealth of ``runs`` runs of each policy over
    each symbol's history (see :func:`trade_at_random`). Draws depend on the seed and the symbol only."""
    def traded(pdf: pd.DataFrame) -> pd.DataFrame:
        symbol, close = pdf["symbol"].iloc[0], pdf.sort_values("bar_date")["close"].to_numpy()
        rows = []
        for policy in ("probability_matching", "thompson"):
            digest = hashlib.sha256(f"{seed}/{policy}/{symbol}".encode()).digest()
            wealth = trade_at_random(close, policy, runs, np.random.default_rng(int.from_bytes(digest, "big")), step, fee, cash0)
            rows.append((symbol, policy, runs, len(close), wealth.mean(), wealth.std()))
        return pd.DataFrame(rows, columns=["symbol", "policy", "runs", "n_bars", "mean_final_wealth", "std_final_wealth"])

    return s.select("symbol", "bar_date", "close").groupBy("symbol").applyInPandas(
        traded, "symbol string, policy string, runs int, n_bars int, mean_final_wealth double, std_final_wealth double")


def daily_returns_sharpe(s: DataFrame) -> DataFrame:
    """Per symbol over its daily returns. A close of 0 has no return after it."""
    r = s.where(F.col("prev_close").isNotNull()).withColumn("r", F.try_divide(F.col("close"), F.col("prev_close")) - 1).where("r IS NOT NULL")
    return sharpe_table(r, "r", ["symbol"], names=("n", "mean_r", "std_pop", "sharpe"))


def trend_classifier(s: DataFrame, test_from: str = "2024-07-01", passes: int = 10, batch: int = 32, seed: int = 42):
    """Label ten-bar windows by the sign of their least-squares slope, train the trend CNN on
    windows ending before ``test_from`` and score every window.

    Returns (scored windows, loss per pass, model parameters)."""
    from pyspark.sql import types as T

    from caudal.operators import neural as N

    win = windows(s)
    win = win.withColumn("label", N.slope_sign_label(F.col("prices")))
    win = win.withColumn("is_test", F.col("end_date") >= F.lit(test_from).cast("date"))
    # Exploding an array of one element makes the inputs a column of their own, computed once for all its uses.
    win = win.withColumn("x", F.explode(F.array(N.window_standardize(F.col("prices")))))
    model = N.TrendCNN()
    fit = N.train(win.where(~F.col("is_test")), model, x_col="x", y_col="label", rounds=passes, local_passes=1,
                  batch=batch, lr=0.005, seed=seed)
    p_up = N.score_udf(model, fit.params, T.DoubleType())(F.col("x"))
    scored = win.withColumn("p_up", p_up).select(
        "symbol", "end_date", F.col("label").cast("int").alias("label"), "is_test", "p_up",
        F.when(F.col("p_up") > 0.5, 1).otherwise(0).alias("pred_up"),
    )
    return scored, fit.losses, (model, fit.params)


# --------------------------------------------------------------------------- jobs and queries


def trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, write scores, loss and test accuracy; return the scored windows."""
    return spark.read.parquet(run_trend_job(spark, data_dir, run_dir(spark, "trend"))["scored"])


def run_trend_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    scored, losses, _ = trend_classifier(bars_series(spark, data_dir))
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("scored", "loss", "accuracy")}
    scored.write.mode("errorifexists").parquet(paths["scored"])
    spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "pass int, loss double").write.mode(
        "errorifexists"
    ).parquet(paths["loss"])
    spark.read.parquet(paths["scored"]).where("is_test").agg(
        F.avg((F.col("pred_up") == F.col("label")).cast("double")).alias("test_accuracy")
    ).write.mode("errorifexists").parquet(paths["accuracy"])
    return paths


def bars_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series(load_bars(spark, data_dir))


def upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw bars into a new table of current bars."""
    return merge_bars(load_bars(spark, data_dir), run_dir(spark, "price-bars"))


def next_moves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_moves(bars_series(spark, data_dir))


def windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows(bars_series(spark, data_dir))


def ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, final wealth and hit rates; return the ledger."""
    return spark.read.parquet(run_ledger_job(spark, data_dir, run_dir(spark, "trades"))["ledger"])


def hit_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, final wealth and hit rates; return the hit rates."""
    return spark.read.parquet(run_ledger_job(spark, data_dir, run_dir(spark, "trades"))["hit_rates"])


def matching_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return probability_matching(bars_series(spark, data_dir))


def backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(bars_series(spark, data_dir))


def sharpe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns_sharpe(bars_series(spark, data_dir))


def run_ledger_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    led = trade_ledger(bars_series(spark, data_dir))
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("ledger", "final_wealth", "hit_rates", "mean_hit_rate")}
    led.write.mode("errorifexists").parquet(paths["ledger"])
    final_wealth(spark.read.parquet(paths["ledger"])).write.mode("errorifexists").parquet(paths["final_wealth"])
    hr = hit_rates(bars_series(spark, data_dir))
    hr.write.mode("errorifexists").parquet(paths["hit_rates"])
    spark.read.parquet(paths["hit_rates"]).agg(F.avg("hit_rate").alias("mean_hit_rate")).write.mode("errorifexists").parquet(
        paths["mean_hit_rate"]
    )
    return paths


# --------------------------------------------------------------------------- SQL for DuckDB checks
# DuckDB statements over the raw bars stating what the upsert and the per-symbol series return.

CURRENT_BARS = """SELECT symbol, bar_date, close, volume, ingested_at FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY ingested_at DESC, close DESC NULLS LAST) = 1"""

_SERIES_CTE = "cur AS (" + CURRENT_BARS + """),
s AS (SELECT symbol, bar_date, close,
        lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close,
        lead(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS next_close,
        lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS next_date
      FROM cur WHERE close IS NOT NULL)"""

NEXT_MOVES = "WITH " + _SERIES_CTE + """
SELECT symbol, bar_date, close, next_date, next_close, next_close - close AS change FROM s WHERE next_close IS NOT NULL"""

PRICE_SHARPE = "WITH " + _SERIES_CTE + """
SELECT symbol, count(*) AS n, avg(close / prev_close - 1) AS mean_r, stddev_pop(close / prev_close - 1) AS std_pop,
  CASE WHEN stddev_pop(close / prev_close - 1) <> 0 THEN avg(close / prev_close - 1) / stddev_pop(close / prev_close - 1) END AS sharpe
FROM s WHERE prev_close IS NOT NULL GROUP BY symbol"""

HIT_RATES = "WITH " + _SERIES_CTE + """,
sig AS (SELECT *, CASE WHEN close > prev_close THEN 'BUY' WHEN close < prev_close THEN 'SELL' ELSE 'HOLD' END AS signal FROM s)
SELECT symbol, count(*) AS n_signals,
  count(*) FILTER (WHERE (signal = 'BUY' AND next_close > close) OR (signal = 'SELL' AND next_close < close)) AS n_hits,
  count(*) FILTER (WHERE (signal = 'BUY' AND next_close > close) OR (signal = 'SELL' AND next_close < close)) / count(*) AS hit_rate
FROM sig WHERE next_close IS NOT NULL AND signal <> 'HOLD' GROUP BY symbol"""
