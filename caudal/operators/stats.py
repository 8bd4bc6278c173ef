"""Distribution and moment statistics as single aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, col: str, bins: int = 15) -> DataFrame:
    """``bins`` equal-width bins between the min and max of the non-null values.

    Bin b covers [lo + (b-1)w, lo + b w), the last bin also holds the max; with a constant
    column every value falls in bin 1 and w = 0. Empty bins are kept.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    # One row (the range): broadcast to every task.
    j = vals.crossJoin(F.broadcast(rng))
    w = (F.col("hi") - F.col("lo")) / bins
    idx = F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / w) + 1, F.lit(bins)))
    counts = j.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    gw = (F.col("hi") - F.col("lo")) / bins
    grid = grid.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * gw).alias("lower"),
        (F.col("lo") + F.col("bin") * gw).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def frequency_polygon(df: DataFrame, col: str, width: float) -> DataFrame:
    """Counts in right-closed bins centred on multiples of ``width``; empty bins between the
    smallest and largest occupied bin are kept (bin i covers (i w - w/2, i w + w/2])."""
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    counts = vals.groupBy(F.ceil(F.col("x") / width - 0.5).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    span = counts.agg(F.min("bin").alias("b0"), F.max("bin").alias("b1")).first()
    if span["b0"] is None:
        return counts.select("bin", (F.col("bin") * width).alias("center"), "n")
    grid = df.sparkSession.range(span["b0"], span["b1"] + 1).select(F.col("id").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("bin") * F.lit(float(width))).alias("center"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def sharpe_table(df: DataFrame, col: str, by: Sequence[str], names=("n", "mean", "std_pop", "sharpe")) -> DataFrame:
    """Mean, population std and their ratio per group (no risk-free rate, not annualised)."""
    n, m, s, r = names
    agg = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias(n), F.avg(col).alias(m), F.stddev_pop(col).alias(s)
    )
    return agg.withColumn(r, F.when(F.col(s) != 0, F.col(m) / F.col(s)))


def corr_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns in long form (one aggregation);
    1 on the diagonal, null when either column is constant."""
    aggs = []
    for a in cols:
        aggs.append(F.stddev_pop(a).alias(f"__sd_{a}"))
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            aggs.append(F.corr(a, b).alias(f"__c_{a}_{b}"))
    one = df.agg(*aggs)
    items = []
    for a in cols:
        for b in cols:
            if a == b:
                v = F.when(F.col(f"__sd_{a}") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                v = F.when((F.col(f"__sd_{a}") > 0) & (F.col(f"__sd_{b}") > 0), F.col(f"__c_{x}_{y}"))
            items.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), v.cast("double").alias("corr")))
    return one.select(F.inline(F.array(*items)))
