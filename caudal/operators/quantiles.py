"""Exact quantiles (linear interpolation between order statistics) that scale with skew.

Spark's ``percentile`` aggregate keeps every value of a group in one buffer and merges the
whole group in one task, which a global median over billions of rows doesn't fit. Here
:func:`caudal.operators.ordering.range_sorted` sorts the values and cuts large groups, and values that many rows
share, across partitions. The number of a group's values in each partition tells where its quantiles lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.ordering import range_sorted, spread


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group: ``n`` (non-null count) and one column per probability.

    The quantile at p is ``x[f] + (h - f) * (x[f+1] - x[f])`` with ``h = (n - 1) p`` over the
    sorted non-null values (0-based), ``f = floor(h)``; null for an empty group.
    Groups with no non-null value do not appear; without ``by`` there is always one row.
    """
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*by, v.cast("double").alias("__x")).where("__x IS NOT NULL")
    ranked, n = range_sorted(values, [*map(F.col, by), F.col("__x")])

    # Each partition holds a run of consecutive values of a group, so the few wanted places follow from the lengths of the runs.
    runs = ranked.groupBy("__pid", *by).agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    group = Window.partitionBy(*by)
    runs = runs.select("*", F.sum("__rows").over(group).alias("__n"), F.coalesce(
        F.sum("__rows").over(group.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    h = [(F.col("__n") - 1) * F.lit(float(p)) for p in probs]
    places = runs.select("*", F.posexplode(F.array(*[F.floor(x) + after for x in h for after in (0, 1)])).alias("__which", "__place")).where(
        "__place >= __before AND __place < __before + __rows")
    places = places.select("__pid", (F.col("__first") + F.col("__place") - F.col("__before")).alias("__pos"), *by, "__n", "__which")

    at = ["__pid", "__pos"]
    found = spread(ranked.select(*at, "__x"), n, *at).join(spread(places, n, *at), at)
    out = found.groupBy(*by).agg(F.coalesce(F.max("__n"), F.lit(0)).alias("__n"), *[
        F.max(F.when(F.col("__which") == i, F.col("__x"))).alias(f"__x{i}") for i in range(2 * len(h))])
    quantiles = []
    for i, (x, name) in enumerate(zip(h, names)):
        low, high, share = F.col(f"__x{2 * i}"), F.col(f"__x{2 * i + 1}"), x - F.floor(x)
        quantiles.append(F.when(share > 0, low + share * (high - low)).otherwise(low).alias(name))
    return out.select(*by, F.col("__n").alias("n"), *quantiles)


def column_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row holding ``__m_<col>``, the exact median of each column, from a single sort."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("__c"), F.col(c).cast("double").alias("__x")) for c in cols])))
    med = exact_quantiles(long, "__x", [0.5], by=["__c"], names=["__m"])
    # At most one row per column name; pivoted into a single row.
    one = med.groupBy().pivot("__c", cols).agg(F.first("__m"))
    return one.select(*[F.col(c).alias(f"__m_{c}") for c in cols])
