"""Row numbers and running aggregates that stay parallel when one group holds most rows.

A window ``partitionBy(key).orderBy(t)`` puts each key in a single task, so a key holding a
third of a 100 TB table would run on one core. These operators range-partition on
``(key, order...)`` instead: Spark samples the composite key, so a hot key is cut into many
partitions. Each partition computes its local positions or partial sums, a tiny table of
per-(partition, key) totals is turned into offsets, and the offsets are joined back. The
offset table has at most one row per partition and key, so AQE can broadcast it when small.
The number of partitions grows with the table, so the rows that a task sorts don't.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.session import materialize, partitions_for, shuffle_partitions

_POS_MASK = (1 << 33) - 1
_COMBINE = {"sum": F.sum, "sum_before": F.sum, "max": F.max, "min": F.min, "group_max": F.max, "group_sum": F.sum}


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def _null_safe_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping a single copy of the keys."""
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def range_sorted(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Range-partition and sort; attach the partition id ``__pid`` and the position ``__pos`` inside it.

    Rows that are equal in ``order`` may be cut across partitions, too. Also returns the number of partitions.
    """
    n = num_partitions
    if n is None:
        # Written first: counting and sampling the rows then doesn't compute them again.
        df = materialize(df, "unranked")
        n = partitions_for(df.sparkSession, df.count())
    keys = [*order, F.col("__tie")]
    s = df.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("__tie")
    s = s.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))
    )
    # The range partitioner samples its input, so two evaluations of this plan may cut the
    # ranges differently. The positions are written once to the shared folder and both the
    # local values and the offsets are computed from that table.
    return materialize(s, "ranked"), n


def spread(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` for a window or join on them, where the session's number of partitions is too small."""
    return df.repartition(n, *keys) if n > shuffle_partitions(df.sparkSession) else df


def _join_offsets(rows: DataFrame, offsets: DataFrame, by: list[str], n: int) -> DataFrame:
    """Join what :func:`spread` dealt by ``__pid`` with the offsets of its partition and group."""
    renamed = spread(offsets, n, "__pid").withColumnsRenamed({k: f"__r_{k}" for k in ["__pid", *by]})
    same = rows["__pid"] == renamed["__r___pid"]
    for k in by:
        same = same & rows[k].eqNullSafe(renamed[f"__r_{k}"])
    return rows.join(renamed, same).drop(*[f"__r_{k}" for k in ["__pid", *by]])


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based row number of each row inside its ``by`` group, in ``order``.

    The order must be total (end it with a unique column) for a deterministic result.
    With an empty ``by`` this is a global row number over the whole table.
    """
    by = list(by)
    s, n = range_sorted(df, [F.col(b) for b in by] + _cols(order), num_partitions)
    firsts = s.groupBy("__pid", *by).agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__cnt")
    )
    w = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("__off", F.coalesce(F.sum("__cnt").over(w), F.lit(0))).drop("__cnt")
    out = _join_offsets(spread(s, n, "__pid"), offsets, by, n)
    out = out.withColumn(name, (F.col("__off") + F.col("__pos") - F.col("__first") + 1).cast("long"))
    return out.drop("__pid", "__pos", "__first", "__off")


def running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    aggs: dict[str, tuple[str, Column]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates over each ``by`` group in ``order``, current row included.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind ``sum``, ``max`` or
    ``min``; use ``("sum", lit(1))`` for a running count. Kind ``sum_before`` sums strictly
    earlier rows only; ``group_max`` and ``group_sum`` cover the whole group (no order). Nulls
    are skipped as in SQL, and a running sum is 0 (not null) before any non-null value.
    """
    by = list(by)
    s, n = range_sorted(df, [F.col(b) for b in by] + _cols(order), num_partitions)
    whole = {name for name, (kind, _) in aggs.items() if kind.startswith("group_")}

    # Per-partition running values, then per-partition totals turned into offsets.
    upto = Window.partitionBy("__pid", *by).orderBy("__pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    local = spread(s, n, "__pid").select("*", *[_COMBINE[kind](expr).over(before if kind == "sum_before" else upto).alias(f"__l_{name}")
                                              for name, (kind, expr) in aggs.items() if name not in whole])
    totals = s.groupBy("__pid", *by).agg(*[_COMBINE[kind](expr).alias(f"__t_{name}") for name, (kind, expr) in aggs.items()])
    w_prev = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    w_group = Window.partitionBy(*by)
    offsets = totals.select("__pid", *by, *[_COMBINE[kind](f"__t_{name}").over(w_group if name in whole else w_prev).alias(f"__o_{name}")
                                            for name, (kind, _) in aggs.items()])
    out = _join_offsets(local, offsets, by, n)
    values = {}
    for name, (kind, _) in aggs.items():
        local_value, offset = F.col(f"__l_{name}"), F.col(f"__o_{name}")
        if name in whole:
            values[name] = offset
        elif kind in ("sum", "sum_before"):
            values[name] = F.coalesce(local_value, F.lit(0)) + F.coalesce(offset, F.lit(0))
        else:
            # Both skip nulls.
            values[name] = (F.greatest if kind == "max" else F.least)(local_value, offset)
    return out.withColumns(values).drop("__pid", "__pos", *[f"__{part}_{name}" for name in aggs for part in "lo"])
