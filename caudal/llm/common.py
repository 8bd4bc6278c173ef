"""Pieces that several corpus operators share: tables, word counts and positions in a hashed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.session import shuffle_partitions

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def row_hash(doc_id: Column, text: Column, seed: int) -> Column:
    """A hash from 0 to 2**63 - 1 that shuffles rows. Rows without an id take their text in its place."""
    return F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), text)).bitwiseAND(2**63 - 1)


def running_total(df: DataFrame, group: str, order: str, value: str, out: str, per_group: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` up to and including this one, by ``order``.

    ``order`` holds hashes from :func:`row_hash`, so slices of equal width hold about as many rows
    each. A slice's rows are summed in one task and the sums of the slices before it are added, so
    a group may hold any share of the rows. ``per_group`` has columns to attach by ``group``,
    which must not be null. The rows move once.
    """
    bits = (4 * shuffle_partitions(df.sparkSession) - 1).bit_length()
    df = df.withColumn("slice__", F.shiftright(F.col(order), 63 - bits))
    before = Window.partitionBy(group).orderBy("slice__").rowsBetween(Window.unboundedPreceding, -1)
    slices = df.groupBy(group, "slice__").agg(F.sum(value).alias("sum__"))
    slices = slices.select(group, "slice__", F.coalesce(F.sum("sum__").over(before), F.lit(0)).alias("before__"))
    if per_group is not None:
        slices = slices.join(per_group, group)
    within = Window.partitionBy(group, "slice__").orderBy(order, value).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(slices, [group, "slice__"])
            .withColumn(out, F.col("before__") + F.sum(value).over(within)).drop("slice__", "before__"))
