"""Put documents into shards with a hierarchical weighted hash tree.

A document descends from regions to racks to shards. At each level, every child draws a number from
the hash of the document and the child's name, scaled by the child's weight, and the smallest
wins. A child's draw depends on nothing else, so when a weight changes, documents move only into or out
of the subtrees whose weights have changed.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table, row_hash, running_total

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def topology(shards: int, per_rack: int = 4, racks: int = 2) -> tuple[Shard, ...]:
    """``shards`` equal shards, numbered from 0, in racks and regions of the given sizes."""
    return tuple(Shard(f"region{i // (per_rack * racks)}", f"rack{i // per_rack}", i) for i in range(shards))


def with_new_region(tree: tuple[Shard, ...], weight: float = 1.0) -> tuple[Shard, ...]:
    """One more shard, in a region of its own: no other subtree's weight changes, so rows move only into it."""
    new = max((s.shard for s in tree), default=-1) + 1
    return (*tree, Shard(f"region of {new}", f"rack of {new}", new, weight))


def _draw(key: Column, name: Column, weight: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, name), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / weight


def _winner(key: Column, children: Column) -> Column:
    """The child with the smallest draw; ``children`` is an array of name, weight and below."""
    draws = F.transform(children, lambda c, i: F.struct(_draw(key, c["name"], c["weight"]).alias("draw"), i.alias("at")))
    return F.get(children, F.array_min(draws)["at"])


def _nodes(shards: Iterable[Shard], levels: tuple[str, ...]) -> Column:
    groups: dict = {}
    for s in shards:
        groups.setdefault(getattr(s, levels[0]), []).append(s)
    return F.array(*[F.struct(F.lit(str(name)).alias("name"), F.lit(float(sum(s.weight for s in own))).alias("weight"),
                              (_nodes(own, levels[1:]) if levels[1:] else F.lit(name)).alias("below")) for name, own in groups.items()])


def place(key: Column, tree: tuple[Shard, ...]) -> Column:
    """The shard of a key. Shards with weight 0 get nothing."""
    at = _nodes([s for s in tree if s.weight > 0], ("region", "rack", "shard"))
    for _ in range(3):
        at = _winner(key, at)["below"]
    return at


def shard_documents(docs: DataFrame, tree: tuple[Shard, ...], seed: int = 29) -> DataFrame:
    """Add ``size`` (bytes), ``shard`` and ``slot``, the row's number within its shard, without gaps from 0.

    ``docs`` has ``doc_id`` and ``text``. Rows with the same id share a shard and have slots of their own; rows
    without an id are placed by their text. A null text takes no bytes. Columns of the added names are replaced.
    """
    key = row_hash(F.col("doc_id"), F.col("text"), seed)
    rows = (docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).withColumn("key__", key)
            .withColumn("shard", place(F.col("key__"), tree)).withColumn("place__", row_hash(F.col("doc_id"), F.col("text"), seed + 1)).withColumn("one__", F.lit(1)))
    return (running_total(rows, "shard", "place__", "one__", "slot").withColumn("slot", F.col("slot").cast("long") - 1)
            .drop("key__", "place__", "one__"))


def shard_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard if there were one more."""
    tree, seed = topology(40), 29
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        place(row_hash(F.col("doc_id"), F.col("text"), seed), with_new_region(tree)).alias("grown_shard"))
    return shard_documents(docs, tree, seed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
