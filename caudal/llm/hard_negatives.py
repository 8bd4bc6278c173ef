"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives are.

Anchors that point the same way form clusters. In each block of rows, a cluster sorts the rows once by
the highest score that their angle to its centre allows any member. All members walk this shared list,
and each stops where the bound certifies that nothing later can enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.vectors import best_rows, pack, products, unpack, whole_numbers
from caudal.session import materialize, shuffle_partitions

#: Rows of a block, and anchors of a cluster, that are worked on together.
BLOCK_ROWS, CLUSTER_ROWS = 32_768, 256
#: Anchors that serve as the directions by which the others are clustered.
DIRECTIONS = 16
#: What an anchor carries: its own label and id, the positive it is matched with, and the range of scores wanted.
MEMBER = ["anchor_id", "label", "positive_id", "low", "high"]
LOWEST, HIGHEST = -2**62, 2**62


def unit(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows at length 1, and their lengths; zero rows stay."""
    lengths = np.linalg.norm(whole.astype(np.float64), axis=1)
    return whole / np.where(lengths > 0, lengths, 1.0)[:, None], lengths


def score_bounds(members: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, the highest product with any member at length 1 that its angle to the members' centre allows."""
    width = min(members.shape[1], rows.shape[1])
    ways, lengths = unit(members)
    centre = ways.sum(axis=0)
    size = np.linalg.norm(rows.astype(np.float64), axis=1)
    if not np.linalg.norm(centre) > 1e-9:
        return size * (1 + 1e-6)
    centre /= np.linalg.norm(centre)
    spread = np.arccos(np.clip(ways[lengths > 0] @ centre, -1, 1)).max()
    away = np.arccos(np.clip(rows[:, :width] @ centre[:width] / np.where(size > 0, size, 1.0), -1, 1))
    # The small addition covers rounding.
    return size * (np.cos(np.clip(away - spread, 0, np.pi)) + 1e-6)


def keep_best(member: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each member, ties by smaller row id, repeats once; and their places from 0."""
    order = np.lexsort((row, -score, member))
    member, score, row = member[order], score[order], row[order]
    new = np.ones(len(member), bool)
    new[1:] = (np.diff(member) != 0) | (np.diff(score) != 0) | (np.diff(row) != 0)
    member, score, row = member[new], score[new], row[new]
    place = np.arange(len(member)) - np.searchsorted(member, member)
    return member[place < k], score[place < k], row[place < k], place[place < k]


def walk(cluster: tuple[np.ndarray, ...], block: tuple[np.ndarray, ...], k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """Member, score and row id of the ``k`` best rows of a block for each member of a cluster."""
    anchor, label, _, low, high, members = cluster
    ids, labels, rows = block
    bound, length = score_bounds(members, rows), np.linalg.norm(members.astype(np.float64), axis=1)
    shared, floor = np.argsort(-bound), low.copy()
    best = (np.zeros(0, np.int64),) * 3
    start, step = 0, 128
    while start < len(shared):
        going = np.flatnonzero(length * bound[shared[start]] + 1e-6 >= floor)
        if not len(going):
            break
        some = shared[start:start + step]
        score = products(members[going], rows[some])
        fits = (score >= floor[going, None]) & (score <= high[going, None]) & (ids[some] != anchor[going, None])
        fits &= (labels[some] == label[going, None]) == same_label
        m, r = np.nonzero(fits)
        *best, place = keep_best(*(np.concatenate(p) for p in zip(best, (going[m], score[m, r], ids[some][r]))), k)
        full = place == k - 1
        floor[best[0][full]] = best[1][full]
        start, step = start + step, min(2 * step, 2048)
    return tuple(best)


def clustered(members: DataFrame, directions: list[list[float]]) -> DataFrame:
    """Members packed into clusters, each nearest to one of the ``directions``."""
    ways = unit(whole_numbers(pa.array(directions, pa.list_(pa.float64())))[0])[0]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole = whole_numbers(b.column("embedding"))[0]
            width = min(whole.shape[1], ways.shape[1])
            yield b.append_column("cluster", pa.array((whole[:, :width] @ ways[:, :width].T).argmax(axis=1), pa.int64()))

    members = members.select(*[F.col(n).cast("long").alias(n) for n in MEMBER], "embedding")
    kind = members.schema["embedding"].dataType.simpleString()
    near = members.mapInArrow(choose, ", ".join(f"{n} long" for n in MEMBER) + f", embedding {kind}, cluster long")
    dealt = near.repartitionByRange(shuffle_partitions(near.sparkSession), "cluster", "anchor_id", "positive_id").sortWithinPartitions("cluster", "anchor_id", "positive_id")
    return materialize(pack(dealt, MEMBER, CLUSTER_ROWS, "cluster"), "anchor-clusters")


def best_in_range(blocks: DataFrame, clusters: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``high``, ``vec_id``, ``score`` and ``rank`` of each member's ``k`` best rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for n in range(b.num_rows):
                row = {name: b.column(name)[n] for name in b.schema.names}
                cluster = unpack(row, MEMBER, "member_")
                member, score, found = walk(cluster, unpack(row, ["vec_id", "label"]), k, same_label)
                columns = [cluster[0][member], cluster[2][member], cluster[4][member], found, score]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "high", "vec_id", "score"])

    pairs = blocks.crossJoin(clusters.withColumnsRenamed({c: "member_" + c for c in clusters.columns}))
    found = pairs.mapInArrow(search, "anchor_id long, positive_id long, high long, vec_id long, score long")
    return best_rows(found.distinct(), ["anchor_id", "positive_id"], k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives for each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, a whole-number ``label`` and ``embedding``; other columns are ignored. An anchor's positives are the
    ``positives`` best other rows of its label. Negatives have another label and a score from ``least_percent`` % of the
    positive's up to all of it, so a positive with a negative score has none. Scores are inner products of the components
    times 256, rounded down; ties go to the smaller id. Rows with a null id, label or vector, or with a null or
    non-finite component, take no part. Rows that repeat an id, label and vector count once. An anchor id with several
    vectors stands for the smallest. Missing components of shorter vectors count as zero.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    blocks = materialize(pack(vectors.where(known), ["vec_id", "label"], BLOCK_ROWS), "vector-blocks")
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    own = (anchors.where(known & whole).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "embedding")).alias("own"))
           .select("anchor_id", "own.*"))
    own = materialize(own, "anchors")
    directions = [r.embedding for r in own.orderBy(F.xxhash64("anchor_id"), "anchor_id").limit(DIRECTIONS).collect()] or [[]]
    every = own.withColumns({"positive_id": F.lit(0), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)})
    near = best_in_range(blocks, clustered(every, directions), positives, True).where("score >= 0")
    least = F.expr(f"(score * {int(least_percent)} + 99) div 100")
    matched = near.select("anchor_id", F.col("vec_id").alias("positive_id"), least.alias("low"), F.col("score").alias("high")).join(own, "anchor_id")
    return best_in_range(blocks, clustered(matched, directions), negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
