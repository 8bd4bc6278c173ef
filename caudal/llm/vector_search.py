"""Exact search for the vectors of highest inner product, on a bit-sliced index.

The index holds every component in coarse steps, as one bitmap for each binary digit. A query's weights,
coarse too, add these bitmaps up to rough scores of all rows of a block at once. The top rows are selected
from the scores' highest digit down. Rounding moves a score by a provable amount at most, so
only the rows within that reach of the last place are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.bitmaps import add_up, at_least, kth_largest
from caudal.llm.common import read_table
from caudal.llm.vectors import best_rows, pack, products, unpack
from caudal.session import materialize

#: Rows of the index, and queries, that are worked on together.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 256


def coarse(whole: np.ndarray) -> tuple[np.ndarray, int]:
    """``whole`` in steps of 2**shift, about an eighth of its usual size, and ``shift``."""
    usual = float(np.sqrt(np.mean(np.square(whole, dtype=np.float64)))) if whole.size else 0.0
    shift = max(int(np.log2(max(usual, 1.0))) - 2, 0)
    return (whole.astype(np.int64) + (1 << shift >> 1)) >> shift, shift


def longest(whole: np.ndarray) -> float:
    return float(np.sqrt(np.square(whole, dtype=np.float64).sum(axis=1).max(initial=0.0)))


class SlicedBlock:
    """The bit slices of a block of vectors."""

    def __init__(self, ids: np.ndarray, whole: np.ndarray):
        self.ids, self.whole = ids, whole
        steps, self.shift = coarse(whole)
        self.error, self.reach = longest(whole - (steps << self.shift)), longest(steps << self.shift)
        steps = steps - steps.min(initial=0)
        self.words = -(-len(ids) // 64)
        self.slices = np.stack([self.bitmaps((steps >> b & 1).T) for b in range(max(int(steps.max(initial=0)).bit_length(), 1))], axis=1)

    def bitmaps(self, bits: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(bits), self.words * 8), np.uint8)
        packed[:, :-(-len(self.ids) // 8)] = np.packbits(bits.astype(np.uint8), axis=1)
        return packed.view(np.uint64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's ``k`` best rows with another id."""
        width = min(len(query), self.whole.shape[1])
        weights, shift = coarse(query[:width])
        error = np.linalg.norm(query.astype(np.float64)) * self.error + np.linalg.norm(query[:width] - (weights << shift).astype(np.float64)) * self.reach
        # A negative weight counts the slices' complement, which changes all scores by the same amount.
        flip, size = np.where(weights < 0, ~np.uint64(0), np.uint64(0))[:, None], np.abs(weights)
        levels: dict[int, list[np.ndarray]] = {}
        for j in range(int(size.max(initial=0)).bit_length()):
            chosen = np.flatnonzero(size >> j & 1)
            for b in range(self.slices.shape[1]):
                levels.setdefault(j + b, []).append(self.slices[chosen, b] ^ flip[chosen])
        digits, others = add_up(levels, self.words, np.uint64), self.bitmaps((self.ids != query_id)[None])[0]
        last = kth_largest(digits, others, k) - int(2 * error * (1 + 1e-9) / 2.0 ** (self.shift + shift)) - 1
        near = at_least(digits, others, max(last, 0))
        rows = np.flatnonzero(np.unpackbits(near.view(np.uint8), count=len(self.ids)))
        scores = products(self.whole[rows], query[None])[:, 0]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows of ``vectors`` for each of ``queries``.

    Both have ``vec_id`` and ``embedding``, and other columns are ignored. Scores are inner products of the
    components times 256, rounded down. Ties go to the smaller id. A row never finds its own id. Rows without
    an id or a vector, or with a null or non-finite component, take no part; missing components of
    shorter vectors count as zero. A repeated row of ``vectors`` is found repeatedly, one of ``queries`` asks once.
    """
    known = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    index = materialize(pack(vectors.where(known), ["vec_id"], BLOCK_ROWS), "vector-index")
    asked = materialize(pack(queries.where(known).select("vec_id", "embedding").distinct(), ["vec_id"], BLOCK_QUERIES), "vector-queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for b in batches:
            for n in range(b.num_rows):
                row = {name: b.column(name)[n] for name in b.schema.names}
                ids, whole = unpack(row, ["vec_id"])
                # Neighbouring rows mostly share their block.
                if block is None or not (np.array_equal(ids, last[0]) and np.array_equal(whole, last[1])):
                    last, block = (ids.copy(), whole.copy()), SlicedBlock(ids.copy(), whole.copy())
                query_ids, wanted = unpack(row, ["vec_id"], "asked_")
                hits = [(q, *block.search(int(q), w, k)) for q, w in zip(query_ids, wanted)]
                columns = [np.concatenate(c) for c in zip(*[(np.full(len(i), q), i, s) for q, i, s in hits])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    pairs = index.crossJoin(asked.withColumnsRenamed({c: "asked_" + c for c in asked.columns}))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return best_rows(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_vectors(vectors, vectors.where("vec_id % 50 = 0"))
