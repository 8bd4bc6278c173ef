"""Find documents with equal texts by composable polynomial fingerprints.

A text is cut into chunks. The fingerprint of a chunk is a polynomial in its bytes, so the fingerprint of a
text follows from those of its parts: shift the first by the length of the second and add. Chunks are thus hashed
one by one with vector arithmetic, and no text of any length needs more than a chunk of scratch memory.

Equal fingerprints alone prove nothing. Texts that share one are compared chunk by chunk through the
chunks' SHA-256 digests, which stand for the bytes, so that no text leaves the task that read it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table
from caudal.session import materialize

#: Two primes below 2**31: with them, sums of 2**24 products of a byte and a power stay below 2**63.
PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
CHUNK = 1 << 16


def _powers(prime: int, n: int) -> np.ndarray:
    """BASE to the power n-1, ..., 1, 0."""
    out = np.ones(n, dtype=np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(BASE, done, prime)) % np.uint64(prime)
        done += step
    return out[::-1].copy()


POWERS = {p: _powers(p, CHUNK) for p in PRIMES}


def fingerprint(data: bytes) -> tuple[int, int]:
    """The polynomial fingerprint of a chunk, by each prime."""
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    return tuple(int(codes @ POWERS[p][CHUNK - len(data):]) % p for p in PRIMES)


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The fingerprint of two texts joined, from theirs and the length of the second."""
    return tuple((a * pow(BASE, right_length, p) + b) % p for a, b, p in zip(left, right, PRIMES))


def text_identity(text: bytes) -> tuple[int, int, bytes, str]:
    """Fingerprint, length, digests of all chunks, and SHA-256 of a text after lower-casing A-Z."""
    whole, digests, view = (0, 0), [], memoryview(text)
    total = hashlib.sha256()
    for at in range(0, len(text), CHUNK):
        chunk = bytes(view[at:at + CHUNK]).lower()
        whole = combine(whole, fingerprint(chunk), len(chunk))
        total.update(chunk)
        digests.append(hashlib.sha256(chunk).digest() if len(text) > CHUNK else total.digest())
    return whole[0] << 31 | whole[1], len(text), b"".join(digests), total.hexdigest()


def text_identities(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint``, ``length``, ``chunk_digests`` and ``text_sha256`` for each row; a null text is empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_identity(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)]
            prints, lengths, digests, names = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64()), pa.array(lengths, pa.int64()), pa.array(digests, pa.binary()), pa.array(names, pa.string())],
                ["doc_id", "fingerprint", "length", "chunk_digests", "text_sha256"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        hashed, f"doc_id {kind}, fingerprint bigint, length bigint, chunk_digests binary, text_sha256 string")


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. Of equal texts, the one with
    the largest id stays. Rows that repeat that id stay together, and where no row of a group has an id, all stay.
    """
    rows = materialize(text_identities(docs, doc_id, text), "text-identities")
    same = ["fingerprint", "length", "chunk_digests"]
    groups = rows.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, same).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def mark_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of those with its text stays."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))


#: What :func:`mark_duplicates_query` returns, by grouping whole texts.
DUPLICATES = """
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id IS NOT DISTINCT FROM max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""
