"""Embedding vectors as whole numbers, packed into blocks that NumPy can work on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Whole components stop here on both sides, so that scores fit into 64 bits.
LARGEST = 2**28


def whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A matrix with one row for each vector, and which rows are valid.

    Null vectors and those with a null or non-finite component are invalid. Short vectors are filled up with zeros.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    valid = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    valid[row[~np.isfinite(flat)]] = False
    whole = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    whole[row, column] = np.clip(np.floor(SCALE * np.nan_to_num(flat, posinf=0, neginf=0)), -LARGEST, LARGEST)
    return whole, valid


def to_bytes(whole: np.ndarray) -> bytes:
    """The width of a matrix and its components, in 16 bits each if they fit."""
    small = np.abs(whole).max(initial=0) < 2**15
    return whole.shape[1].to_bytes(8, "little") + whole.astype(np.int16 if small else np.int64).tobytes()


def from_bytes(data: pa.Scalar, rows: int) -> np.ndarray:
    """Undo :func:`to_bytes`. The number of bytes tells the type."""
    raw = memoryview(data.as_buffer())
    width = int.from_bytes(raw[:8], "little")
    kind = np.int64 if rows * width and len(raw) - 8 == 8 * rows * width else np.int16
    return np.frombuffer(raw[8:], kind).reshape(rows, width)


def pack(rows: DataFrame, numbers: Sequence[str], most: int, group: str | None = None) -> DataFrame:
    """Blocks of up to ``most`` valid rows: each column of ``numbers`` as 64-bit integers, and ``vectors``.

    A block never mixes values of ``group``, if given; rows should come sorted by it.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole, valid = whole_numbers(b.column("embedding"))
            columns = [b.column(n).to_numpy(zero_copy_only=False)[valid].astype(np.int64) for n in numbers]
            whole, at = whole[valid], 0
            changes = np.flatnonzero(np.diff(b.column(group).to_numpy(zero_copy_only=False)[valid])) + 1 if group else []
            for end in [*changes, len(whole)]:
                for start in range(at, end, most):
                    part = slice(start, min(start + most, end))
                    cells = [c[part].tobytes() for c in columns] + [to_bytes(whole[part])]
                    yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in cells], [*numbers, "vectors"])
                at = end

    chosen = rows.select(*[F.col(n).cast("long").alias(n) for n in numbers], *([group] if group else []), "embedding")
    return chosen.mapInArrow(blocks, ", ".join(f"{n} binary" for n in [*numbers, "vectors"]))


def unpack(row: dict[str, pa.Scalar], numbers: Sequence[str], prefix: str = "") -> tuple[np.ndarray, ...]:
    """The arrays of one block, in the order of ``numbers``, and its matrix of vectors."""
    columns = [np.frombuffer(row[prefix + n].as_buffer(), np.int64) for n in numbers]
    return *columns, from_bytes(row[prefix + "vectors"], len(columns[0]))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``; missing components count as zero."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if a.dtype == b.dtype == np.int16:
        # Whole numbers of this size stay exact in floating point, where products are much faster.
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def best_rows(found: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` for each value of ``by``, ties by smaller ``vec_id``, with their ``rank`` from 1."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
