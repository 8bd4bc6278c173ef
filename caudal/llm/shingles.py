"""Sets of word shingles, computed for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Words in a shingle.
SHINGLE = 5
#: Bytes of text that are hashed at a time, unless a few words are longer.
SLICE_BYTES = 2 << 20
#: A set's shingles are counted in this many bins, to tell sets apart quickly.
BINS = 256

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_CODE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_CODE[65:91] = _CODE[97:123]
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)


class ShingleSets(NamedTuple):
    """``hashes`` of all texts' distinct shingles, in order of text and hash; text i has ``counts[i]`` of them from ``starts[i]`` on."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def __getitem__(self, i: int) -> np.ndarray:  # type: ignore[override]
        return self.hashes[self.starts[i]:self.starts[i] + self.counts[i]]


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.Array) -> ShingleSets:
    """Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer than five words has one shingle: all of it."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]] if texts.buffers()[2] and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    before[1:], after[:-1] = ~word[:-1], ~word[1:]
    first, last = np.flatnonzero(word & (before | edge[:-1])), np.flatnonzero(word & (after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    words = mixed((sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first])
    ends = np.searchsorted(first, offsets[1:], "left")
    counts = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(texts)), counts)
    hashes, owner = [], []
    for n in range(1, SHINGLE + 1):
        # Shorter shingles only where they are the whole text.
        at = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:]) if len(text) >= n else np.zeros(0, np.int64)
        if n < SHINGLE:
            at = at[counts[text[at]] == n]
        joined = np.full(len(at), n, dtype=np.uint64)
        for k in range(n):
            joined = joined * np.uint64(_BASE) + words[at + k]
        hashes.append(mixed(joined))
        owner.append(text[at])
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    return ShingleSets(hashes, np.cumsum(sizes) - sizes, sizes)


def long_text_set(text: pa.Array) -> ShingleSets:
    """What :func:`shingle_sets` returns for a single text, in pieces that share four words."""
    offset, end = np.frombuffer(text.buffers()[1], dtype=np.int64 if pa.types.is_large_string(text.type) else np.int32)[text.offset:text.offset + 2].tolist()
    buffer = text.buffers()[2].slice(offset, end - offset)
    data = np.frombuffer(buffer, dtype=np.uint8)
    word = ~_SPACE[data]
    word[1:] &= _SPACE[data[:-1]]
    starts = np.append(np.flatnonzero(word), len(data))
    shingles = len(starts) - SHINGLE
    if shingles < 1:
        return shingle_sets(text)
    parts, first = [], 0
    while first < shingles:
        after = min(max(int(np.searchsorted(starts, starts[first] + SLICE_BYTES)), first + 1), shingles)
        a, b = int(starts[first]), int(starts[after + SHINGLE - 1])
        piece = pa.Array.from_buffers(pa.string(), 1, [None, pa.py_buffer(np.array([0, b - a], np.int32)), buffer.slice(a, b - a)])
        parts.append(shingle_sets(piece).hashes)
        first = after
    hashes = np.unique(np.concatenate(parts))
    return ShingleSets(hashes, np.zeros(1, np.int64), np.array([len(hashes)]))


def sliced(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    """Parts of a batch with a few megabytes of text each, and their shingle sets."""
    texts = batch.column(column).fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    start = 0
    while start < len(texts):
        end = max(int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1, start + 1)
        part = texts.slice(start, end - start)
        yield batch.slice(start, end - start), long_text_set(part) if offsets[end] - offsets[start] > SLICE_BYTES else shingle_sets(part)
        start = end


def per_text(sets: ShingleSets, values: np.ndarray) -> np.ndarray:
    """Sums of ``values``, one for each shingle, by text."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[sets.starts + sets.counts] - total[sets.starts]


def set_keys(sets: ShingleSets) -> np.ndarray:
    """A 64-bit key for each set: equal for equal sets."""
    return mixed(per_text(sets, mixed(sets.hashes)) * np.uint64(_BASE) + sets.counts.astype(np.uint64)).view(np.int64)


def bin_counts(sets: ShingleSets) -> np.ndarray:
    """Shingles of each set in each bin, up to 255. Their differences never exceed the difference of the sets."""
    owner = np.repeat(np.arange(len(sets.counts)), sets.counts)
    flat = np.bincount(owner * BINS + (sets.hashes % np.uint64(BINS)).astype(np.int64), minlength=len(sets.counts) * BINS)
    return np.minimum(flat, 255).astype(np.uint8).reshape(-1, BINS)
