"""Find benchmark items in documents, edited copies too.

Texts are compared as sequences of words. An item's copy may differ by edits of words, up to a share of the item's
length. The CGK embedding turns such edits into few different positions: a random walk over a text writes down
words and steps on or stays, as a hash of the word and the time decides, so that two walks over similar texts soon
fall into step again. Windows of a document and items whose walks agree in a few sampled positions are candidates.
Sampling is repeated with new walks until edited copies of the items themselves are found as often as asked.
An exact edit distance decides on candidates. Walks over long texts fall into step too seldom. For items that sampling
doesn't find often enough, every place that holds enough of an item's word triples is a candidate, so no copy is missed.

Almost all of a corpus has nothing in common with the items. By the q-gram lemma, a copy keeps a certain number of the item's
word triples, and windows with fewer are passed over without loss.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table

#: Share of an item's words that edits may insert, delete or replace.
EDITS = 0.2
#: Share of copies with that many edits that sampling must find.
RECALL = 0.95
#: Positions that a sample compares.
SAMPLED = 4
#: Samples that are tried before items are searched for without sampling.
MOST_REPEATS = 60
#: Items of fewer words are no text of their own within another: they match only documents that hold nothing else.
SHORT = 5
#: Items that are searched for at a time; more take more passes over the documents.
ITEMS_PER_PASS = 20_000
#: Makes a space of everything in ASCII but letters and digits.
PLAIN = bytes(b if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Words that are searched at a time.
BATCH_WORDS = 1 << 20
# Items whose lengths differ by less than this factor share a window length.
LENGTHS = 1.25


def plain_words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(PLAIN).split()


class Sizes(NamedTuple):
    """Items of similar length: their numbers, the window that covers each, and how many triples a copy has at least."""

    items: np.ndarray
    window: int
    triples: int
    steps: int


class Repeat(NamedTuple):
    seed: int
    at: np.ndarray
    keys: np.ndarray
    items: np.ndarray


def edits_allowed(words: int, share: float = EDITS) -> int:
    return int(words * share + 1e-9)


def walk(codes: np.ndarray, starts: np.ndarray, seed: int, steps: np.ndarray) -> np.ndarray:
    """What the CGK walks from ``starts`` write down at the given steps, joined to a key for each walk.

    ``codes`` ends with as many zeros as a walk has steps.
    """
    at, keys = starts.copy(), np.zeros(len(starts), dtype=np.uint64)
    wanted = set(steps.tolist())
    for t in range(int(steps.max()) + 1):
        word = codes[at]
        if t in wanted:
            keys = (keys ^ word) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        at += ((word + np.uint64(1)) * np.uint64((2 * (seed * 1009 + t) + 1) * 0xD6E8FEB86659FD93 & 2**64 - 1) >> np.uint64(63)).astype(np.int64)
    return keys


def edit_distance(item: list[int], words: list[int], most: int) -> tuple[int, int]:
    """Fewest edits that turn the item into a beginning of ``words``, and its length. It stops early beyond ``most``."""
    row = list(range(len(words) + 1))
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(words, 1):
            row.append(before[j - 1] if a == b else 1 + min(before[j - 1], before[j], row[-1]))
        if min(row) > most:
            return most + 1, 0
    best = min(row)
    return best, row.index(best)


def distances(item: list[int], words: list[int], anywhere: bool) -> Iterator[int]:
    """For each word, the fewest edits that turn the item into a part of ``words`` that ends there.

    The part begins anywhere or with the first word. The bits of a number stand for the item's words (Myers' algorithm).
    """
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    every, last = (1 << len(item)) - 1, len(item) - 1
    up, down, edits = every, 0, len(item)
    for w in words:
        same = masks.get(w, 0)
        level = ((same & up) + up ^ up) | same
        right, left = (down | ~(level | up)) & every, up & level
        edits += (right >> last) - (left >> last)
        right, left = right << 1 | (not anywhere), left << 1
        up, down = (left | ~(same | down | right)) & every, right & (same | down) & every
        yield edits


def closest_part(item: list[int], words: list[int]) -> tuple[int, int, int]:
    """Fewest edits that turn the item into a part of ``words``, the part's start and its length."""
    edits, end = min((e, n) for n, e in enumerate(distances(item, words, True), 1))
    back = distances(item[::-1], words[max(0, end - len(item) - edits):end][::-1], False)
    length = next((n for n, e in enumerate(back, 1) if e == edits), 0)
    return edits, end - length, length


class BenchmarkIndex:
    """Items with their walks, ready to be searched for in documents."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS, recall: float = RECALL, short: int = SHORT) -> None:
        said = sorted(((i, w) for i, t in items if (w := plain_words(t))), key=lambda x: (len(x[1]), x[0]))
        self.whole: dict[tuple[bytes, ...], list[tuple[int, int, int, int]]] = {}
        for i, w in said:
            if len(w) < short:
                self.whole.setdefault(tuple(w), []).append((i, 0, 0, len(w)))
        self.longest_whole = max(map(len, self.whole), default=0)
        said = [(i, w) for i, w in said if len(w) >= short]
        self.ids, self.share = [i for i, _ in said], edits
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, own in said for w in own}), 1)}
        self.items = [[self.vocabulary[w] for w in own] for _, own in said]
        self.distinct = [set(i) for i in self.items]
        self.triples = np.unique(np.concatenate([self._triples(np.array(i, dtype=np.int64)) for i in self.items] or [np.zeros(0, np.int64)]))
        self.sizes, self.repeats, self.holders = [], [], []
        first = 0
        while first < len(self.items):
            least = len(self.items[first])
            last = first
            while last < len(self.items) and len(self.items[last]) <= least * LENGTHS:
                last += 1
            own = np.arange(first, last)
            kept = min(len(self.items[i]) - 2 - 3 * edits_allowed(len(self.items[i]), edits) for i in own)
            longest = len(self.items[last - 1])
            self.sizes.append(Sizes(own, longest + edits_allowed(longest, edits), kept, max(int(least * 1.6), SAMPLED)))
            self.repeats.append(self._repeats(self.sizes[-1], recall))
            self.holders.append(None if self.repeats[-1] else self._holders(own))
            first = last

    def _triples(self, codes: np.ndarray) -> np.ndarray:
        """A number for each three words in a row that items have; -1 for others."""
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        v = len(self.vocabulary) + 1
        # Three codes take 63 bits for vocabularies of up to two million words, far more than the items of one pass have.
        return np.where((a > 0) & (b > 0) & (c > 0), (a * v + b) * v + c, -1)

    def _repeats(self, size: Sizes, recall: float) -> list[Repeat]:
        """Samples, until edited copies of the items are found often enough; none if they never are."""
        rng = np.random.default_rng(len(self.items[size.items[0]]))
        copies, origin, starts = [], [], []
        for i in rng.choice(size.items, 400):
            copy = list(self.items[i])
            for _ in range(edits_allowed(len(copy), self.share)):
                at, kind = int(rng.integers(len(copy))), int(rng.integers(3))
                copy[at:at + (kind != 0)] = [] if kind == 1 else [int(rng.integers(len(self.vocabulary) + 1))]
            starts.append(sum(map(len, copies)))
            copies.append(copy + [0] * (size.steps + 1))
            origin.append(i)
        codes = np.array([w for c in copies for w in c], dtype=np.uint64)
        flat = np.array([w for i in size.items for w in [*self.items[i], *[0] * (size.steps + 1)]], dtype=np.uint64)
        at = np.cumsum([0, *(len(self.items[i]) + size.steps + 1 for i in size.items[:-1])])
        found, out = np.zeros(len(copies), dtype=bool), []
        while found.mean() < recall:
            if len(out) == MOST_REPEATS:
                return []
            steps = np.sort(rng.choice(size.steps, min(SAMPLED, size.steps), replace=False))
            keys = walk(flat, at, len(out), steps)
            order = np.argsort(keys, kind="stable")
            out.append(Repeat(len(out), steps, keys[order], size.items[order]))
            found |= walk(codes, np.array(starts), out[-1].seed, steps) == keys[np.array(origin) - size.items[0]]
        return out

    def _holders(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All triples of the items in order, and the item that has each."""
        own = [np.unique(self._triples(np.array(self.items[i], dtype=np.int64))) for i in items]
        triples, holders = np.concatenate(own), np.repeat(items, list(map(len, own)))
        order = np.argsort(triples, kind="stable")
        return triples[order], holders[order]

    def _copies(self, text: np.ndarray, triples: np.ndarray, size: Sizes, holders: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, tuple[int, int, int]]]:
        """Items of one size that the text holds a copy of, with edits, first word and number of words. None is missed."""
        low, high = np.searchsorted(holders[0], triples, "left"), np.searchsorted(holders[0], triples, "right")
        many = high - low
        at = np.repeat(np.arange(len(triples)), many)
        item = holders[1][np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)]
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order]
        ends = np.searchsorted(item, size.items, "right")
        for i, first, end in zip(size.items.tolist(), np.searchsorted(item, size.items, "left").tolist(), ends.tolist()):
            words = self.items[i]
            most = edits_allowed(len(words), self.share)
            kept, own, start, stop = len(words) - 2 - 3 * most, at[first:end], 0, len(text)
            if kept > 0:
                # A copy has so many of the item's triples within its length.
                dense = np.flatnonzero(own[kept - 1:] - own[:len(own) - kept + 1] <= len(words) + most - 3) if len(own) >= kept else own[:0]
                if not len(dense):
                    continue
                start, stop = max(0, int(own[dense[0]]) - len(words) - most), int(own[dense[-1]]) + 2 * (len(words) + most)
            edits, begin, length = closest_part(words, text[start:stop].tolist())
            if edits <= most:
                yield i, (edits, start + begin, length)

    def search(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, int, int, int]]]:
        """For each text: item id, edits, first word and number of words of one copy of every item that it holds."""
        some, whole, size = [], [], 0
        for t in texts:
            words = plain_words(t or "")
            whole.append(self.whole.get(tuple(words), []) if len(words) <= self.longest_whole else [])
            some.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.int64, count=len(words)))
            size += len(words)
            if size > BATCH_WORDS:
                yield from map(add, self._search(some), whole)
                some, whole, size = [], [], 0
        yield from map(add, self._search(some), whole)

    def _search(self, texts: list[np.ndarray]) -> list[list[tuple[int, int, int, int]]]:
        if not texts or not self.items:
            return [[] for _ in texts]
        gap = np.zeros(max(s.window + s.steps for s in self.sizes) + 2, dtype=np.int64)
        codes = np.concatenate([part for t in texts for part in (t, gap)])
        lengths = np.array([len(t) for t in texts])
        offsets = np.cumsum(lengths + len(gap)) - lengths - len(gap)
        triples = self._triples(codes)
        known = np.flatnonzero(triples >= 0)
        if len(known) and len(self.triples):
            known = known[self.triples[np.minimum(np.searchsorted(self.triples, triples[known]), len(self.triples) - 1)] == triples[known]]
        shared = np.zeros(len(codes) + 1, dtype=np.int32)
        shared[known + 1] = 1
        shared = np.cumsum(shared, dtype=np.int32)
        words = codes.astype(np.uint64)
        found: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        for size, repeats, holders in zip(self.sizes, self.repeats, self.holders):
            reach = max(size.window - 2, 0)
            starts = np.flatnonzero(shared[reach:] - shared[:len(shared) - reach] >= size.triples)
            text = np.searchsorted(offsets, starts, "right") - 1
            inside = starts - offsets[text] < lengths[text]
            starts, text = starts[inside], text[inside]
            if holders:
                for n in np.unique(text).tolist():
                    found[n].update(self._copies(texts[n], triples[offsets[n]:offsets[n] + max(lengths[n] - 2, 0)], size, holders))
                continue
            votes: Counter = Counter()
            for r in repeats if len(starts) else ():
                keys = walk(words, starts, r.seed, r.at)
                low, high = np.searchsorted(r.keys, keys, "left"), np.searchsorted(r.keys, keys, "right")
                for n in np.flatnonzero(high > low).tolist():
                    votes.update((n, i) for i in r.items[low[n]:high[n]].tolist())
            for (n, i), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0])):
                if i in found[text[n]]:
                    continue
                start, item, most = int(starts[n]), self.items[i], edits_allowed(len(self.items[i]), self.share)
                window = codes[start:start + len(item) + most].tolist()
                # An edit makes up for one missing word at most.
                if len(self.distinct[i].difference(window)) > most:
                    continue
                edits, length = edit_distance(item, window, most)
                if edits <= most:
                    found[text[n]][i] = (edits, start - int(offsets[text[n]]), length)
        return [[(self.ids[i], *own[i]) for i in sorted(own)] for own in found]


def benchmark_indexes(benchmark: DataFrame, **options) -> Iterator[BenchmarkIndex]:
    """Indexes of ``ITEMS_PER_PASS`` items or so each. Items without an id or without words are left out."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    for n in range(passes):
        yield BenchmarkIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect()], **options)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``first_word`` and ``n_words`` for each document and item that it holds a copy of.

    ``edits`` and the place belong to one copy, though a document may hold more. Null and empty texts hold none.
    An item of fewer than five words, such as the answer "Yes", is found only where it is the whole document. The option
    ``short`` sets that number; with 1, every item is searched for within documents.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id bigint, edits int, first_word int, n_words int"

    def pass_over(index: BenchmarkIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [(n, *hit) for n, hits in enumerate(index.search(t.as_py() for t in b.column(1))) for hit in hits]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[2:])],
                                                 ["doc_id", "item_id", "edits", "first_word", "n_words"])
        return docs.select("doc_id", "text").mapInArrow(search, schema)

    out = docs.sparkSession.createDataFrame([], schema)
    for index in benchmark_indexes(benchmark, **options):
        out = out.unionByName(pass_over(index))
    return out


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no copy of any item, with their columns. Short items count as in :func:`find_benchmark_items`."""
    def clean(index: BenchmarkIndex) -> Column:
        @F.pandas_udf("boolean")
        def holds_none(texts: pd.Series) -> pd.Series:
            return pd.Series([not hits for hits in index.search(texts)], dtype=bool)

        return holds_none("text")

    for index in benchmark_indexes(benchmark, **options):
        docs = docs.where(clean(index))
    return docs


def find_benchmark_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
