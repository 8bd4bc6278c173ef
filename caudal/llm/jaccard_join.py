"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more, without missing any pair.

It is a size-aware join. Sets fall into size classes, and a set enters its own class and those of the larger sets
that may be similar to it. Two similar sets have a least overlap, and in a class of small sets every subset
of that size is a key: similar sets share one. For larger sets there are too many subsets. Their
shingles are dealt into groups by hash, a few more than two similar sets can have differing shingles, so that at least one
group with shingles in it is equal in both; inverted lists of equal groups are scanned for pairs. The cheaper of both
ways is taken for each class. Groups, unlike single shingles, keep passages that many documents share from making long lists.

Equal sets count once. In each list, the set that is in most lists is compared with all others first. That
links a large family of near copies through its original. Only sets that are still in different components
after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table
from caudal.llm.shingles import ShingleSets, bin_counts, mixed, set_keys, sliced
from caudal.operators.density import connected_components
from caudal.session import materialize

#: Least similarity, in percent.
PERCENT = 80
#: Classes end at sizes that grow by this factor.
CLASS_GROWTH = 1.6
#: A key of an inverted list costs as much as this many subsets, as it also brings pairs that aren't similar.
LIST_COST = 2
#: Sets of a list that are compared with each other at a time.
BLOCK = 2048
#: Pairs with the same first set that one task compares.
PAIRS_PER_TASK = 20_000


class SizeClass(NamedTuple):
    """Sizes of a class, the differing shingles that similar sets can have, its groups, and the size of its subsets, 0 for none."""

    least: int
    most: int
    differing: int
    groups: int
    subset: int


def differing(size_a: int, size_b: int) -> int:
    """The most elements that only one of two similar sets of these sizes has."""
    return (size_a + size_b) * (100 - PERCENT) // (100 + PERCENT)


def size_classes(largest: int) -> list[SizeClass]:
    out, least = [], 1
    while least <= largest:
        most = max(least, int(least * CLASS_GROWTH) - 1) if least > 8 else least
        d = differing(most, most)
        groups = d + 1 + -(-d // 5)
        # The smallest overlap of two similar sets, the larger of which is in the class: it grows with both sizes.
        smaller = -(-least * PERCENT // 100)
        overlap = (least + smaller - differing(least, smaller) + 1) // 2
        # Subsets are never the cheaper way for larger sets, for which counting them would take long.
        subset = overlap if most < 64 and comb(most, overlap) <= LIST_COST * groups else 0
        out.append(SizeClass(least, most, d, groups, subset))
        least = most + 1
    return out


CLASSES = size_classes(1 << 30)


def _keys_of_groups(sets: ShingleSets, texts: np.ndarray, number: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and key of every group of the given texts that has shingles.

    A set with so few filled groups that none need be equal in a similar one is dealt again with another seed. Of two
    similar sets, the one that stops first has a seed at which both are dealt and a filled group is equal.
    """
    size, seed = CLASSES[number], 0
    while len(texts):
        counts = sets.counts[texts]
        at = np.repeat(sets.starts[texts] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        hashes, owner = sets.hashes[at], np.repeat(np.arange(len(texts)), counts)
        group = owner * size.groups + (mixed(hashes + np.uint64(seed * 2 + 1)) % np.uint64(size.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        group, hashes = group[order], mixed(hashes[order] ^ np.uint64(0x9E3779B97F4A7C15))
        first = np.flatnonzero(np.diff(group, prepend=-1))
        salt = (group[first] % size.groups).astype(np.uint64) + np.uint64((number * 64 + seed) << 32)
        yield texts[group[first] // size.groups], mixed(np.add.reduceat(hashes, first) + mixed(salt))
        filled = np.bincount(group[first] // size.groups, minlength=len(texts))
        texts, seed = texts[filled <= size.differing], seed + 1


def list_keys(sets: ShingleSets, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and list key for all keys under which the given texts are found."""
    sizes = sets.counts[texts]
    for number, size in enumerate(CLASSES):
        if not len(sizes) or size.least > sizes.max() * 100 // PERCENT:
            break
        own = texts[(sizes > 0) & (sizes <= size.most) & (sizes * 100 >= size.least * PERCENT)]
        if not size.subset:
            yield from _keys_of_groups(sets, own, number)
            continue
        for i in own.tolist():
            chosen = list(combinations(mixed(sets[i]), size.subset))
            if chosen:
                total = np.add.reduce(np.array(chosen, dtype=np.uint64), axis=1)
                yield np.full(len(chosen), i), mixed(total + mixed(np.array([number << 40], dtype=np.uint64)))


def set_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` of the shingle set, ``size`` and ``bins`` (see :func:`bin_counts`) of each row."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in sliced(batch, 1):
                bins = pa.array([b.tobytes() for b in bin_counts(sets)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(set_keys(sets)), pa.array(sets.counts.astype(np.int64)), bins], ["doc_id", "key", "size", "bins"])

    return docs.select("doc_id", "text").mapInArrow(described, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key bigint, size bigint, bins binary")


def shared_lists(docs: DataFrame) -> DataFrame:
    """``list`` and ``key`` of all lists that hold more than one set."""
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, sets in sliced(batch, 0):
                keys = set_keys(sets)
                new = [i for i, k in enumerate(keys.tolist()) if not (k in seen or seen.add(k))]
                for texts, lists in list_keys(sets, np.array(new, dtype=np.int64)):
                    yield pa.RecordBatch.from_arrays([pa.array(lists.view(np.int64)), pa.array(keys[texts])], ["list", "key"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted. The last one waits for the next batch, to see whether its list goes on."""
        lists, keys, goes_on = np.zeros(0, np.int64), np.zeros(0, np.int64), False

        def found(lists: np.ndarray, keys: np.ndarray, kept: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(lists[kept]), pa.array(keys[kept])], ["list", "key"])

        for batch in batches:
            lists, keys = np.concatenate([lists, batch.column(0).to_numpy()]), np.concatenate([keys, batch.column(1).to_numpy()])
            new = np.ones(len(lists), dtype=bool)
            new[1:] = (lists[1:] != lists[:-1]) | (keys[1:] != keys[:-1])
            lists, keys = lists[new], keys[new]
            if len(lists) < 2:
                continue
            same = lists[1:] == lists[:-1]
            kept = np.concatenate([[goes_on], same])
            kept[:-1] |= same
            yield found(lists[:-1], keys[:-1], kept[:-1])
            lists, keys, goes_on = lists[-1:], keys[-1:], bool(same[-1])
        yield found(lists, keys, np.full(len(lists), goes_on))

    rows = docs.select("text").mapInArrow(postings, "list bigint, key bigint")
    return rows.repartition("list").sortWithinPartitions("list", "key").mapInArrow(shared, "list bigint, key bigint")


def may_be_similar(size_a: np.ndarray, size_b: np.ndarray, bins_a: np.ndarray, bins_b: np.ndarray) -> np.ndarray:
    """False only for sets that can't be similar, by their sizes and bins."""
    most = (size_a + size_b) * (100 - PERCENT) // (100 + PERCENT)
    return np.abs(bins_a.astype(np.int16) - bins_b).sum(-1) <= most


def coarse(bins: np.ndarray) -> np.ndarray:
    """Sums of eight bins each: a faster, weaker test."""
    return bins.reshape(len(bins), -1, 8).sum(-1, dtype=np.int16)


def _bins(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that sizes and bins allow to be similar."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                good = may_be_similar(b.column(2).to_numpy(), b.column(3).to_numpy(), _bins(b.column(4)), _bins(b.column(5)))
                yield b.select([0, 1]).filter(pa.array(good))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"), F.col("bins").alias(f"bins_{side}")), side)
    return pairs.select("a", "b", "size_a", "size_b", "bins_a", "bins_b").mapInArrow(kept, "a bigint, b bigint")


def similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar, by comparing the sets themselves. They are computed again for the documents that matter."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in sliced(batch, 0):
                keys = set_keys(own)
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(keys), pa.array([own[i].tobytes() for i in range(len(keys))], pa.binary())], ["wanted", "key", "hashes"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by ``a`` and part, the set of ``a`` before those to compare it with."""
        first = np.zeros(0, np.uint64)
        for batch in batches:
            good = []
            for b, hashes in zip(batch.column(2).to_pylist(), batch.column(3)):
                own = np.frombuffer(hashes.as_buffer(), dtype=np.uint64)
                if b is None:
                    first = own
                    good.append(False)
                    continue
                at = np.searchsorted(first, own)
                both = int((first[np.minimum(at, len(first) - 1)] == own).sum())
                good.append(100 * both >= PERCENT * (len(first) + len(own) - both))
            yield batch.select([0, 2]).filter(pa.array(good, pa.bool_()))

    needed = pairs.select(F.col("a").alias("key")).union(pairs.select(F.col("b").alias("key"))).distinct()
    texts = docs.select("doc_id", "text").join(sets.join(needed, "key", "left_semi").select("doc_id", F.col("key").alias("wanted")), "doc_id")
    # Where an id occurs with several texts, only one of them has the set.
    full = materialize(texts.select("text", "wanted").mapInArrow(hashed, "wanted bigint, key bigint, hashes binary").where("wanted = key").select("key", "hashes"), "shingle-sets")
    tasks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_TASK).cast("int").alias("parts"))
    split = pairs.join(tasks, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), "b")
    others = split.join(full.withColumnRenamed("key", "b"), "b").select("a", "part", "b", "hashes")
    firsts = (tasks.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
              .join(full.withColumnRenamed("key", "a"), "a").select("a", "part", F.lit(None).cast("bigint").alias("b"), "hashes"))
    return firsts.union(others).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()).mapInArrow(compared, "a bigint, b bigint")


def pairs_apart(rows: pa.Table) -> pa.RecordBatch:
    """The plausible pairs with different labels among rows of the same list and blocks, which stand together.

    Every row is compared with the next one, then with the one after that, and so on, for all lists at once: most lists are short.
    """
    place = np.stack([rows.column(c).to_numpy() for c in ("list", "low", "high")])
    block, keys, label, size = (rows.column(c).to_numpy() for c in ("block", "key", "label", "size"))
    bins, within = _bins(rows.column("bins").combine_chunks()), place[1] == place[2]
    rough = coarse(bins)
    ends = np.append(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1, len(keys))
    after = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(keys)) - 1
    at, step, found = np.arange(len(keys)), 1, [np.zeros((2, 0), np.int64)]
    while len(at := at[after[at] >= step]):
        i = at[(label[at] != label[at + step]) & (within[at] | (block[at] != block[at + step]))]
        i = i[np.abs(size[i] - size[i + step]) <= differing(size[i], size[i + step])]
        for sums in (rough, bins):
            i = i[may_be_similar(size[i], size[i + step], sums[i], sums[i + step])]
        found.append(np.sort(np.stack([keys[i], keys[i + step]]), axis=0))
        step += 1
    return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["a", "b"])


def pairs_across(lists: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Plausible pairs of sets that share a list but no component. Long lists are compared block by block."""
    def crossed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = ["list", "low", "high", "block", "key", "label", "size", "bins"]
        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]).rename_columns(schema)
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            if not rows.num_rows:
                continue
            # The last list may go on in the next batch.
            last = np.ones(rows.num_rows, dtype=bool)
            for c in ("list", "low", "high"):
                last &= rows.column(c).to_numpy() == rows.column(c)[-1].as_py()
            cut = int(last.argmax())
            if cut:
                yield pairs_apart(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None:
            yield pairs_apart(rest)

    known = lists.join(labels.select(F.col("id").alias("key"), "label"), "key")
    mixed_lists = (known.groupBy("list").agg(F.min("label").alias("one"), F.max("label").alias("other"), F.count(F.lit(1)).alias("n"))
                   .where("one <> other").select("list", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    rows = known.join(mixed_lists, "list").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sets.select("key", "size", "bins"), "key")
    rows = rows.select("list", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "key", "label", "size", "bins")
    return rows.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high").mapInArrow(crossed, "a bigint, b bigint").distinct()


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for each row of ``docs``.

    Documents without words have no shingles and link with nothing, and neither do rows without an id, whose component
    is null. Rows that repeat an id have the component of their own text.
    """
    rows = materialize(set_table(docs), "shingle-keys")
    sets = materialize(rows.where("size > 0 AND doc_id IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bins").alias("bins")), "distinct-sets")
    lists = materialize(shared_lists(docs.where("doc_id IS NOT NULL")), "shared-lists")
    spread = lists.groupBy("key").agg(F.count(F.lit(1)).alias("lists"))
    hubs = lists.join(spread, "key").groupBy("list").agg(F.max(F.struct("lists", "key"))["key"].alias("a"))
    first = materialize(plausible(lists.join(hubs, "list").where("a <> key").select("a", F.col("key").alias("b")).distinct(), sets), "hub-pairs")
    links = materialize(similar(first, docs, sets), "hub-links")
    members = lists.select(F.col("key").alias("id")).distinct()
    labels = connected_components(members, links)
    tried = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = materialize(pairs_across(lists, labels, sets).join(tried, ["a", "b"], "left_anti"), "other-pairs")
    links = links.union(similar(more, docs, sets))
    ids = sets.select("key", F.col("doc_id").alias("id"))
    for side in "ab":
        links = links.join(ids.select(F.col("key").alias(side), F.col("id").alias(f"id_{side}")), side)
    linked = materialize(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "links")
    ends = linked.select(F.col("a").alias("id")).union(linked.select(F.col("b").alias("id"))).distinct()
    groups = ids.join(connected_components(ends, linked), "id", "left").select("key", F.coalesce("label", "id").alias("component_id"))
    return (rows.join(groups, "key", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component, that with the smallest id, with the columns of ``docs``.

    Rows without an id count too and come after all others. Of rows with the same id and different texts, each belongs to
    the component of its own text, and of rows with the same id and text one stays.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    links = link_documents(docs.select(name.alias("doc_id"), "text"))
    kept = materialize(links.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row__")).agg((F.count(F.lit(1)) > 1).alias("again__")), "kept-rows")
    rows = docs.withColumn("row__", name).join(kept, "row__")
    return rows.where("NOT again__").unionByName(rows.where("again__").dropDuplicates(["row__"])).select(docs.columns)


def link_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document."""
    return link_documents(read_table(spark, data_dir, "documents"))
