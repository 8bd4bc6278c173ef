"""Audit how filters interact: what each one removes in every order in which they can be applied.

Each document becomes a word of 32 bits, one for each subset of the five filters, set if the document survives
that subset. Counting every bit position over all words gives the survivors of all subsets at once, and these
counts answer every question about orders without another look at the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.bitmaps import add_up
from caudal.llm.common import read_table
from caudal.session import materialize

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
ALL = SUBSETS - 1
#: The survival word of a document by the set of filters that it fails.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], np.uint32)
UPPER = bytes(range(65, 91))
MARKS = b"#$%&*|"


def failed_filters(text: str) -> int:
    """Filters A to D that a text fails, as bits: few words, repeated words, capitals, and marks of code or markup."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, UPPER))) > 10 * len(text)) << 2 | (len(data.translate(None, MARKS)) < len(data)) << 3)


def document_facts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language), ``digest`` of the text and ``fails`` for filters A to D."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fails, digests = [], []
            for cell in b.column("text"):
                text = cell.as_py() or ""
                fails.append(failed_filters(text))
                digests.append(hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("part"), pa.array(digests, pa.binary()), pa.array(fails, pa.int32())],
                                             ["doc_id", "part", "digest", "fails"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    return rows.mapInArrow(judge, "doc_id long, part string, digest binary, fails int")


def count_survivors(judged: DataFrame) -> DataFrame:
    """For each ``part``, arrays of 32 counts: the survivors of every subset among all, good and toxic documents."""
    groups = ["documents", "good", "toxic"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = SURVIVAL[b.column("fails").to_numpy()]
            parts = b.column("part").dictionary_encode()
            part = parts.indices.to_numpy()
            member = [np.ones(len(words), bool), *(b.column(g).to_numpy(zero_copy_only=False) for g in groups[1:])]
            order = np.argsort(part, kind="stable")
            spans = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
            columns = [[survivors(words[s[m[s]]]) for s in spans] for m in member]
            names = parts.dictionary.take(pa.array([part[s[0]] for s in spans], pa.int32()))
            yield pa.RecordBatch.from_arrays([names, *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["part", *groups])

    counted = judged.select("part", "fails", "good", "toxic").mapInArrow(count, "part string, " + ", ".join(f"{g} array<long>" for g in groups))
    sums = [F.array(*[F.sum(F.col(g)[s]) for s in range(SUBSETS)]).alias(g) for g in groups]
    return counted.groupBy("part").agg(*sums)


def survivors(words: np.ndarray) -> list[int]:
    """How many of the words have each bit set, from carry-save sums."""
    digits = add_up({0: [words[:, None]]}, 1, np.uint32)
    return [sum((int(d[0]) >> s & 1) << w for w, d in enumerate(digits)) for s in range(SUBSETS)]


def order_steps() -> list[tuple[str, int, int, int, int]]:
    """Every step of every order: the order, the step, and the sets of the filters before it, up to it, and of its own."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for n, f in enumerate(order):
            steps.append(("".join(FILTERS[i] for i in order), n + 1, before, before | 1 << f, 1 << f))
            before |= 1 << f
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each of the 120 orders, for each ``part`` (language; null counts as empty).

    Filters: A fewer than 100 words, B under 80 % distinct words, C over 10 % capitals, D any of ``#$%&*|``,
    E the same text as a document with a smaller id. Columns count documents: ``kept``, ``removed``, ``redundant`` (fail this
    filter but were removed before), ``unique_fails`` (fail only this one), ``good_lost`` and ``toxic_lost`` (removed here and
    labelled so), and ``shapley``, what the filter removes summed over all orders. Null texts are empty. Every row
    counts, repeated ones too; rows of the same id are not each other's copies, and rows without an id are nobody's.
    A document with several labels has all of them. Without documents there are no rows.
    """
    facts = materialize(document_facts(docs), "document-facts")
    # The first document of each text is found by id again, so a text with very many copies burdens no task.
    firsts = facts.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    judged = facts.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    steps = docs.sparkSession.createDataFrame(order_steps(), "filter_order string, step int, before int, after int, own int")

    def alive(subset, group="documents"):
        return F.element_at(group, subset + 1)

    removed = alive(F.col("before")) - alive(F.col("after"))
    lost = [(alive(F.col("before"), g) - alive(F.col("after"), g)).alias(f"{g}_lost") for g in ("good", "toxic")]
    same_filter = Window.partitionBy("part", "own")
    return count_survivors(judged).crossJoin(F.broadcast(steps)).select(
        "part", "filter_order", "step", alive(F.col("after")).alias("kept"), removed.alias("removed"),
        (alive(F.lit(0)) - alive(F.col("own")) - removed).alias("redundant"),
        (alive(F.lit(ALL) - F.col("own")) - alive(F.lit(ALL))).alias("unique_fails"), *lost, F.sum(removed).over(same_filter).alias("shapley"))


def audit_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents with their labels."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
