"""Reject poor and toxic documents by hierarchical empirical Bayes.

A document classifier, fitted on labelled documents, gives the evidence of a document's own text. Its site and the
section within the site add theirs: how many of all their documents look poor. Small sites tell little, so
their rates shrink toward the global one, and a section's toward its site's, by as much as the rates of
large ones justify.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.common import read_table
from caudal.session import materialize

#: Labelled documents that the classifier is fitted on, at most; those with the smallest hashed ids.
MOST_LABELLED = 20_000
#: Telling words that are weighed against each other at a time.
WORDS_AT_ONCE = 5_000
WORDS = re.compile(r"[^\W_]+")
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"!\"#$%&*+/<=>@[\\]^_`{|}~"


class Classifier(NamedTuple):
    words: dict[str, float]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def word_forms(words: list[str]) -> set[str]:
    """Distinct words, and the first five letters of longer ones with a dash, as endings vary."""
    own = set(words)
    return own | {w[:5] + "-" for w in own if len(w) > 5}


def features(text: str, words: dict[str, float]) -> tuple[float, ...]:
    """How repetitive, loud, cluttered and long a text is, and what its telling words weigh."""
    data, said = text.encode("utf-8", "replace"), WORDS.findall(text.lower())
    n, size, own = max(len(said), 1), max(len(data), 1), word_forms(said)
    told = [words[w] for w in words.keys() & own]

    def share(kind: bytes, of: int) -> float:
        return (len(data) - len(data.translate(None, kind))) / of

    again = sum(map(str.__eq__, said, said[1:])) / n
    return (again, min(again, 0.1) * 10, share(UPPER, size), min(share(SYMBOLS, n), 1.0), min(share(SYMBOLS, n), 0.1) * 10, share(DIGITS, size), np.log1p(n), min(size / n, 40) / 10,
            min(sum(told), 12.0), float(bool(told)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, keep = np.zeros(x.shape[1]), np.eye(x.shape[1]) * ridge
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def telling_words(labelled: DataFrame, at_once: int = WORDS_AT_ONCE) -> dict[str, float]:
    """Log odds of words that clearly more of the bad documents have than of the others.

    Copied passages make many words look telling that aren't. So the words are taken in order of their strength,
    and one is kept only if it also tells apart the documents in which no stronger word was found. ``at_once`` bounds
    the memory for this and changes no result.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bad, fine = Counter(), Counter()
            for text, is_bad in zip(b.column(0), b.column(1)):
                (bad if is_bad.as_py() else fine).update(word_forms(WORDS.findall((text.as_py() or "").lower())))
            words = list(bad.keys() | fine.keys())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([bad[w] for w in words], pa.int64()), pa.array([fine[w] for w in words], pa.int64())], ["word", "n_bad", "n_fine"])

    n = labelled.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("all")).first()
    bad, fine = max(n["bad"], 1), max(n["all"] - n["bad"], 1)
    both = (F.col("n_bad") + F.col("n_fine")) / (bad + fine)
    sure = (F.col("n_bad") / bad - F.col("n_fine") / fine) / F.sqrt(both * (1 - both) * (1 / bad + 1 / fine))
    counts = labelled.select("text", "bad").mapInArrow(counted, "word string, n_bad bigint, n_fine bigint").groupBy("word").agg(F.sum("n_bad").alias("n_bad"), F.sum("n_fine").alias("n_fine"))
    odds = F.log((F.col("n_bad") + 0.5) / (bad + 1)) - F.log((F.col("n_fine") + 0.5) / (fine + 1))
    strong = materialize(counts.where("n_bad >= 5").select("word", odds.alias("odds"), sure.alias("sure")).where("sure >= 4 AND odds >= 1"), "telling-words")
    kept, is_bad, left = {}, None, None
    found = strong.orderBy(F.desc("sure"), "word").limit(at_once).collect()
    while found:
        rows = words_held(labelled, [r.word for r in found])
        has = np.zeros((len(found), len(rows)), dtype=bool)
        for i, r in enumerate(rows):
            has[r.words, i] = True
        if left is None:
            is_bad, left = np.array([r.bad == 1 for r in rows], dtype=bool), np.ones(len(rows), dtype=bool)
        for r, own in zip(found, has):
            n_bad, n_fine = (own & left & is_bad).sum(), (own & left & ~is_bad).sum()
            if n_bad >= 3 and n_bad / max((left & is_bad).sum(), 1) > 4 * n_fine / max((left & ~is_bad).sum(), 1):
                kept[r.word] = r.odds
                left &= ~own
        # A word needs three bad documents without a stronger word.
        if len(found) < at_once or (left & is_bad).sum() < 3:
            break
        last = found[-1]
        found = strong.where((F.col("sure") < last.sure) | (F.col("sure") == last.sure) & (F.col("word") > last.word)).orderBy(F.desc("sure"), "word").limit(at_once).collect()
    return kept


def words_held(labelled: DataFrame, words: list[str]) -> list[Row]:
    """For each labelled document, in the order of their table: ``bad``, and the places in ``words`` of those it holds."""
    place = {w: i for i, w in enumerate(words)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = [[place[w] for w in place.keys() & word_forms(WORDS.findall((t.as_py() or "").lower()))] for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array(own, pa.list_(pa.int32()))], ["bad", "words"])

    return labelled.select("text", "bad").mapInArrow(held, "bad int, words array<int>").collect()


def fit_classifier(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Classifier:
    """Fit on up to ``most`` labelled documents. ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    A document is bad if its quality is 0 or it is toxic; nulls say neither. Without labels, all weights are 0.
    """
    bad = ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")
    chosen = labels.where("doc_id IS NOT NULL").select("doc_id", bad.alias("bad")).orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(most)
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    words = telling_words(labelled)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array([features(t.as_py() or "", words) for t in b.column(0)], pa.list_(pa.float64()))], ["bad", "x"])

    got = labelled.select("text", "bad").mapInArrow(rows, "bad int, x array<double>").collect()
    if not got:
        n = len(features("", {}))
        return Classifier({}, np.zeros(n), np.ones(n), np.zeros(n + 1))
    x, y = np.array([r.x for r in got]), np.array([r.bad for r in got], dtype=float)
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-6)
    return Classifier(words, mean, scale, logistic((x - mean) / scale, y))


def evidence(model: Classifier, text: Column) -> Column:
    """The log odds that a text is bad."""
    @F.pandas_udf("double")
    def odds(texts: pd.Series) -> pd.Series:
        x = np.array([features(t or "", model.words) for t in texts]).reshape(len(texts), len(model.mean))
        return pd.Series((x - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1])

    return odds(text)


def _shrunk(rates: DataFrame, out: str, toward: str) -> DataFrame:
    """Add ``out``, the posterior mean of each row's rate (``bad`` of ``n``) around the prior mean ``toward``.

    The prior's weight, in documents, comes from how far the rates differ beyond chance.
    """
    everything, prior = Window.partitionBy(), F.col(toward)
    chance = F.sum(prior * (1 - prior)).over(everything)
    spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - prior, F.lit(2))).over(everything) - chance
    between = F.greatest(spread / F.sum("n").over(everything), F.lit(1e-6))
    weight = F.greatest(F.avg(prior * (1 - prior)).over(everything) / between - 1, F.lit(1.0))
    return rates.withColumn(out, (F.col("bad") + weight * prior) / (F.col("n") + weight))


def site_rates(scored: DataFrame) -> DataFrame:
    """For each ``site__`` and ``section__``: ``shift__``, the log odds that they add to a document's evidence."""
    bad = 1 / (1 + F.exp(-F.col("evidence")))
    sections = scored.groupBy("site__", "section__").agg(F.sum(bad).alias("bad"), F.count(F.lit(1)).alias("n"))
    overall = F.sum("bad").over(Window.partitionBy()) / F.sum("n").over(Window.partitionBy())
    sites = _shrunk(sections.groupBy("site__").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).withColumn("overall", overall), "site_rate", "overall")
    both = _shrunk(sections.join(sites.select("site__", "overall", "site_rate"), "site__"), "rate", "site_rate")

    def log_odds(p: str) -> Column:
        inside = F.greatest(F.least(F.col(p), F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(inside / (1 - inside))

    return both.select("site__", "section__", (log_odds("rate") - log_odds("overall")).alias("shift__"))


def score_documents(docs: DataFrame, model: Classifier, site: str = "source", section: str = "lang") -> DataFrame:
    """Add ``evidence`` and the keys of site and section; null is a site or section of its own."""
    def key(c: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))

    return docs.withColumns({"evidence": evidence(model, F.col("text")), "site__": key(site), "section__": key(section)})


def judge_documents(scored: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``bad_probability`` and ``rejected`` to scored documents. Documents that are more likely bad than not are rejected.

    Null texts are judged like empty ones, and texts of any length are read whole. Every row gets a verdict.
    """
    joined = scored.join(rates, ["site__", "section__"], "left").withColumn("bad_probability", 1 / (1 + F.exp(-F.col("evidence") - F.coalesce("shift__", F.lit(0.0)))))
    return joined.withColumn("rejected", F.col("bad_probability") > 0.5).drop("site__", "section__", "shift__")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't rejected, with their columns. The texts are read twice, for the sites' rates and for the verdicts."""
    model = fit_classifier(docs, labels)
    rates = materialize(site_rates(score_documents(docs.select("text", "source", "lang"), model)), "site-rates")
    rows = docs.select(F.struct("*").alias("row__"), "text", "source", "lang")
    return judge_documents(score_documents(rows, model), rates).where("NOT rejected").select("row__.*")


def judge_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its evidence, its probability to be bad and the verdict."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_classifier(docs, read_table(spark, data_dir, "labels"))
    scored = materialize(score_documents(docs.select("doc_id", "source", "lang", "text"), model).drop("text"), "evidence")
    return judge_documents(scored, site_rates(scored)).select("doc_id", "source", "lang", "evidence", "bad_probability", "rejected")
