"""Chunking, embedding hooks and exact top-k retrieval over text chunks.

Similarity between a question and a chunk is the cosine of their word-count vectors. It is
computed sparsely: chunks and questions are exploded to (id, word, count); the question side
is the small one (a fixed question set, size checked by the caller) and is broadcast; the
join on the word yields partial dot products only for shared words. Chunks sharing no word
score 0 and can only matter when a question has fewer than k positive hits; the earliest k
chunks are added as zero-score candidates for that case. ``row_number() <= k`` lets Spark
keep a per-question top-k inside each task before the final shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.functions.text import clean_text, word_tokens
from caudal.session import materialize


def chunk_words(df: DataFrame, text_col: str, size: int, keys: Sequence[str]) -> DataFrame:
    """Non-overlapping chunks of ``size`` words (the last may be short); a text with no
    words gives one empty chunk. Adds ``chunk_no`` (from 1), ``n_words`` and ``text``."""
    words = F.when(F.col(text_col) == "", F.array().cast("array<string>")).otherwise(F.split(F.col(text_col), " "))
    df = df.withColumn("__w", words)
    n_chunks = F.greatest(F.lit(1), F.ceil(F.size("__w") / F.lit(size)).cast("int"))
    df = df.withColumn("__c", F.sequence(F.lit(1), n_chunks))
    df = df.select(*keys, "__w", F.explode("__c").alias("chunk_no"))
    part = F.slice("__w", (F.col("chunk_no") - 1) * size + 1, size)
    df = df.withColumn("__p", F.when(F.size("__w") == 0, F.array().cast("array<string>")).otherwise(part))
    return df.select(
        *keys, F.col("chunk_no").cast("int").alias("chunk_no"), F.size("__p").cast("int").alias("n_words"),
        F.array_join("__p", " ").alias("text"),
    )


def page_chunks(pages: DataFrame, size: int = 500) -> DataFrame:
    cleaned = pages.select("doc_id", "page", clean_text(F.col("text")).alias("__t"))
    return chunk_words(cleaned, "__t", size, ["doc_id", "page"])


def word_counts(df: DataFrame, id_cols: Sequence[str], text_col: str) -> DataFrame:
    """(ids..., word, cnt) for the lower-cased letter/digit words of a text."""
    ex = df.select(*id_cols, F.explode(word_tokens(F.col(text_col))).alias("word"))
    return ex.groupBy(*id_cols, "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_k_chunks(chunks: DataFrame, questions: DataFrame, k: int = 4, chunk_keys=("doc_id", "page", "chunk_no")) -> DataFrame:
    """Per question the k chunks with the highest cosine of word counts; ties to the earlier
    chunk in ``chunk_keys`` order. Columns: question_id, rank, chunk keys, score."""
    keys = list(chunk_keys)
    cw = word_counts(chunks, keys, "text")
    cnorm = cw.groupBy(*keys).agg(F.sqrt(F.sum(F.col("cnt") * F.col("cnt"))).alias("__cn"))
    qw = word_counts(questions, ["question_id"], "question")
    qnorm = qw.groupBy("question_id").agg(F.sqrt(F.sum(F.col("cnt") * F.col("cnt"))).alias("__qn"))
    # The question side is a fixed, small set: broadcast it into the chunk-word scan.
    dots = cw.join(F.broadcast(qw.withColumnRenamed("cnt", "__qc")), "word").groupBy("question_id", *keys).agg(
        F.sum(F.col("cnt") * F.col("__qc")).alias("__dot")
    )
    scored = dots.join(cnorm, keys).join(F.broadcast(qnorm), "question_id").select(
        "question_id", *keys, (F.col("__dot") / (F.col("__cn") * F.col("__qn"))).alias("score")
    )
    # Zero-score fill: the first k chunks overall, for questions with fewer than k hits.
    # k rows reach the driver and return as a literal array.
    first_k = chunks.select(*keys).orderBy(*keys).limit(k).collect()
    lit = F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in keys]) for r in first_k]) if first_k else None
    if lit is None:
        fill = questions.select("question_id", *[F.lit(None).cast(chunks.schema[c].dataType).alias(c) for c in keys]).limit(0)
    else:
        fill = questions.select("question_id", F.inline(lit))
    fill = fill.withColumn("score", F.lit(0.0))
    cand = scored.unionByName(fill.join(scored.select("question_id", *keys), ["question_id", *keys], "left_anti"))
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), *[F.col(c) for c in keys])
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "question_id", "rank", *keys, "score"
    )


def contexts(hits: DataFrame, chunks: DataFrame, questions: DataFrame, style: str = "page",
             keys=("doc_id", "page", "chunk_no")) -> DataFrame:
    """Per question the retrieved chunks joined in rank order with a line break, three
    hyphens and a line break; each prefixed ``[Page p] `` (style ``page``), a line ``[Rows s-e]``
    (style ``rows``) or nothing (``plain``)."""
    j = hits.join(chunks, list(keys))
    if style == "page":
        item = F.concat(F.lit("[Page "), F.col("page").cast("string"), F.lit("] "), F.col("text"))
    elif style == "rows":
        item = F.concat(F.lit("[Rows "), F.col("row_start").cast("string"), F.lit("-"), F.col("row_end").cast("string"), F.lit("]\n"), F.col("chunk"))
    else:
        item = F.col("text")
    agg = j.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", item.alias("t")))).alias("__h"))
    agg = agg.select("question_id", F.size("__h").cast("int").alias("n_hits"),
                     F.array_join(F.transform("__h", lambda h: h["t"]), "\n---\n").alias("context"))
    return questions.select("question_id").join(agg, "question_id", "left").select(
        "question_id", F.coalesce(F.col("n_hits"), F.lit(0)).alias("n_hits"), F.coalesce(F.col("context"), F.lit("")).alias("context")
    )


def build_prompts(ctx: DataFrame, questions: DataFrame, template: str) -> DataFrame:
    """Fill a template holding ``{context}`` and ``{question}`` for every question."""
    j = ctx.join(questions.withColumn("__q", F.coalesce("question", F.lit(""))), "question_id")
    parts = template.replace("%", "%%").replace("{context}", "%1$s").replace("{question}", "%2$s")
    return j.withColumn("prompt", F.format_string(parts, F.col("context"), F.col("__q"))).drop("__q")


# --------------------------------------------------------------------------- embedding hook


def hashing_embedder(dim: int = 256) -> Callable[[list[str]], list[list[float]]]:
    """Offline default: L2-normalised hashed word counts. Equal texts give equal vectors."""
    import zlib

    def embed(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            v = np.zeros(dim)
            for w in (t or "").lower().split():
                v[zlib.crc32(w.encode("utf-8")) % dim] += 1.0
            nrm = np.linalg.norm(v)
            out.append(list(v / nrm) if nrm > 0 else list(v))
        return out

    return embed


def letter_counts(texts: list[str]) -> list[list[float]]:
    """Offline stand-in embedder: how often each letter a to z occurs, in either case; all else is ignored."""
    out = []
    for t in texts:
        n = np.bincount(np.frombuffer(t.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
        out.append((n[65:91] + n[97:123]).astype(float).tolist())
    return out


# Questions whose vectors travel to the store in one pass.
QUESTION_BLOCK = 4096


def _best_in_batches(ids: list, q: np.ndarray, keys: list[str], k: int) -> Callable:
    """A task function: for every question the ``k`` most similar chunks of each batch, ties to the first by key."""
    qn = np.linalg.norm(q, axis=1)

    def run(batches):
        for pdf in batches:
            pdf = pdf.sort_values(keys, na_position="first", ignore_index=True)
            if {len(v) for v in pdf["embedding"]} - {q.shape[1]}:
                raise ValueError(f"stored vectors and question vectors ({q.shape[1]} numbers) differ in length")
            if pdf.empty:
                continue
            x = np.array(pdf["embedding"].tolist(), dtype=float)
            norms = np.outer(qn, pdf["norm"].to_numpy(dtype=float))
            scores = np.divide(q @ x.T, norms, out=np.zeros_like(norms), where=norms > 0)
            left = scores.copy()
            for _ in range(min(k, len(pdf))):
                best = left.argmax(axis=1)
                hit = pdf.loc[best, keys].reset_index(drop=True)
                hit.insert(0, "question_id", ids)
                hit["score"] = scores[np.arange(len(ids)), best]
                left[np.arange(len(ids)), best] = -np.inf
                yield hit

    return run


def search_store(store: DataFrame, questions: DataFrame, embedder: Callable[[list[str]], list[list[float]]], k: int = 4,
                 chunk_keys: Sequence[str] = ("doc_id", "page", "chunk_no")) -> DataFrame:
    """Per question the ``k`` chunks of ``store`` with the highest cosine of stored vector and question vector.

    Ties go to the earlier chunk; an all-zero vector scores 0; chunks without a vector are passed over. Each block of
    questions makes one pass over the keys and vectors of the store, and every batch of chunks passes on ``k`` hits per
    question. The driver holds the vectors of one block of questions at a time. Columns: question_id, rank, keys, score."""
    keys = list(chunk_keys)
    vectors = store.where(F.col("embedding").isNotNull()).select(*keys, "embedding", "norm")
    types = {f.name: f.dataType.simpleString() for f in store.schema.fields}
    id_type = questions.schema["question_id"].dataType.simpleString()
    schema = ", ".join([f"question_id {id_type}", *[f"{c} {types[c]}" for c in keys], "score double"])
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), *[F.col(c).asc_nulls_first() for c in keys])

    def search(block: list) -> DataFrame:
        task = _best_in_batches([r[0] for r in block], np.array([r[1] for r in block], dtype=float), keys, k)
        ranked = vectors.mapInPandas(task, schema).withColumn("rank", F.row_number().over(w).cast("int"))
        return materialize(ranked.where(F.col("rank") <= k).select("question_id", "rank", *keys, "score"), "search-hits")

    asked = embed(questions.select("question_id", "question"), "question", embedder)
    rows = asked.select("question_id", "embedding", "error").toLocalIterator()
    found = questions.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0)).select("question_id", "rank", *keys, "score")
    while block := list(itertools.islice(rows, QUESTION_BLOCK)):
        failed = [r for r in block if r["error"]]
        if failed:
            raise ValueError(f"no vector for question {failed[0]['question_id']}: {failed[0]['error']}")
        found = found.unionByName(search(block))
    return found


def embed(df: DataFrame, text_col: str, embedder: Callable[[list[str]], list[list[float]]], batch_size: int = 64) -> DataFrame:
    """Add ``embedding`` (array<double>), ``norm`` and ``error`` by calling ``embedder`` on
    batches of texts inside the tasks. A failing batch is retried one text at a time so that
    only the failing texts get an error."""
    schema = T.StructType(df.schema.fields + [
        T.StructField("embedding", T.ArrayType(T.DoubleType())), T.StructField("norm", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ])

    def run(batches):
        for pdf in batches:
            # Each batch of vectors is passed on before the next is made.
            for s in range(0, len(pdf), batch_size):
                out = pdf.iloc[s:s + batch_size].copy()
                texts = out[text_col].fillna("").tolist()
                vecs, errs = [None] * len(texts), [None] * len(texts)
                try:
                    for i, v in enumerate(embedder(texts)):
                        vecs[i] = [float(x) for x in v]
                except Exception:
                    for i, t in enumerate(texts):
                        try:
                            vecs[i] = [float(x) for x in embedder([t])[0]]
                        except Exception as e:
                            vecs[i], errs[i] = None, f"{type(e).__name__}: {e}"
                out["embedding"] = vecs
                out["norm"] = [float(np.linalg.norm(v)) if v is not None else None for v in vecs]
                out["error"] = errs
                yield out

    return df.mapInPandas(run, schema)


def parse_responses(df: DataFrame, col: str) -> DataFrame:
    """Vector, answer text or error message from a column of JSON service responses.

    Embedding responses carry ``data[0].embedding``; answer responses carry
    ``choices[0].message.content``; failures carry ``error.message``.
    """
    schema = T.StructType([
        T.StructField("data", T.ArrayType(T.StructType([T.StructField("embedding", T.ArrayType(T.DoubleType()))]))),
        T.StructField("choices", T.ArrayType(T.StructType([
            T.StructField("message", T.StructType([T.StructField("content", T.StringType())]))
        ]))),
        T.StructField("error", T.StructType([T.StructField("message", T.StringType())])),
    ])
    p = F.from_json(F.col(col), schema)
    parsed = df.withColumn("__p", p)
    vec = F.try_element_at(F.col("__p.data"), F.lit(1))["embedding"]
    ans = F.try_element_at(F.col("__p.choices"), F.lit(1))["message"]["content"]
    err = F.coalesce(F.col("__p.error.message"), F.when(F.col("__p").isNull() | (vec.isNull() & ans.isNull()), F.lit("unparseable response")))
    return parsed.select(*df.columns, vec.alias("embedding"), ans.alias("answer"), err.alias("error"))


def best_passage_generator(prompts: pd.Series) -> pd.Series:
    """Offline default generator: the first passage of the context in a prompt, between ``CONTEXT:`` and ``QUESTION:``."""
    context = prompts.fillna("").map(lambda p: p.partition("CONTEXT:\n")[2].rpartition("\n\nQUESTION:")[0])
    return context.map(lambda c: c.split("\n---\n")[0])
