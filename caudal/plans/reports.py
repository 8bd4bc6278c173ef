"""Question answering over PDF reports: page text cleaning, chunking, a persistent chunk
store, retrieval, context assembly and answer generation, plus report table extraction."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.text import clean_text
from caudal.operators import retrieval as RV
from caudal.plans.customers import row_chunks_query
from caudal.session import materialize, run_dir
from caudal.sources.tables import read_table

CHUNK_WORDS = 500
TOP_K = 4
TABLE_FIELDS = 10
PROMPT_TEMPLATE = """You are a helpful assistant.
Answer using ONLY the {source}.
If the context is insufficient, say you don't know.
{cite}

CONTEXT:
{{context}}

QUESTION: {{question}}
ANSWER:"""
PAGE_PROMPT = PROMPT_TEMPLATE.format(source="context", cite="When you use a fact, cite the page like (Page X).")
ROWS_PROMPT = PROMPT_TEMPLATE.format(source="context from the spreadsheet", cite="When you use facts, cite the row range like (Rows 10-20).")


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_pages").dropDuplicates(["doc_id", "page"])


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rag_questions")


def clean_pages(pages: DataFrame) -> DataFrame:
    return pages.select("doc_id", "page", clean_text(F.col("text")).alias("text"))


def extract_tables(pages: DataFrame, start: str = "SECTOR", end: str = "TOTAL", n_fields: int = TABLE_FIELDS) -> DataFrame:
    """Rows of the table between the first line starting with ``start`` and the next line
    starting with ``end`` (both included), cut at runs of two or more spaces into
    ``n_fields`` text fields. Works inside each page row: no shuffle."""
    lines = F.transform(
        F.split(F.coalesce(F.col("text"), F.lit("")), r"\r\n|\n|\r"),
        lambda l: F.regexp_replace(l, r"(?U)^\s+|\s+$", ""),
    )

    def first(lines: Column, marker: str) -> Column:
        """Number of the first line that starts with the marker, or 0."""
        return F.array_position(F.transform(lines, lambda l: F.startswith(l, F.lit(marker))), True)

    # Exploding an array of one element keeps the steps apart. Merged into one expression, they would split the page again for each line.
    df = pages.select("doc_id", "page", F.explode(F.array(lines)).alias("__l"))
    df = df.select("doc_id", "page", "__l", F.explode(F.array(first(F.col("__l"), start).cast("int"))).alias("__s")).where("__s > 0")
    after = F.slice("__l", F.col("__s") + 1, F.size("__l"))
    df = df.select("doc_id", "page", "__l", "__s", F.explode(F.array(first(after, end).cast("int"))).alias("__n")).where("__n > 0")
    df = df.select("doc_id", "page", "__s", F.posexplode(F.slice("__l", F.col("__s"), F.col("__n") + 1)).alias("__i", "__line"))
    parts = F.split(F.col("__line"), " {2,}", n_fields)
    fields = [F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit("")).alias(f"f{i}") for i in range(1, n_fields + 1)]
    return df.select("doc_id", "page", (F.col("__s") + F.col("__i")).cast("int").alias("line_no"), *fields)


def build_store(chunks: DataFrame, embedder: Callable, previous: DataFrame | None = None) -> DataFrame:
    """Chunks with embedding, norm and error. Chunks whose text is unchanged in
    ``previous`` (a stored store) keep their stored vector; only the rest are embedded."""
    keys = ["doc_id", "page", "chunk_no"]
    if previous is None:
        todo, kept = chunks, None
    else:
        good = previous.where(F.col("error").isNull() & F.col("embedding").isNotNull()).select(*keys, "text", "embedding", "norm", "error")
        kept = chunks.select(*keys, "text").join(good, [*keys, "text"])
        todo = chunks.join(good.select(*keys, "text"), [*keys, "text"], "left_anti")
    fresh = RV.embed(todo.select(*keys, "text"), "text", embedder)
    return fresh if kept is None else fresh.unionByName(kept)


def write_store(store: DataFrame, path: str) -> None:
    store.write.mode("errorifexists").parquet(path)


def run_store_job(spark: SparkSession, data_dir: str, out_path: str, previous_path: str | None = None,
                  embedder: Callable | None = None) -> str:
    """Chunk the report pages, embed the chunks not already in the store at
    ``previous_path`` (unchanged chunks keep their stored vectors) and write the new store."""
    previous = spark.read.parquet(previous_path) if previous_path else None
    store = build_store(chunks(spark, data_dir), embedder or RV.hashing_embedder(), previous)
    write_store(store, out_path)
    return out_path


def answer(prompts: DataFrame, generator: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Call ``generator`` on batches of prompts inside the tasks.

    A batch that fails is tried again prompt by prompt, so only the prompts at fault get an error."""
    def run(batches):
        for pdf in batches:
            out = pdf[["question_id"]].copy()
            try:
                out["answer"], out["error"] = list(generator(pdf["prompt"])), None
            except Exception:
                got = []
                for i in range(len(pdf)):
                    try:
                        got.append((list(generator(pdf["prompt"].iloc[i:i + 1]))[0], None))
                    except Exception as e:
                        got.append((None, f"{type(e).__name__}: {e}"))
                out["answer"], out["error"] = [g[0] for g in got], [g[1] for g in got]
            yield out

    return prompts.select("question_id", "prompt").mapInPandas(run, "question_id long, answer string, error string")


# --------------------------------------------------------------------------- queries


def chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.page_chunks(load_pages(spark, data_dir), CHUNK_WORDS)


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.top_k_chunks(chunks(spark, data_dir), load_questions(spark, data_dir), TOP_K)


def clean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pages(load_pages(spark, data_dir))


def chunks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunks(spark, data_dir)


def tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_tables(load_pages(spark, data_dir))


def store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new store and return its rows."""
    path = run_store_job(spark, data_dir, run_dir(spark, "chunk-store"))
    return spark.read.parquet(path).select("doc_id", "page", "chunk_no", "text", "embedding", "norm", "error")


def retrieve_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits(spark, data_dir)


def contexts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = chunks(spark, data_dir)
    q = load_questions(spark, data_dir)
    return RV.contexts(RV.top_k_chunks(ch, q, TOP_K), ch, q, style="page")


def _answered(hits: DataFrame, source: Column, ctx: DataFrame, questions: DataFrame, template: str,
              generator: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """One row per question with its prompt, answer and the sources of its hits in rank order."""
    prompts = materialize(RV.build_prompts(ctx, questions, template).select("question_id", "question", "prompt"), "prompts")
    sources = hits.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", source.alias("s")))).alias("__s"))
    out = prompts.join(answer(prompts, generator), "question_id").join(sources, "question_id", "left")
    cited = F.coalesce(F.col("__s.s"), F.array().cast("array<string>"))
    return out.select("question_id", "question", "prompt", "answer", cited.alias("sources"), "error")


def answers(spark: SparkSession, data_dir: str, generator: Callable[[pd.Series], pd.Series] = RV.best_passage_generator) -> DataFrame:
    """Answer every question from its retrieved page chunks."""
    ch = chunks(spark, data_dir)
    q = load_questions(spark, data_dir)
    h = materialize(RV.top_k_chunks(ch, q, TOP_K), "page-hits")
    source = F.format_string("%s p.%d #%d", "doc_id", "page", "chunk_no")
    return _answered(h, source, RV.contexts(h, ch, q, style="page"), q, PAGE_PROMPT, generator)


def search(spark: SparkSession, store_path: str, questions: DataFrame, embedder: Callable) -> DataFrame:
    """The chunks of a saved store most similar to each question, with their text. ``embedder`` must be the store's own."""
    store = spark.read.parquet(store_path)
    found = RV.search_store(store, questions, embedder, TOP_K)
    return found.join(store.select("doc_id", "page", "chunk_no", "text"), ["doc_id", "page", "chunk_no"]).select(
        "question_id", "rank", "doc_id", "page", "chunk_no", "score", "text"
    )


def spreadsheet_answers(blocks: DataFrame, questions: DataFrame, embedder: Callable = RV.letter_counts,
                        generator: Callable[[pd.Series], pd.Series] = RV.best_passage_generator) -> DataFrame:
    """Answer every question from the blocks of spreadsheet rows most similar to it, citing row ranges."""
    store = materialize(RV.embed(blocks, "chunk", embedder), "row-block-store")
    h = RV.search_store(store, questions, embedder, TOP_K, chunk_keys=["chunk_id"])
    h = materialize(h.join(store.select("chunk_id", "row_start", "row_end", "chunk"), "chunk_id"), "row-hits")
    ctx = RV.contexts(h.select("question_id", "rank", "chunk_id"), store, questions, style="rows", keys=["chunk_id"])
    return _answered(h, F.format_string("%d-%d", "row_start", "row_end"), ctx, questions, ROWS_PROMPT, generator)


def search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chunk store with letter counts as vectors, then search it for every question."""
    path = run_store_job(spark, data_dir, run_dir(spark, "chunk-store"), embedder=RV.letter_counts)
    return search(spark, path, load_questions(spark, data_dir), RV.letter_counts)


def spreadsheet_answers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return spreadsheet_answers(row_chunks_query(spark, data_dir), load_questions(spark, data_dir))


def answers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers(spark, data_dir)


# --------------------------------------------------------------------------- SQL for DuckDB checks
# DuckDB statement over the raw pages stating what the page cleaning returns.

CLEAN_PAGES = r"""SELECT doc_id, page,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), '-(\r\n|\n|\r)', '', 'g'),
    '\r\n|\n|\r', ' ', 'g'), '[\s\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1c}-\x{1f}]+', ' ', 'g'),
    '^ | $', '', 'g') AS text
FROM (SELECT * FROM report_pages QUALIFY row_number() OVER (PARTITION BY doc_id, page) = 1)"""
