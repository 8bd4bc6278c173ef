"""The whole corpus pipeline on awkward tables: each stage's decisions hold in the final corpus."""

from collections import Counter

import corpus_pipeline
from caudal.llm.decontaminate import BenchmarkIndex
from caudal.session import run_dir


def test_odd_rows_pass_all_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = corpus_pipeline.run(spark, odd)
    assert set(got.columns) == {*docs.columns, "size", "shard", "slot"}
    rows = got.select(*docs.columns, "shard", "slot").collect()
    assert rows and {tuple(r)[:len(docs.columns)] for r in rows} <= {tuple(r) for r in docs.collect()}
    # The mix repeats a document up to three times. Beyond that, no text comes twice.
    texts = {" ".join((r.text or "").lower().split()) for r in rows if (r.text or "").strip()}
    names = {(r.doc_id, r.text) for r in rows if (r.text or "").strip()}
    assert len(texts) == len(names) and max(Counter((r.doc_id, r.text) for r in rows if (r.text or "").strip()).values()) <= 3
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").dropna().collect()]
    assert not any(BenchmarkIndex(items).search(r.text for r in rows))
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values()) and set(by_shard) <= set(range(40))


def test_empty_tables_pass_all_stages(spark, odd):
    folder = run_dir(spark, "no-documents")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
