"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the stage before has kept. Its result is written to the shared folder and
read again, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.llm.common import read_table
from caudal.llm.decontaminate import without_benchmark_items
from caudal.llm.jaccard_join import keep_one_of_each
from caudal.llm.mixing import mixed_corpus
from caudal.llm.quality import keep_good_documents
from caudal.llm.sharding import shard_documents, topology
from caudal.session import materialize


def reject_bad(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, finds neither poor nor toxic."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose word shingles nearly agree. Documents without words are in no group and stay."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item, edited copies included."""
    return without_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the order of the mix, repeated or left out so that each source gets its share of words."""
    return mixed_corpus(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard, one of 40, and its slot there."""
    return shard_documents(docs, topology(40))


STAGES = [
    ("quality classifier", reject_bad),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded training corpus from the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
