"""Mix sources to target weights by weighted fair queueing.

A source's documents queue in a shuffled order. Each copy of a document gets a virtual finish time: the
words that its source has sent by then, divided by the source's target. Served in that order, all
sources make even progress, and as the targets add up to the budget, the budget is used up at time 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.common import read_table, row_hash, running_total, word_count

#: Weights dealt to the sources in order of their names, again and again.
WEIGHTS = (5, 2, 1)
#: A document is used this often at most.
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, copies: int = MOST_COPIES) -> DataFrame:
    """Targets for ``queue`` (a source's key), ``source`` and ``source_size``, of which there is one row for each source.

    The sources share the sum of all sizes by weight. A target stops at ``copies`` times its source's
    size, and the others share the rest by weight, until none is above.
    """
    names, level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fills_at", "queue")
    earlier = level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(names) - 1) % len(weights) + 1)
    full = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size").cast("double") * copies).withColumn("fills_at", F.col("cap") / F.col("weight"))
    # What a unit of weight gets if the sources that fill up earlier are full. It rises as long as sources fill up below it.
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (full.withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .select("queue", "source_size", F.least("cap", F.col("share") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, copies: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target``, ``copies``, ``taken`` (words used) and ``finish`` to all documents.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is a source too. ``finish`` is the virtual
    finish time of a document's first copy. A copy is served if half of it fits under the target, so a
    source misses its target by half a document at most. Documents without words take nothing; where a
    whole source has none, each is served once. Rows with the same id and size may swap places.
    Columns of the added names are replaced.
    """
    sized = (docs.withColumn("size", word_count(F.col("text"))).withColumn("place__", row_hash(F.col("doc_id"), F.col("text"), seed))
             .withColumn("queue", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))))
    sums = sized.groupBy("queue").agg(F.max("source").alias("source"), F.sum("size").alias("source_size"))
    queued = running_total(sized.drop("source_size", "target"), "queue", "place__", "size", "sent__", source_targets(sums, weights, copies))
    served = F.floor((F.col("target") - F.col("sent__") + F.col("size") / 2) / F.when(F.col("source_size") > 0, F.col("source_size"))) + 1
    return (queued.withColumn("copies", F.coalesce(F.least(F.greatest(served, F.lit(0)), F.lit(copies)), F.lit(1)).cast("int"))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .withColumn("finish", F.coalesce(F.col("sent__") / F.when(F.col("target") > 0, F.col("target")), F.lit(0.0)))
            .drop("place__", "sent__", "queue"))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents, one row for each copy served, with the columns of ``docs`` and in serving order."""
    mixed = mix_sources(docs.select(F.struct("*").alias("row__"), "doc_id", "text", "source").drop("text").withColumn("text", F.col("row__.text")), **options)
    # A source sends all its documents once before it repeats any.
    again = F.coalesce(F.col("source_size") / F.when(F.col("target") > 0, F.col("target")), F.lit(0.0))
    copies = mixed.where("copies > 0").withColumn("copy__", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return (copies.withColumn("finish", F.col("finish") + F.col("copy__") * again).repartitionByRange("finish", "doc_id")
            .sortWithinPartitions("finish", "doc_id").select("row__.*"))


def mix_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and with how many words, every document enters the mix."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "finish")
