"""Structured Streaming forms of the incremental jobs.

All three read Parquet files as they land in a folder, with an explicit schema, and keep
their progress in a checkpoint folder, so a stopped job restarts where it left off:

* :func:`start_log_ingest` -- the decision log, each event once, partitioned by event day and experiment. Experiments
  are dealt into a fixed number of folders for each day, so that thousands of them don't make a small file each.
* :func:`start_arm_values` -- the same log, and per-arm counts, sums and Beta counts. Each micro-batch appends the
  totals of its own events, and :func:`read_arm_values` adds them up.
* :func:`start_quote_audit` -- quote requests priced as they arrive and appended to an audit log,
  partitioned by the day of receipt.

A repeated delivery may arrive any time later. It is identical, so it belongs to the same day: a batch is compared with
the rows that the table holds for the batch's own days. No ids are kept in memory, and a batch that is
replayed after a crash adds only the rows that it hadn't written yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caudal.plans import pricing as P
from caudal.session import path_exists
from caudal.sources.tables import SCHEMAS

#: The log holds the batch that brought an event.
LOG_SCHEMA = T.StructType([*SCHEMAS["reward_log"].fields, T.StructField("batch_id", T.LongType()), T.StructField("event_day", T.DateType())])

#: Folders of a day among which the log's experiments are dealt.
EXPERIMENT_GROUPS = 16

TOTALS_SCHEMA = "batch_id bigint, experiment string, arm int, n_plays bigint, total_reward double, positives bigint"


def _source(spark: SparkSession, folder: str, table: str, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", "*.parquet")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _same_days(batch: DataFrame, day: str, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows that the table at ``path`` holds for the days of a batch. Only those days' folders are looked at."""
    spark = batch.sparkSession
    days = [r[0] for r in batch.select(day).distinct().collect()]
    folders = [f"{path}/{day}={'__HIVE_DEFAULT_PARTITION__' if d is None else d}" for d in days]
    folders = [f for f in folders if path_exists(spark, f)]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)


def append_new(batch: DataFrame, key: str, partitions: list[str], path: str, schema: T.StructType | str,
               prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Append the rows whose ``key`` the table at ``path`` lacks, one for each key, after ``prepare``.

    Rows with the same key must have the same day, which is the first of ``partitions``."""
    known = _same_days(batch, partitions[0], path, schema).select(F.col(key).alias("known__"))
    new = batch.dropDuplicates([key]).join(known, F.col(key).eqNullSafe(F.col("known__")), "left_anti")
    # One writer task for each folder, so a batch adds one file to it.
    prepare(new).repartition(*partitions).write.mode("append").partitionBy(*partitions).parquet(path)


def append_events(batch: DataFrame, batch_id: int, path: str, partitions: tuple[str, ...] = ("event_day",)) -> DataFrame:
    """Append a batch's new events to the log, and return all that this batch has brought."""
    days = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("event_day", F.to_date("occurred_at"))
    append_new(days, "event_id", list(partitions), path, LOG_SCHEMA)
    return _same_days(days, "event_day", path, LOG_SCHEMA).where(F.col("batch_id") == batch_id)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The decision log, with the columns of its source."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*SCHEMAS["reward_log"].names)


def start_log_ingest(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    def ingest(batch: DataFrame, batch_id: int) -> None:
        group = F.pmod(F.xxhash64("experiment"), F.lit(EXPERIMENT_GROUPS)).cast("int")
        append_events(batch.withColumn("experiment_group", group), batch_id, out, ("event_day", "experiment_group"))

    w = _source(spark, folder, "reward_log", max_files).writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def start_arm_values(spark: SparkSession, folder: str, root: str, checkpoint: str, max_files: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the log in ``root/log``, and append each batch's totals per arm to ``root/totals``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        plays = append_events(batch, batch_id, f"{root}/log").where("reward IS NOT NULL")
        totals = plays.groupBy("batch_id", "experiment", "arm").agg(
            F.count(F.lit(1)).alias("n_plays"), F.sum("reward").alias("total_reward"), F.count_if(F.col("reward") > 0).alias("positives"))
        totals.write.mode("append").parquet(f"{root}/totals")

    w = _source(spark, folder, "reward_log", max_files).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_arm_values(spark: SparkSession, root: str) -> DataFrame:
    """Plays, total and mean reward and Beta counts of each arm, over all batches so far."""
    # A batch that is replayed after a crash appends the same totals again.
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/totals").dropDuplicates(["batch_id", "experiment", "arm"])
    sums = totals.groupBy("experiment", "arm").agg(*[F.sum(c).alias(c) for c in ("n_plays", "total_reward", "positives")])
    return sums.select(
        "experiment", "arm", "n_plays", "total_reward", (F.col("total_reward") / F.col("n_plays")).alias("mean_reward"),
        (1 + F.col("positives")).cast("double").alias("alpha"), (1 + F.col("n_plays") - F.col("positives")).cast("double").alias("beta"))


AUDIT_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, status string, reason string, field string, pago_mes1 double, "
    "total_contrato double, rate_alert boolean, total_alert boolean, logged_at timestamp, received_day date")


def price_for_audit(requests: DataFrame, factors: DataFrame, rate_limit_pct: float = 5.0) -> DataFrame:
    """Status, reason, first payment, total and fixed-limit alerts of each request."""
    v = P.validate_requests(requests, factors)
    ok = F.col("status") == "OK"
    priced = P._with_rates(v, ("f1_ejes", "f1_zona", "f1_operacion"))
    priced = priced.withColumn("pago_mes1", F.when(ok, P._payment(F.lit(1)))).withColumn(
        "total_contrato", F.when(ok, P._contract_total())
    )
    rate = (F.abs(F.col("usd_mensual_pct")) > rate_limit_pct) | (F.abs(F.col("uf_mensual_pct")) > rate_limit_pct)
    return priced.select(
        "request_id", "received_at", "status", "reason", "field", "pago_mes1", "total_contrato",
        F.when(ok, rate).alias("rate_alert"), F.when(ok, F.col("total_contrato") <= 0).alias("total_alert"),
        F.current_timestamp().alias("logged_at"),
    )


def start_quote_audit(spark: SparkSession, folder: str, factors_path: str, log_root: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    factors = spark.read.schema(SCHEMAS["pricing_factors"]).parquet(factors_path)

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.withColumn("received_day", F.to_date("received_at")), "request_id", ["received_day"], log_root, AUDIT_SCHEMA,
                   lambda new: price_for_audit(new, factors).withColumn("received_day", F.to_date("received_at")))

    w = _source(spark, folder, "quote_requests", max_files).writeStream.foreachBatch(log_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_audit_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The outcome of every request, once."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(log_root).drop("received_day")
