"""Session helpers: where jobs keep their intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task should sort or group at once: some 50 MB for rows of a few columns.
TASK_ROWS = 1 << 18


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and outputs below it, so that every
    executor (and a restarted job) sees the same files. The setting must point at storage
    that all nodes share; it is read from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts lineage: every later use sees exactly the same rows, even when the plan holds
    non-deterministic steps (sampling range partitioners, partition ids) or an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """The session's number of shuffle partitions, or more if that many would hold over :data:`TASK_ROWS` rows each."""
    return max(shuffle_partitions(spark), -(-rows // TASK_ROWS))
