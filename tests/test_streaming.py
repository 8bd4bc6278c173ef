import os
import shutil
import tempfile

from pyspark.sql import functions as F
from caudal.plans import rewards as R
from caudal.streaming import jobs as J


def _staged(df, order, parts):
    folder = tempfile.mkdtemp()
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(folder + "/all")
    return sorted(os.path.join(folder, "all", f) for f in os.listdir(folder + "/all") if f.endswith(".parquet")), folder


def test_arm_values_stream_equals_batch_across_restarts(spark, sf):
    log = spark.read.parquet(f"{sf}/reward_log.parquet")
    files, root = _staged(log, [F.col("received_at"), F.col("event_id")], 6)
    src = root + "/src"
    os.makedirs(src)
    for i in range(0, len(files), 2):
        for f in files[i:i + 2]:
            shutil.copy(f, src)
        J.start_arm_values(spark, src, root + "/arms", root + "/ckpt").awaitTermination()
    # A crash after a batch's totals were written and before the stream noted it: the batch runs again.
    last = max((f for f in os.listdir(root + "/ckpt/commits") if f.isdigit()), key=int)
    shutil.copytree(root + "/ckpt", root + "/crashed", ignore=lambda folder, names: [n for n in names if folder.endswith("commits") and n.strip(".").split(".")[0] == last])
    J.start_arm_values(spark, src, root + "/arms", root + "/crashed").awaitTermination()
    totals = spark.read.parquet(root + "/arms/totals").select("batch_id", "experiment", "arm")
    assert totals.count() > totals.distinct().count()
    # The first events are delivered again after all others, when the job has been restarted.
    shutil.copy(files[0], src + "/again.parquet")
    J.start_arm_values(spark, src, root + "/arms", root + "/crashed").awaitTermination()
    # A rerun with nothing new leaves the totals as they are.
    J.start_arm_values(spark, src, root + "/arms", root + "/crashed").awaitTermination()
    got = {(r.experiment, r.arm): r for r in J.read_arm_values(spark, root + "/arms").collect()}
    want = {(r.experiment, r.arm): r for r in R.final_values_query(spark, sf).collect()}
    post = {(r.experiment, r.arm): r for r in R.beta_posteriors_query(spark, sf).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert r.n_plays == want[k].n_plays and abs(r.total_reward - want[k].total_reward) < 1e-9
        assert r.alpha == post[k].alpha and r.beta == post[k].beta


def test_replayed_batch_adds_only_missing_events(spark, data_root, tmp_path):
    log, path = spark.read.parquet(f"{data_root}/sf0.001/reward_log.parquet"), str(tmp_path / "log")
    # A crash left only some of the rows of batch 0 behind.
    J.append_events(log.where("event_id % 3 = 0"), 0, path)
    brought = J.append_events(log, 0, path)
    assert brought.count() == J.read_log(spark, path).count() == log.select("event_id").distinct().count()
    assert J.append_events(log, 1, path).count() == 0
    assert J.read_log(spark, path).exceptAll(log.distinct()).count() == 0


def test_log_folders_do_not_grow_with_experiments(spark, tmp_path):
    rows = spark.range(600).selectExpr(
        "id AS event_id", "concat('exp-', id % 300) AS experiment", "1 AS arm", "0.1D AS epsilon", "0.5D AS reward",
        "timestamp_ntz'2026-01-01 10:00:00' AS occurred_at", "timestamp_ntz'2026-01-01 10:00:01' AS received_at")
    rows.write.parquet(str(tmp_path / "source"))
    for _ in range(2):
        J.start_log_ingest(spark, str(tmp_path / "source"), str(tmp_path / "log"), str(tmp_path / "checkpoint")).awaitTermination()
    assert J.read_log(spark, str(tmp_path / "log")).exceptAll(rows).count() == 0
    assert J.read_log(spark, str(tmp_path / "log")).count() == 600
    files = list((tmp_path / "log").rglob("*.parquet"))
    assert 1 < len(files) <= J.EXPERIMENT_GROUPS
    # All events of an experiment and day are in one folder.
    places = spark.read.parquet(str(tmp_path / "log")).select("experiment", "experiment_group").distinct()
    assert places.count() == 300
