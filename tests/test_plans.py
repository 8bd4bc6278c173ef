import pytest

from caudal.plans import  rewards


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(rewards.beta_posteriors_query(spark, sf))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "reward_log" in line]
    assert scans and all("epsilon" not in s and "received_at" not in s for s in scans)
