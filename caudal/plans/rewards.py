"""Decision-log analytics for live multi-armed experiments.

Events are the distinct ``event_id`` of the log (repeated deliveries are identical) with a
non-null reward; within an experiment they are ordered by ``occurred_at`` then ``event_id``
and numbered by ``round`` from 1. Late deliveries keep their place by ``occurred_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.operators import bandits as B
from caudal.operators.quantiles import exact_quantiles
from caudal.sources.tables import read_table


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reward_log")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.distinct_events(load_log(spark, data_dir))


def rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.event_rounds(events(spark, data_dir))


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per distinct event_id, every column kept (null rewards included)."""
    return B.one_per_event(log)


def write_log_table(log: DataFrame, path: str) -> None:
    """Write the deduplicated log partitioned by experiment and event day."""
    (
        dedupe_log(log)
        .withColumn("event_day", F.to_date("occurred_at"))
        .write.mode("errorifexists")
        .partitionBy("experiment", "event_day")
        .parquet(path)
    )


def arm_final_values(ev: DataFrame) -> DataFrame:
    """Per experiment and arm: plays, total, mean and exact median reward; the leader marked."""
    agg = ev.groupBy("experiment", "arm").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.sum("reward").alias("total_reward"),
        F.avg("reward").alias("mean_reward"),
    )
    med = exact_quantiles(ev, "reward", [0.5], by=["experiment", "arm"], names=["median_reward"]).drop("n")
    out = agg.join(med, ["experiment", "arm"])
    # One row per experiment and arm: a small table, so a per-experiment window is cheap.
    w = Window.partitionBy("experiment").orderBy(F.col("mean_reward").desc(), F.col("arm"))
    return out.withColumn("best", F.row_number().over(w) == 1).select(
        "experiment", "arm", "n_plays", "total_reward", "mean_reward", "median_reward", "best"
    )


def beta_posteriors(ev: DataFrame) -> DataFrame:
    """Beta posterior per experiment and arm with positive rewards as successes."""
    agg = ev.groupBy("experiment", "arm").agg(
        (1 + F.count_if(F.col("reward") > 0)).cast("double").alias("alpha"),
        (1 + F.count_if(~(F.col("reward") > 0))).cast("double").alias("beta"),
    )
    return agg.withColumn("post_mean", F.col("alpha") / (F.col("alpha") + F.col("beta")))


def approx_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per experiment and arm.

    ``percentile_approx`` merges fixed-size sketches, so the cost is one partial aggregation
    over the log; the rank error is at most n/accuracy.
    """
    q = F.percentile_approx("reward", [0.1, 0.5, 0.9], accuracy)
    return ev.groupBy("experiment", "arm").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "experiment", "arm", "n",
        F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"),
    )


def running_rewards(r: DataFrame) -> DataFrame:
    return r.select(
        "event_id", "experiment", "round", "cum_reward", (F.col("cum_reward") / F.col("round")).alias("running_mean")
    )


# --------------------------------------------------------------------------- queries


def dedupe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_log(load_log(spark, data_dir))


def value_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.arm_value_history(rounds(spark, data_dir))


def final_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_final_values(events(spark, data_dir))


def stopping_round_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.stopping_rounds(rounds(spark, data_dir)).select("experiment", "rounds", "stop_round", "lead_at_stop")


def replay_greedy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.replay_greedy(rounds(spark, data_dir))


def beta_posteriors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return beta_posteriors(events(spark, data_dir))


def epsilon_greedy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.epsilon_greedy(rounds(spark, data_dir))


def thompson_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.thompson(rounds(spark, data_dir))


def prior_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.prior_means(rounds(spark, data_dir))


def running_rewards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_rewards(rounds(spark, data_dir))


def approx_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(events(spark, data_dir))


# --------------------------------------------------------------------------- SQL for DuckDB checks
# DuckDB statements over the raw log stating what the round-based queries return.

_EVENTS_CTE = """ev AS (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY occurred_at, event_id) AS round
  FROM (SELECT * FROM reward_log QUALIFY row_number() OVER (PARTITION BY event_id) = 1) WHERE reward IS NOT NULL
)"""

RUNNING_REWARDS = "WITH " + _EVENTS_CTE + """
SELECT event_id, experiment, round,
  sum(reward) OVER (PARTITION BY experiment ORDER BY round) AS cum_reward,
  sum(reward) OVER (PARTITION BY experiment ORDER BY round) / round AS running_mean
FROM ev"""

PRIOR_MEANS = "WITH " + _EVENTS_CTE + """
SELECT event_id, experiment, arm, round,
  count(*) OVER w AS prior_n,
  avg(reward) OVER w AS prior_mean
FROM ev
WINDOW w AS (PARTITION BY experiment, arm ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

BETA_POSTERIORS = "WITH " + _EVENTS_CTE + """
SELECT experiment, arm, 1.0 + count(*) FILTER (WHERE reward > 0) AS alpha,
  1.0 + count(*) FILTER (WHERE NOT reward > 0) AS beta,
  (1.0 + count(*) FILTER (WHERE reward > 0)) / (2.0 + count(*)) AS post_mean
FROM ev GROUP BY experiment, arm"""

ARM_FINAL_VALUES = "WITH " + _EVENTS_CTE + """,
a AS (SELECT experiment, arm, count(*) AS n_plays, sum(reward) AS total_reward, avg(reward) AS mean_reward,
        quantile_cont(reward, 0.5) AS median_reward FROM ev GROUP BY experiment, arm)
SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY mean_reward DESC, arm) = 1 AS best FROM a"""

GREEDY_REPLAY = "WITH " + _EVENTS_CTE + """,
k AS (SELECT experiment, unnest(range(1, max(arm) + 1)) AS cand FROM ev GROUP BY experiment),
v AS (SELECT event_id, ev.experiment, arm, reward, cand,
        coalesce(avg(reward) FILTER (WHERE arm = cand) OVER (PARTITION BY ev.experiment, cand ORDER BY round
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS value
      FROM ev JOIN k ON ev.experiment = k.experiment),
m AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY value DESC, cand) = 1)
SELECT experiment, count(*) AS n_events, count(*) FILTER (WHERE arm = cand) AS n_matched, avg(reward) AS logged_mean,
  avg(reward) FILTER (WHERE arm = cand) AS policy_mean,
  avg(reward) FILTER (WHERE arm = cand) - avg(reward) AS uplift
FROM m GROUP BY experiment"""

_HISTORY_CTES = _EVENTS_CTE + """,
k AS (SELECT experiment, unnest(range(1, max(arm) + 1)) AS cand FROM ev GROUP BY experiment),
h AS (SELECT ev.experiment, round, cand::INT AS arm, arm AS played_arm,
        count(*) FILTER (WHERE arm = cand) OVER w AS n_plays, coalesce(avg(reward) FILTER (WHERE arm = cand) OVER w, 0) AS value
      FROM ev JOIN k ON ev.experiment = k.experiment
      WINDOW w AS (PARTITION BY ev.experiment, cand ORDER BY round))"""

ARM_VALUE_HISTORY = "WITH " + _HISTORY_CTES + " SELECT * FROM h"

STOPPING_ROUNDS = "WITH " + _HISTORY_CTES + """,
l AS (SELECT experiment, round, max(value) FILTER (WHERE arm = 4) - max(value) FILTER (WHERE arm <> 4) AS lead
      FROM h GROUP BY experiment, round HAVING max(arm) >= 4),
s AS (SELECT *, round - coalesce(max(round) FILTER (WHERE NOT lead > 0.05) OVER (PARTITION BY experiment ORDER BY round), 0) AS streak FROM l)
SELECT experiment, max(round) AS rounds, min(round) FILTER (WHERE streak >= 100) AS stop_round,
  min(lead) FILTER (WHERE round = stop) AS lead_at_stop
FROM (SELECT *, min(round) FILTER (WHERE streak >= 100) OVER (PARTITION BY experiment) AS stop FROM s) GROUP BY experiment"""
