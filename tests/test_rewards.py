import collections
import datetime as dt
import math
import random

import pytest
from helpers import assert_matches_sql

from caudal.operators import bandits as B
from caudal.plans import rewards as R


def test_reward_queries_match_sql(spark, sf, con):
    assert_matches_sql(R.running_rewards_query(spark, sf), con, R.RUNNING_REWARDS)
    assert_matches_sql(R.prior_means_query(spark, sf), con, R.PRIOR_MEANS)
    assert_matches_sql(R.beta_posteriors_query(spark, sf), con, R.BETA_POSTERIORS)
    assert_matches_sql(R.final_values_query(spark, sf), con, R.ARM_FINAL_VALUES)
    assert_matches_sql(R.replay_greedy_query(spark, sf), con, R.GREEDY_REPLAY)
    assert_matches_sql(R.value_history_query(spark, sf), con, R.ARM_VALUE_HISTORY)
    assert_matches_sql(R.stopping_round_query(spark, sf), con, R.STOPPING_ROUNDS)


def test_value_history_laws(spark, odd):
    rows = R.value_history_query(spark, odd).collect()
    per_round = collections.defaultdict(list)
    for r in rows:
        per_round[(r.experiment, r["round"])].append(r)
    for (exp, rnd), arms in per_round.items():
        assert sum(a.n_plays for a in arms) == rnd
        assert all(a.value == 0.0 for a in arms if a.n_plays == 0)


def test_stopping_round_streak(spark, sf):
    for r in R.stopping_round_query(spark, sf).collect():
        assert (r.stop_round is None) == (r.lead_at_stop is None)
        if r.stop_round is not None:
            assert 100 <= r.stop_round <= r.rounds and r.lead_at_stop > 0.05


def test_approx_quantiles_rank_error(spark, sf, con):
    got = {(r.experiment, r.arm): r for r in R.approx_quantiles_query(spark, sf).collect()}
    vals = collections.defaultdict(list)
    rows = con.execute("SELECT experiment, arm, reward FROM (SELECT DISTINCT * FROM reward_log) WHERE reward IS NOT NULL")
    for e, a, x in rows.fetchall():
        vals[(e, a)].append(x)
    for k, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[k].n == n
        for q, v in ((0.1, got[k].p10), (0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_policies_assign_known_arms(spark, sf):
    for r in R.thompson_query(spark, sf).limit(2000).collect():
        assert 1 <= r.assigned_arm and 0.0 <= r.draw <= 1.0
    for r in R.epsilon_greedy_query(spark, sf).limit(2000).collect():
        assert r.assigned_arm >= 1 and (r.explore or r.assigned_arm == r.greedy_arm)


@pytest.fixture(scope="module")
def many_arms(spark):
    """Two made-up experiments, one of them with 10,000 arms, and what each event saw before it, by brute force."""
    rng, start, rows, seen = random.Random(5), dt.datetime(2024, 1, 1), [], {}
    for experiment, k, n in (("few", 4, 300), ("many", 10_000, 900)):
        plays, rewards = collections.Counter(), collections.Counter()
        for i in range(n):
            arm = k if i == 5 else rng.choice([1, 2, 3, 4, rng.randint(1, k)])
            reward = rng.choice([-1.0, -0.5, 0.0, 0.5, 1.0]) + (arm == 4)
            best = max([(rewards[a] / plays[a], -a) for a in plays] + [(0.0, -min(set(range(1, len(plays) + 2)) - set(plays)))] * (len(plays) < k))
            rows.append((len(rows), experiment, start + dt.timedelta(seconds=i // 3), arm, reward, 0.1))
            seen[len(rows) - 1] = (i + 1, plays[arm], rewards[arm] / plays[arm] if plays[arm] else None, -best[1])
            plays[arm] += 1
            rewards[arm] += reward
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, "event_id long, experiment string, occurred_at timestamp, arm int, reward double, epsilon double")
    return B.event_rounds(log).persist(), seen


@pytest.mark.parametrize("block_rounds", [7, B.BLOCK_ROUNDS])
def test_thousands_of_arms_by_brute_force(many_arms, block_rounds):
    rounds, seen = many_arms
    prior = {r.event_id: (r["round"], r.prior_n, r.prior_mean) for r in B.prior_means(rounds, block_rounds).collect()}
    assert prior == {e: s[:3] for e, s in seen.items()}
    greedy = {r.event_id: r.greedy_arm for r in B.greedy_arms(rounds, ["event_id"], block_rounds).collect()}
    assert greedy == {e: s[3] for e, s in seen.items()}


def test_results_do_not_depend_on_blocks(many_arms):
    rounds = many_arms[0].where("experiment = 'few'")
    for job in (B.arm_value_history, B.thompson, lambda r, block_rounds: B.stopping_rounds(r, patience=20, block_rounds=block_rounds)):
        small, whole = (sorted(map(tuple, job(rounds, block_rounds=b).collect())) for b in (7, 1000))
        assert small == whole and small


def test_history_holds_every_arm(many_arms):
    rows = B.arm_value_history(many_arms[0].where("experiment = 'many' AND round <= 20")).where("round = 20").collect()
    assert len(rows) == 10_000 and sum(r.n_plays for r in rows) == 20
