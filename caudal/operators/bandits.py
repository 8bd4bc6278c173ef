"""Reward-log estimators for multi-armed experiments.

One ordered pass numbers the events of each experiment (see :func:`caudal.operators.ordering.running_aggregates`;
an experiment may hold a large share of the log). From then on an experiment is cut into blocks of equally many rounds.
Each block starts from the totals of the arms played before it, so blocks are followed independently, one event at a
time, and an event touches only the arm it plays: the cost doesn't grow with the number of arms, except where a
result holds a value for every arm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.ordering import _null_safe_join, running_aggregates
from caudal.session import partitions_for

ORDER = ["occurred_at", "event_id"]
BLOCK_ROUNDS = 1 << 14
#: Arm values held at once while a block is followed.
MOST_CELLS = 1_000_000


def one_per_event(log: DataFrame) -> DataFrame:
    """One row per event_id, dealt over more partitions the longer the log is, so that a task's share doesn't grow with it."""
    return log.repartition(partitions_for(log.sparkSession, log.count()), "event_id").dropDuplicates(["event_id"])


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical), rewards not null.

    Repeats are copies, so the null filter runs before the dedupe shuffle and is pushed into
    the Parquet scan."""
    return one_per_event(log.where(F.col("reward").isNotNull()))


def event_rounds(events: DataFrame) -> DataFrame:
    """Add ``round`` and ``cum_reward`` of each event, and ``k_exp``, the largest arm, and ``n_rounds`` of its experiment."""
    return running_aggregates(events, ["experiment"], ORDER, {
        "round": ("sum", F.lit(1).cast("long")), "cum_reward": ("sum", F.col("reward")),
        "k_exp": ("group_max", F.col("arm")), "n_rounds": ("group_sum", F.lit(1).cast("long"))})


def in_blocks(rounds: DataFrame, block_rounds: int) -> DataFrame:
    return rounds.withColumn("block", F.expr(f"(round - 1) div {block_rounds}"))


def totals_before_blocks(rounds: DataFrame, block_rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """``plays``, ``rewards`` and ``wins`` (positive rewards) of each arm before each block; only arms played by then have a row."""
    played = in_blocks(rounds, block_rounds).groupBy("experiment", "k_exp", "n_rounds", "block", "arm").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("reward").alias("rewards"), F.count_if(F.col("reward") > 0).alias("wins"))
    # One row per block and arm played in it: at most a row for every round, and few for a hot arm.
    upto = Window.partitionBy("experiment", "arm").orderBy("block")
    sums = played.select("experiment", "k_exp", "arm", "block", *[F.sum(c).over(upto).alias(c) for c in ("plays", "rewards", "wins")],
                         F.coalesce(F.lead("block").over(upto), F.expr(f"(n_rounds - 1) div {block_rounds}")).alias("__last"))
    # A total holds from the next block up to the one in which the arm is played again.
    return sums.where("block < __last").withColumn("block", F.explode(F.sequence(F.col("block") + 1, F.col("__last")))).drop("__last")


class BestArm:
    """The arm with the highest mean reward so far; an unplayed arm counts as 0, and ties go to the lowest arm.

    Arms whose mean isn't a number never lead. ``left_out`` names an arm that doesn't compete.
    """

    def __init__(self, k: int, left_out: int = 0):
        self.k, self.left_out = k, left_out
        self.totals, self.means, self.ranked, self.unplayed = {}, {}, [], 1

    def add(self, arm: int, plays: int, rewards: float, wins: int) -> None:
        n, s = self.totals.get(arm, (0, 0.0))
        self.totals[arm] = n, s = n + plays, s + rewards
        mean = self.means[arm] = s / n
        if arm != self.left_out and mean == mean:
            heappush(self.ranked, (-mean, arm))

    def look(self) -> tuple[float, int]:
        """The best mean and its arm; not a number and 0 if no arm competes."""
        ranked, means = self.ranked, self.means
        while ranked and -ranked[0][0] != means[ranked[0][1]]:
            heappop(ranked)
        while self.unplayed in means or self.unplayed == self.left_out:
            self.unplayed += 1
        best = ranked[0] if ranked else (np.nan, 0)
        if self.unplayed <= self.k and (not ranked or (0.0, self.unplayed) < best):
            best = (0.0, self.unplayed)
        return -best[0], best[1]


class Lead(BestArm):
    """By how much the mean of the left-out arm exceeds that of the best other arm."""

    def look(self) -> float:
        return self.means.get(self.left_out, 0.0) - super().look()[0]


class ArmTable:
    """Plays, wins and mean reward of every arm, as the rows of a matrix."""

    def __init__(self, k: int):
        self.table, self.rewards = np.zeros((3, k)), np.zeros(k)

    def add(self, arm: int, plays: int, rewards: float, wins: int) -> None:
        i = arm - 1
        self.rewards[i] += rewards
        self.table[0, i] += plays
        self.table[1, i] += wins
        self.table[2, i] = self.rewards[i] / self.table[0, i]

    def look(self) -> np.ndarray:
        return self.table.copy()


def follow(
    rounds: DataFrame,
    keep: list[str],
    arms: Callable[[int], BestArm | ArmTable],
    results: Callable[[pd.DataFrame, list], dict],
    fields: str,
    after: bool = False,
    block_rounds: int = BLOCK_ROUNDS,
) -> DataFrame:
    """The columns ``keep`` of every event, and ``fields`` from what its experiment's arms looked like.

    ``arms`` is called with the largest arm number and gives an object that sums up plays. It is looked at before
    each event, or ``after`` it; ``results`` turns some events and these looks into the new columns.
    """
    state = ["experiment", "block", "k_exp", "round", "arm", "plays", "rewards", "wins"]
    events = in_blocks(rounds, block_rounds).withColumns({"plays": F.lit(1).cast("long"), "rewards": F.col("reward"), "wins": (F.col("reward") > 0).cast("long")})
    events = events.select(*dict.fromkeys([*state, *keep]))
    starts = totals_before_blocks(rounds, block_rounds).withColumn("round", F.lit(0).cast("long"))
    # Rows of round 0 bring the totals, so they sort before the events of their block.
    rows = events.unionByName(starts, allowMissingColumns=True).repartition("experiment", "block").sortWithinPartitions("experiment", "block", "round")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = seen_by = None
        for batch in batches:
            if batch.empty:
                continue
            size = max(1, MOST_CELLS // int(batch["k_exp"].max()))
            for first in range(0, len(batch), size):
                part = batch.iloc[first:first + size]
                looks = []
                for experiment, number, k, at, arm, plays, reward, wins in zip(*(part[c].tolist() for c in state)):
                    if (experiment, number) != block:
                        block, seen_by = (experiment, number), arms(k)
                    if at and not after:
                        looks.append(seen_by.look())
                    seen_by.add(arm, plays, reward, wins)
                    if at and after:
                        looks.append(seen_by.look())
                if looks:
                    part = part[part["round"] > 0]
                    yield part[keep].assign(**results(part, looks))

    types = dict(rows.select(*keep).dtypes)
    return rows.mapInPandas(run, ", ".join([f"`{c}` {types[c]}" for c in keep] + [fields]))


def prior_means(rounds: DataFrame, block_rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """For every event, the count and mean reward of strictly earlier plays of its arm."""
    earlier = Window.partitionBy("experiment", "block", "arm").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    events = in_blocks(rounds, block_rounds).select("event_id", "experiment", "arm", "round", "block",
                                                    F.count(F.lit(1)).over(earlier).alias("__n"), F.sum("reward").over(earlier).alias("__s"))
    starts = totals_before_blocks(rounds, block_rounds).select("experiment", "block", "arm", "plays", "rewards")
    n = F.col("__n") + F.coalesce("plays", F.lit(0))
    s = F.coalesce("__s", F.lit(0.0)) + F.coalesce("rewards", F.lit(0.0))
    return _null_safe_join(events, starts, ["experiment", "block", "arm"], "left").select(
        "event_id", "experiment", "arm", "round", n.alias("prior_n"), F.when(n > 0, s / n).alias("prior_mean"))


def arm_value_history(rounds: DataFrame, block_rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """One row per experiment, round and arm 1..K of the experiment."""

    def values(events: pd.DataFrame, looks: list) -> dict:
        return {"__n": [t[0] for t in looks], "__v": [t[2] for t in looks]}

    df = follow(rounds, ["experiment", "round", "arm"], ArmTable, values, "__n array<double>, __v array<double>", after=True, block_rounds=block_rounds)
    df = df.select("experiment", "round", F.col("arm").alias("played_arm"), F.posexplode(F.arrays_zip("__n", "__v")).alias("__i", "__a"))
    return df.select("experiment", "round", (F.col("__i") + 1).alias("arm"), "played_arm",
                     F.col("__a.__n").cast("long").alias("n_plays"), F.col("__a.__v").alias("value"))


def stopping_rounds(rounds: DataFrame, target: int = 4, threshold: float = 0.05, patience: int = 100, block_rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """First round at which arm ``target`` has led every other arm by more than ``threshold``
    for ``patience`` consecutive rounds. One row per experiment whose largest arm >= target."""

    def leads(events: pd.DataFrame, looks: list) -> dict:
        return {"lead": looks}

    df = follow(rounds.where(F.col("k_exp") >= target), ["experiment", "round"], lambda k: Lead(k, target), leads, "lead double", after=True, block_rounds=block_rounds)
    # Not a number compares as the largest value in Spark, but is no lead.
    df = in_blocks(df, block_rounds).withColumn("__miss", F.when(F.isnan("lead") | (F.col("lead") <= threshold), F.col("round")))
    upto = Window.partitionBy("experiment", "block").orderBy("round")
    df = df.withColumn("__miss", F.max("__miss").over(upto))
    # One row per block.
    blocks = df.groupBy("experiment", "block").agg(F.max("__miss").alias("__miss"))
    earlier = Window.partitionBy("experiment").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("experiment", "block", F.max("__miss").over(earlier).alias("__before"))
    df = _null_safe_join(df, blocks, ["experiment", "block"])
    hit = F.col("round") - F.coalesce("__miss", "__before", F.lit(0)) >= patience
    return df.groupBy("experiment").agg(
        F.max("round").alias("rounds"),
        F.min(F.when(hit, F.col("round"))).alias("stop_round"),
        F.min_by(F.when(hit, F.col("lead")), F.when(hit, F.col("round"))).alias("lead_at_stop"),
    )


def greedy_arms(rounds: DataFrame, keep: list[str], block_rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """Add ``greedy_arm``: the arm with the largest value over strictly earlier rounds (0 for an unplayed arm, ties to the lowest arm)."""
    return follow(rounds, keep, BestArm, lambda events, looks: {"greedy_arm": [arm for _, arm in looks]}, "greedy_arm int", block_rounds=block_rounds)


def replay_greedy(rounds: DataFrame, block_rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """What always playing the best arm so far would have earned, estimated from the log.

    An event counts for the policy when its arm is the greedy one. One row per experiment; null means where no event matches."""
    df = greedy_arms(rounds, ["experiment", "arm", "reward"], block_rounds)
    match = F.col("greedy_arm") == F.col("arm")
    out = df.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(match).alias("n_matched"),
        F.avg("reward").alias("logged_mean"),
        F.avg(F.when(match, F.col("reward"))).alias("policy_mean"),
    )
    return out.withColumn("uplift", F.col("policy_mean") - F.col("logged_mean"))


# --------------------------------------------------------------------------- policies


def epsilon_greedy(rounds: DataFrame, seed: int = 42, decay: float = 0.999, eps0: float | None = None) -> DataFrame:
    """Replay the log as requests and assign each with epsilon-greedy on earlier rounds.

    Explore with probability ``eps0 * decay**(round-1)`` (``eps0`` defaults to the logged
    epsilon); exploring picks an arm uniformly from 1..K, otherwise the arm with the best value
    so far, lowest index on ties. Draws are seeded hashes of the event id.
    """
    from caudal.operators.sampling import hash_uniform

    base_eps = F.col("epsilon") if eps0 is None else F.lit(float(eps0))
    eps_t = base_eps * F.pow(F.lit(float(decay)), F.col("round") - 1)
    best = F.col("greedy_arm")
    u = hash_uniform(seed, ["experiment", "event_id"], salt=1)
    u_arm = hash_uniform(seed, ["experiment", "event_id"], salt=2)
    explore = u < eps_t
    random_arm = (F.floor(u_arm * F.col("k_exp")) + 1).cast("int")
    return greedy_arms(rounds, ["experiment", "event_id", "round", "epsilon", "arm", "k_exp"]).select(
        "experiment",
        "event_id",
        "round",
        eps_t.alias("epsilon_t"),
        explore.alias("explore"),
        "greedy_arm",
        F.when(explore, random_arm).otherwise(best).alias("assigned_arm"),
        F.col("arm").alias("logged_arm"),
    )


_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _uniforms(keys: np.ndarray, stream: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = _splitmix(keys ^ _splitmix(np.full_like(keys, np.uint64(stream))))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def gamma_draws(shape: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Gamma(shape, 1) draws for shape >= 1 (Marsaglia-Tsang), one per key, from hashed
    uniforms so each draw depends only on its key."""
    d = shape - 1.0 / 3.0
    c = 1.0 / np.sqrt(9.0 * d)
    out = np.full(shape.shape, np.nan)
    todo = np.ones(shape.shape, dtype=bool)
    attempt = 0
    while todo.any():
        u1, u2, u3 = (_uniforms(keys, 3 * attempt + j + 1) for j in range(3))
        x = np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)
        v = (1.0 + c * x) ** 3
        with np.errstate(invalid="ignore", divide="ignore"):
            ok = (v > 0) & (np.log(u3) < 0.5 * x * x + d - d * v + d * np.log(np.where(v > 0, v, 1.0)))
        take = todo & ok
        out[take] = (d * v)[take]
        todo &= ~ok
        attempt += 1
    return out


def thompson_draws(events: pd.DataFrame, looks: list[np.ndarray], seed: int) -> dict:
    """Draw from the Beta posterior of every arm of each event; the arm with the largest draw (lowest on ties) and that draw."""
    k = events["k_exp"].to_numpy()
    plays, wins = np.zeros((len(k), k.max())), np.zeros((len(k), k.max()))
    for i, table in enumerate(looks):
        plays[i, :k[i]], wins[i, :k[i]] = table[0], table[1]
    arms = np.arange(k.max(), dtype=np.uint64)
    ids = events["event_id"].to_numpy().astype(np.int64).view(np.uint64)
    base = _splitmix(ids[:, None] ^ np.uint64(seed)) ^ _splitmix(arms[None, :] + np.uint64(1))
    x = gamma_draws(1 + wins, base)
    y = gamma_draws(1 + plays - wins, _splitmix(base ^ np.uint64(0xA5A5A5A5)))
    p = np.where(arms[None, :] < k[:, None], x / (x + y), -np.inf)
    best = np.argmax(p, axis=1)
    return {"assigned_arm": best + 1, "draw": p[np.arange(len(best)), best]}


def thompson(rounds: DataFrame, seed: int = 42, block_rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """Replay the log as requests and assign each by Thompson sampling on earlier rounds:
    Beta(1 + positive rewards, 1 + other rewards) per arm, largest draw wins."""
    df = follow(rounds, ["experiment", "event_id", "round", "arm", "k_exp"], ArmTable, lambda events, looks: thompson_draws(events, looks, seed),
                "assigned_arm int, draw double", block_rounds=block_rounds)
    return df.select("experiment", "event_id", "round", F.col("arm").alias("logged_arm"), "assigned_arm", "draw")
