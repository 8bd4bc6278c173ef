import numpy as np
from pyspark.sql import functions as F

from caudal.operators.bandits import distinct_events
from caudal.operators.ordering import range_sorted, rank_within, running_aggregates
from caudal.operators.quantiles import exact_quantiles


def _events(spark, path):
    return spark.read.parquet(f"{path}/reward_log.parquet").dropDuplicates(["event_id"]).where("reward is not null")


def test_running_aggregates_match_windows(spark, sf, con):
    ev = _events(spark, sf)
    out = running_aggregates(ev, ["experiment"], ["occurred_at", "event_id"], {
        "rn": ("sum", F.lit(1)), "cum": ("sum", F.col("reward")), "before": ("sum_before", F.col("reward")),
        "mx": ("max", F.col("reward")),
    })
    got = {r.event_id: (r.rn, r.cum, r.before, r.mx) for r in out.collect()}
    want = con.execute("""SELECT event_id, row_number() OVER w, sum(reward) OVER w,
        coalesce(sum(reward) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), max(reward) OVER w
        FROM (SELECT DISTINCT * FROM reward_log WHERE reward IS NOT NULL)
        WINDOW w AS (PARTITION BY experiment ORDER BY occurred_at, event_id)""").fetchall()
    assert len(got) == len(want)
    for e, rn, cum, before, mx in want:
        g = got[e]
        assert g[0] == rn and abs(g[1] - cum) < 1e-9 and abs(g[2] - before) < 1e-9 and g[3] == mx


def test_rank_is_independent_of_partitioning(spark, sf):
    ev = _events(spark, sf).select("experiment", "occurred_at", "event_id")
    a = {r.event_id: r.rn for r in rank_within(ev, ["experiment"], ["occurred_at", "event_id"], num_partitions=3).collect()}
    b = {r.event_id: r.rn for r in rank_within(ev.repartition(11), ["experiment"], ["occurred_at", "event_id"], num_partitions=17).collect()}
    assert a == b


def test_exact_quantiles_with_nulls_and_repeats(spark, odd, odd_con):
    ret = spark.read.parquet(f"{odd}/asset_returns.parquet")
    got = {r.asset_id: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(ret, "ri", [0.0, 0.5, 0.9], by=["asset_id"]).collect()}
    want = odd_con.execute("""SELECT asset_id, count(ri), quantile_cont(ri, 0.0), quantile_cont(ri, 0.5), quantile_cont(ri, 0.9)
        FROM asset_returns WHERE ri IS NOT NULL GROUP BY asset_id""").fetchall()
    assert len(got) == len(want)
    for a, n, q0, q1, q2 in want:
        g = got[a]
        assert g[0] == n and all(abs(x - y) < 1e-12 for x, y in zip(g[1:], (q0, q1, q2)))


def test_global_quantile_of_empty_column_is_one_null_row(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    rows = exact_quantiles(df, "x", [0.5]).collect()
    assert len(rows) == 1 and rows[0].q0 is None


def test_running_aggregates_are_independent_of_partitioning(spark, sf):
    ev = _events(spark, sf)
    aggs = {"rn": ("sum", F.lit(1)), "cum": ("sum", F.col("reward")), "before": ("sum_before", F.col("reward")),
            "mx": ("max", F.col("reward")), "top": ("group_max", F.col("arm")), "all": ("group_sum", F.lit(1))}
    small = {r.event_id: (r.rn, r.cum, r.before, r.mx, r.top, r.all) for r in running_aggregates(ev, ["experiment"], ["occurred_at", "event_id"], aggs, num_partitions=1).collect()}
    ranged = {r.event_id: (r.rn, r.cum, r.before, r.mx, r.top, r.all)
              for r in running_aggregates(ev, ["experiment"], ["occurred_at", "event_id"], aggs, num_partitions=13).collect()}
    assert small.keys() == ranged.keys()
    for k, a in small.items():
        b = ranged[k]
        assert a[0] == b[0] and abs(a[1] - b[1]) < 1e-9 and abs(a[2] - b[2]) < 1e-9 and a[3] == b[3] and a[4:] == b[4:]


def test_quantiles_of_a_value_that_most_rows_share(spark):
    rows = spark.createDataFrame([(x,) for x in [3.0] * 500 + [1.0, 2.0, 9.0, None]], "x double")
    got = exact_quantiles(rows, "x", [0.0, 0.001, 0.5, 1.0]).first()
    assert (got.n, got.q0, got.q2, got.q3) == (503, 1.0, 3.0, 9.0) and abs(got.q1 - 1.502) < 1e-9


def test_rows_of_a_task_do_not_grow_with_the_table(spark):
    log = spark.range(3_000_000).select(F.col("id").alias("event_id"), F.lit("a").alias("experiment"), F.lit(1).alias("arm"), F.lit(0.5).alias("reward"))
    dealt = distinct_events(log).groupBy(F.spark_partition_id()).count()
    assert dealt.agg(F.sum("count"), F.max("count")).first()[0] == 3_000_000
    assert dealt.agg(F.max("count")).first()[0] < 350_000
    # All rewards are equal, and their rows are cut across partitions as well.
    ranked, _ = range_sorted(log, [F.col("reward")])
    assert ranked.groupBy("__pid").count().agg(F.max("count")).first()[0] < 350_000


def test_order_and_quantiles_over_more_partitions_than_the_session_has(spark, monkeypatch):
    monkeypatch.setattr("caudal.session.TASK_ROWS", 100)
    rows = [(None if g == 3 else f"g{g}", i, float(i * 7919 % 50)) for g, n in enumerate((3000, 1, 40, 60)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, x double")
    groups = {g: sorted(x for h, _, x in rows if h == g) for g in ("g0", "g1", "g2", None)}
    got = {r.g: r for r in exact_quantiles(df, "x", [0.0, 0.33, 0.5, 1.0], by=["g"]).collect()}
    assert got.keys() == groups.keys()
    for g, xs in groups.items():
        want = np.quantile(xs, [0.0, 0.33, 0.5, 1.0])
        assert got[g].n == len(xs) and np.allclose([got[g].q0, got[g].q1, got[g].q2, got[g].q3], want, rtol=0, atol=1e-9)
    sums = running_aggregates(df, ["g"], ["i"], {"upto": ("sum", F.col("x")), "n": ("group_sum", F.lit(1))}).collect()
    assert len(sums) == len(rows)
    before = {}
    for r in sorted(sums, key=lambda r: (r.g or "", r.i)):
        before[r.g] = before.get(r.g, 0.0) + r.x
        assert (r.upto, r.n) == (before[r.g], len(groups[r.g]))
    assert all(r.rn == r.i + 1 for r in rank_within(df, ["g"], ["i"]).collect())
