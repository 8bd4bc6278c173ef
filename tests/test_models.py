import numpy as np

from helpers import assert_matches_sql
from caudal.operators.regression import t_two_sided_p
from caudal.plans import markets as M


def test_student_t_tail():
    # Two-sided p of t = 2.0 with 10 degrees of freedom is 0.07338803.
    assert abs(t_two_sided_p(2.0, 10.0) - 0.0733880347707) < 1e-9
    assert abs(t_two_sided_p(0.0, 5.0) - 1.0) < 1e-12


def test_bar_series_match_sql(spark, odd, odd_con):
    assert_matches_sql(M.upsert_query(spark, odd), odd_con, M.CURRENT_BARS)
    assert_matches_sql(M.next_moves_query(spark, odd), odd_con, M.NEXT_MOVES)
    assert_matches_sql(M.sharpe_query(spark, odd), odd_con, M.PRICE_SHARPE)
    assert_matches_sql(M.hit_rates_query(spark, odd), odd_con, M.HIT_RATES)


def test_ledger_equals_sequential_replay(spark, sf):
    bars = {}
    for r in M.upsert_query(spark, sf).where("close is not null").collect():
        bars.setdefault(r.symbol, []).append((r.bar_date, r.close))
    led = {(r.symbol, r.bar_date): r for r in M.ledger_query(spark, sf).collect()}
    for sym, bs in bars.items():
        bs.sort()
        cash, sh = 100.0, 0
        for t in range(len(bs) - 1):
            c, p = bs[t][1], bs[t - 1][1] if t else None
            sig = "HOLD" if p is None or c == p else ("BUY" if c > p else "SELL")
            if sig == "BUY" and sh == 0:
                cash, sh = cash - (c + 0.05), 1
            elif sig == "SELL" and sh == 1:
                cash, sh = cash + (c - 0.05), 0
            r = led[(sym, bs[t][0])]
            assert r.signal == sig and r.shares == sh and abs(r.cash - cash) < 1e-9
            assert abs(r.wealth - (cash + sh * bs[t + 1][1])) < 1e-9


def test_matching_path_bounds(spark, sf):
    for r in M.matching_query(spark, sf).collect():
        assert 0.01 - 1e-12 <= r.p_up <= 0.99 + 1e-12


def test_merge_bars_is_idempotent_and_takes_corrections(spark, sf, tmp_path):
    import datetime

    def files():
        return {str(f.relative_to(tmp_path)) for f in tmp_path.rglob("*.parquet")}

    raw, path = M.load_bars(spark, sf), str(tmp_path / "bars")
    # The older half comes last.
    M.merge_bars(raw.where("ingested_at >= '2024-01-01'"), path)
    first = sorted(M.merge_bars(raw, path).collect(), key=repr)
    assert first == sorted(M.current_bars(raw).collect(), key=repr)
    before = files()
    assert sorted(M.merge_bars(raw, path).collect(), key=repr) == first and files() == before
    # Made-up corrections of one bar: one ingested later, with no close, and one ingested earlier.
    row = first[0]
    late, early = (row.ingested_at + datetime.timedelta(days=d) for d in (3, -3))
    fix = spark.createDataFrame([(row.symbol, row.bar_date, None, 5, late), (row.symbol, row.bar_date, 1.0, 6, early)], "symbol string, bar_date date, close double, volume bigint, ingested_at timestamp_ntz")
    merged = M.merge_bars(fix, path).collect()
    assert {tuple(r) for r in merged} ^ {tuple(r) for r in first} == {tuple(row), (row.symbol, row.bar_date, None, 5, late)} and len(merged) == len(first)
    added = files() - before
    assert len(added) == 1 and f"month={row.bar_date:%Y-%m}/" in added.pop()


class _Draws:
    """Gives out actions in place of random numbers, the same to each run."""

    def __init__(self, actions):
        self.actions = iter(actions)

    def random(self, runs):
        return np.full(runs, {M.SELL: 0.0, M.HOLD: 0.5, M.BUY: 1.0}[next(self.actions)])


def test_backtest_of_given_actions():
    close = np.array([10.0, 12.0, 11.0, 15.0, 14.0])
    # Buys at 10, holds, sells at 11 and can't sell again: 100 - 10 + 11 less two fees.
    wealth = M.trade_at_random(close, "probability_matching", 3, _Draws([M.BUY, M.HOLD, M.SELL, M.SELL]), 0.1, 0.5, 100.0)
    assert wealth.tolist() == [100.0] * 3
    # A second purchase changes nothing; the share counts at the last close.
    wealth = M.trade_at_random(close, "probability_matching", 2, _Draws([M.HOLD, M.BUY, M.BUY, M.HOLD]), 0.1, 0.5, 100.0)
    assert wealth.tolist() == [101.5] * 2


def test_backtest_is_independent_of_partitions(spark):
    bars = spark.range(40).selectExpr("concat('SYMBOL-', id % 2) AS symbol", "date_add(DATE'2024-01-01', CAST(id AS int)) AS bar_date", "100 + 5 * sin(id) AS close")
    a, b = (sorted(map(tuple, M.backtest(bars.repartition(n), runs=20).collect())) for n in (1, 7))
    assert a == b and len(a) == 4 and all(r[3] == 20 and r[5] > 0 for r in a)
