import itertools

import numpy as np
import pytest

from caudal.operators import density
from caudal.operators.density import dbscan, kth_neighbor_distance, neighbor_counts


def _points(spark, n=300, seed=5):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0], [4, 4, 0], [0, 5, 5]], float)
    x = np.vstack([c + rng.normal(0, 0.6, (n // 3, 3)) for c in centers])
    x[:5] = x[5]  # repeated points
    x[-3:] = [[20, 20, 20], [-15, 3, 9], [9, -12, 4]]  # isolated points
    rows = [(i, *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double"), x


@pytest.mark.parametrize("n, seed", [(300, 5), (450, 11)])
def test_dbscan_and_neighbors_equal_brute_force(spark, n, seed):
    df, x = _points(spark, n, seed)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    counts = (d <= 1.5).sum(1)
    got = {r.id: r.n_within for r in neighbor_counts(df, "id", ["a", "b", "c"], 1.5).collect()}
    assert all(got[i] == counts[i] for i in range(len(x)))
    kd = {r.id: r.kdist for r in kth_neighbor_distance(df, "id", ["a", "b", "c"], 5).collect()}
    assert all(abs(kd[i] - np.sort(d[i])[4]) < 1e-12 for i in range(len(x)))
    core = counts >= 5
    comp = -np.ones(len(x), int)
    c = 0
    for i in range(len(x)):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], c
            while stack:
                j = stack.pop()
                for k in np.where((d[j] <= 1.5) & core & (comp < 0))[0]:
                    comp[k] = c
                    stack.append(k)
            c += 1
    want = comp.copy()
    for i in np.where(~core)[0]:
        near = comp[(d[i] <= 1.5) & core]
        want[i] = near.min() if len(near) else -1
    got = {r.id: (r.cluster, r.is_core) for r in dbscan(df, "id", ["a", "b", "c"]).collect()}
    assert all(got[i] == (want[i], core[i]) for i in range(len(x)))


def test_neighbors_across_many_leaves_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(density, "LEAF_POINTS", 16)
    monkeypatch.setattr(density, "VISITORS", 20)
    # Coarse values make many equal points and distances of exactly the radius.
    x = np.random.default_rng(3).normal(0, 1.5, (900, 3)).round(0)
    x[:300] += np.random.default_rng(4).normal(0, 0.3, (300, 3))
    x[0] = [40, -30, 20]
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "id long, a double, b double, c double")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    got = {r.id: r.n_within for r in neighbor_counts(df, "id", ["a", "b", "c"], 1.0).collect()}
    assert got == dict(enumerate((d <= 1.0).sum(1).tolist()))
    for k, self_counts in ((5, True), (1, False)):
        kd = {r.id: r.kdist for r in kth_neighbor_distance(df, "id", ["a", "b", "c"], k, self_counts=self_counts).collect()}
        assert len(kd) == len(x) and all(abs(kd[i] - np.sort(d[i])[k - self_counts]) < 1e-12 for i in range(len(x)))
    few = kth_neighbor_distance(df.where("id < 3"), "id", ["a", "b", "c"], 4).collect()
    assert [r.kdist for r in few] == [None] * 3
    none = df.where("id < 0")
    assert kth_neighbor_distance(none, "id", ["a", "b", "c"], 5).count() == neighbor_counts(none, "id", ["a", "b", "c"], 1.0).count() == 0
