"""Vector searches and the filter audit against brute force. All vectors and texts here are made up for the tests."""

import math
import random
from itertools import permutations

import numpy as np
import pytest

from caudal.llm import bitmaps, filter_audit, hard_negatives, quality, vector_search

VECTORS = "vec_id bigint, label int, embedding array<float>, score string, cluster string"


def whole(vector):
    return None if vector is None or any(x is None or not math.isfinite(x) for x in vector) else [math.floor(256 * x) for x in vector]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    out = [(i, int(rng.integers(3)), [float(x) for x in rng.normal(size=12).astype(np.float32)]) for i in range(400)]
    # One vector that a third of all rows share, rows in its neighbourhood, and rows that can't take part.
    out += [(i, i % 2, out[0][2]) for i in range(400, 600)]
    out += [(i, i % 3, [float(np.float32(x + rng.normal() / 20)) for x in out[0][2]]) for i in range(600, 640)]
    out += [(700, 1, None), (750, 1, [1.0, None]), (800, 2, [float("nan")] * 12), (850, 2, [float("inf")] + [0.0] * 11), (900, None, out[3][2]),
            (950, 1, []), (1000, 0, [0.0] * 12), (1050, 1, [1.5, -2.0]), (1100, 1, [3e5, -4e4] + [1.0] * 10), (None, 1, out[5][2])]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS).repartition(5).cache()


def test_nearest_vectors_match_brute_force(vectors, rows):
    valid = {i: whole(v) for i, _, v in rows if i is not None and whole(v) is not None}
    want = {(q, n + 1, i, s) for q in valid if q % 50 == 0
            for n, (s, i) in enumerate(sorted(((product(valid[q], v), i) for i, v in valid.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    got = vector_search.search_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.search_vectors(vectors.limit(0), vectors).count() == 0
    assert vector_search.search_vectors(vectors, vectors.limit(0)).count() == 0
    assert vector_search.search_vectors(vectors.where("vec_id < 3"), vectors.where("vec_id = 1")).count() == 2


def brute_negatives(rows, every):
    valid = {i: (label, whole(v)) for i, label, v in rows if i is not None and label is not None and whole(v) is not None}
    want = set()
    for a in (i for i in valid if i % every == 0):
        label, vector = valid[a]
        scored = sorted(((product(vector, v), i, other == label) for i, (other, v) in valid.items() if i != a), key=lambda x: (-x[0], x[1]))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            for n, (s, i, _) in enumerate([s for s in scored if not s[2] and 80 * p <= 100 * s[0] <= 100 * p][:5]):
                want.add((a, positive, n + 1, i, p, s))
    return want


def test_hard_negatives_match_brute_force(vectors, rows):
    got = hard_negatives.mine_hard_negatives(vectors.union(vectors.limit(20)), vectors.where("vec_id % 10 = 0")).collect()
    want = brute_negatives(rows, 10)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_shared_list_stops_early():
    rng = np.random.default_rng(1)
    members, rows = rng.normal(10, 1, (9, 8)).astype(np.int64), rng.normal(0, 90, (3000, 8)).astype(np.int64)
    bound = hard_negatives.score_bounds(members, rows)
    assert (members @ rows.T <= np.linalg.norm(members, axis=1)[:, None] * bound + 1e-6).all()
    best = np.sort(members @ rows.T, axis=1)[:, -5]
    assert (np.linalg.norm(members, axis=1)[:, None] * bound >= best[:, None]).mean() < 0.5


def test_bitmap_sums_and_selection():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 2**32, 1001).astype(np.uint32)
    assert filter_audit.survivors(words) == [int((words >> s & 1).sum()) for s in range(32)]
    assert filter_audit.survivors(words[:0]) == [0] * 32
    counts = rng.integers(0, 50, 64)
    digits = [np.packbits(counts >> w & 1).view(np.uint64) for w in range(6)]
    everything = np.array([2**64 - 1], np.uint64)
    for k in (1, 5, 64, 65):
        value = bitmaps.kth_largest(digits, everything, k)
        assert value == (sorted(counts)[-k] if k <= 64 else 0)
        assert (np.unpackbits(bitmaps.at_least(digits, everything, value).view(np.uint8)) == (counts >= value)).all()


def test_audit_matches_filtering_in_every_order(spark):
    rng = random.Random(5)
    docs = [(None, None, "en"), (1, None, None), (2, "", "en"), (3, " A b", ""), (3, "other text", ""), (4, "x y " * 90_000, "de")]
    for i in range(5, 90):
        text = " ".join(rng.choice(("w%d", "W%d", "ÀB%d"))[:9] % rng.randrange(rng.choice((60, 4000))) for _ in range(rng.choice((20, 99, 100, 140))))
        docs.append((i, rng.choice((text, text + " | #", docs[-1][1])), rng.choice(("en", "de", None))))
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 80)] + [(None, 1, 1)]
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id bigint, text string, lang string, part string, fails string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    good, toxic = ({i for i, *v in labels if i is not None and v[n] == 1} for n in (0, 1))

    def fails(i, text):
        words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        text = text or ""
        return {f for f, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text), i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs))) if bad}

    judged = [(lang or "", i, fails(i, text)) for i, text, lang in docs]
    want, shapley = {}, {}
    for part in {p for p, *_ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in judged if p == part]
            for n, x in enumerate(order):
                out, rest = [i for i, f in left if x in f], [(i, f) for i, f in left if x not in f]
                failing = [f for p, _, f in judged if p == part and x in f]
                want[part, order, n + 1] = (len(rest), len(out), len(failing) - len(out), failing.count({x}), sum(i in good for i in out), sum(i in toxic for i in out))
                shapley[part, x] = shapley.get((part, x), 0) + len(out)
                left = rest
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(table, marks).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(table, marks.limit(0)).count() == len(want)


def test_word_blocks_change_no_weight(spark):
    rng = random.Random(8)
    rows = [(" ".join(("bad%d" if bad and rng.random() < 0.3 else "fine%d") % rng.randrange(12) for _ in range(9)), bad) for bad in (0, 1) for _ in range(150)]
    labelled = spark.createDataFrame(rows, "text string, bad int").coalesce(2).cache()
    whole = quality.telling_words(labelled)
    assert len(whole) > 3 and quality.telling_words(labelled, at_once=2) == whole
