"""k-nearest-neighbour distances, neighbour counts and DBSCAN over scaled feature columns.

Equal points count once, with their number. The different ones are dealt into leaves: boxes of about as many points each,
cut where the points lie dense. Nearest neighbours are looked for in a point's own leaf and in those that may hold nearer
ones; neighbours within a radius are counted between pairs of leaves. Only NumPy blocks inside tasks hold pairs of points.

DBSCAN works on grid cells and treats whole cells at once where it can. Components of the core graph are found by
min-label propagation with pointer jumping, each round written to the shared folder so lineage stays short.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.operators.ordering import rank_within
from caudal.session import materialize


#: Different points of a leaf, about.
LEAF_POINTS = 512
#: Points that the cuts between leaves are chosen from: eight for each leaf, up to this number in all.
CUT_POINTS = 1 << 17
#: Points that come to one task from other leaves.
VISITORS = 50_000
#: Points of a block, about. Blocks are compared in pairs.
BLOCK_POINTS = 1 << 17


def _cuts(x: np.ndarray, most: int) -> np.ndarray:
    """Nodes (dimension, cut, node for values up to the cut, node for others) of a tree whose leaves hold up to ``most`` of the
    given points. A leaf has dimension -1 and its number in place of the cut."""
    nodes, leaves, todo = [[0.0] * 4], 0, [(0, x)]
    while todo:
        at, own = todo.pop()
        spread = np.ptp(own, axis=0) if len(own) else np.zeros(1)
        if len(own) <= most or not spread.max() > 0:
            nodes[at] = [-1, leaves, at, at]
            leaves += 1
            continue
        dim = int(spread.argmax())
        values = np.sort(own[:, dim])
        # The change of value next to the middle.
        changes = np.flatnonzero(np.diff(values))
        cut = values[changes[np.abs(changes + 1 - len(values) / 2).argmin()]]
        nodes[at] = [dim, cut, len(nodes), len(nodes) + 1]
        low = own[:, dim] <= cut
        todo += [(len(nodes) + 1, own[~low]), (len(nodes), own[low])]
        nodes += [[0.0] * 4, [0.0] * 4]
    return np.array(nodes)


def tree_of(points: DataFrame, total: int, size: int) -> np.ndarray:
    """Nodes that deal the rows of ``points``, ``total`` in all, into leaves of about ``size``. The cuts come from some of the rows."""
    step = max(1, size // 8, math.ceil(total / CUT_POINTS))
    chosen = points.where(F.pmod(F.xxhash64(*points.columns), F.lit(step)) == 0).collect() if total > size else []
    return _cuts(np.array(chosen, dtype=np.float64).reshape(-1, len(points.columns)), 8)


def leaf_of(x: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Number of the leaf of each row."""
    at = np.zeros(len(x), dtype=np.int64)
    while True:
        dim = nodes[at, 0].astype(np.int64)
        inner = np.flatnonzero(dim >= 0)
        if not len(inner):
            return nodes[at, 1].astype(np.int64)
        node = nodes[at[inner]]
        at[inner] = np.where(x[inner, dim[inner]] <= node[:, 1], node[:, 2], node[:, 3]).astype(np.int64)


def _leaves(points: DataFrame, id_col: str, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The points (``__id``, ``place``), and each different place once: ``place``, the smallest id there, ``n`` points,
    features ``x0``.. and ``leaf``. Leaves are boxes of about as many places each, numbered so that near ones follow each other."""
    d = len(cols)
    xs = [f"x{i}" for i in range(d)]
    pts = materialize(points.select(F.col(id_col).alias("__id"), *[(F.col(c).cast("double") + 0.0).alias(x) for c, x in zip(cols, xs)]), "points")
    places = materialize(pts.groupBy(*xs).agg(F.min("__id").alias("place"), F.count(F.lit(1)).alias("n")), "places")
    nodes = tree_of(places.select(*xs), places.count(), LEAF_POINTS)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(leaf=leaf_of(pdf[xs].to_numpy(), nodes))

    schema = T.StructType([*places.schema.fields, T.StructField("leaf", T.LongType())])
    return pts.join(places.select(*xs, "place"), xs).select("__id", "place"), materialize(places.mapInPandas(placed, schema), "leaves")


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each row of ``b``."""
    out = (a[:, 0, None] - b[None, :, 0]) ** 2
    for i in range(1, a.shape[1]):
        t = a[:, i, None] - b[None, :, i]
        t *= t
        out += t
    return out


def _nearest(x: np.ndarray, others: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of the (up to) ``k`` nearest of ``others`` to each row of ``x``, ascending, and their ``n``."""
    k = min(k, len(others))
    d2, size = np.empty((len(x), k)), np.empty((len(x), k), dtype=np.int64)
    for i in range(0, len(x), 128):
        all2 = squared_distances(x[i:i + 128], others)
        best = np.argpartition(all2, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(all2, best, axis=1)
        order = np.argsort(near, axis=1, kind="stable")
        d2[i:i + 128], size[i:i + 128] = np.take_along_axis(near, order, axis=1), n[np.take_along_axis(best, order, axis=1)]
    return d2, size


def kth_neighbor_distance(points: DataFrame, id_col: str, cols: Sequence[str], k: int, self_counts: bool = True) -> DataFrame:
    """Distance to the k-th nearest row (the row itself first when ``self_counts``), equal
    distances counted separately. Null when the table has fewer than k rows.

    Each point finds its nearest ones in its own leaf first. That bounds the distance, and the point visits only those other
    leaves whose box is nearer than the bound."""
    need, xs = k if self_counts else k + 1, [f"x{i}" for i in range(len(cols))]
    pts, places = _leaves(points, id_col, cols)
    boxes = places.groupBy("leaf").agg(*[F.min(x) for x in xs], *[F.max(x) for x in xs]).orderBy("leaf").collect()
    table = np.array(boxes, dtype=np.float64).reshape(len(boxes), 2 * len(xs) + 1)
    leaf_ids, lo, hi = table[:, 0].astype(np.int64), table[:, 1:len(xs) + 1], table[:, len(xs) + 1:]
    id_type = places.schema["place"].dataType.simpleString()

    def own_leaf(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[xs].to_numpy()
        d2, size = _nearest(x, x, pdf["n"].to_numpy(), need)
        enough = size.cumsum(axis=1) >= need
        bound = np.where(enough.any(axis=1), d2[np.arange(len(x)), enough.argmax(axis=1)], np.inf)
        gap = np.maximum(0, np.maximum(lo - x.max(axis=0), x.min(axis=0) - hi))
        near = np.flatnonzero(((gap ** 2).sum(axis=1) < bound.max()) & (leaf_ids != pdf["leaf"].iloc[0]))
        visits = []
        for i in range(0, len(x), 128):
            apart = np.zeros((len(x[i:i + 128]), len(near)))
            for c in range(len(xs)):
                v = x[i:i + 128, c, None]
                apart += np.maximum(0, np.maximum(lo[near, c] - v, v - hi[near, c])) ** 2
            visits += [leaf_ids[near[row]] for row in apart < bound[i:i + 128, None]]
        return pdf[["place", *xs]].assign(bound=bound, d2=list(d2), size=list(size), visits=visits)

    fields = f"place {id_type}, " + ", ".join(f"{x} double" for x in xs)
    first = materialize(places.groupBy("leaf").applyInPandas(own_leaf, f"{fields}, bound double, d2 array<double>, size array<bigint>, visits array<bigint>"), "own-leaf")
    visitors = first.select(F.explode("visits").alias("leaf"), "place", *xs, "bound")
    parts = materialize(visitors.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / VISITORS).cast("int").alias("parts")), "visited")
    visitors = visitors.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("place"), F.col("parts")).cast("int")).drop("parts")
    copies = parts.select(F.col("leaf").alias("host"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("copy"))
    hosts = places.join(copies, F.col("leaf") == F.col("host")).select("host", "copy", "n", *xs)

    def other_leaf(guests: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if guests.empty:
            return pd.DataFrame({"place": [], "d2": [], "size": []})
        d2, size = _nearest(guests[xs].to_numpy(), own[xs].to_numpy(), own["n"].to_numpy(), need)
        closer = d2[:, 0] < guests["bound"].to_numpy()
        return pd.DataFrame({"place": guests["place"][closer], "d2": list(d2[closer]), "size": list(size[closer])})

    more = visitors.groupBy("leaf", "part").cogroup(hosts.groupBy("host", "copy")).applyInPandas(other_leaf, f"place {id_type}, d2 array<double>, size array<bigint>")
    found = first.select("place", "d2", "size").unionByName(more).groupBy("place").agg(
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("d2", "size")))).alias("near"))
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("d2"))
    kth = F.aggregate("near", start, lambda acc, p: F.when(acc["seen"] >= need, acc).otherwise(F.struct(
        (acc["seen"] + p["size"]).alias("seen"), F.when(acc["seen"] + p["size"] >= need, p["d2"]).alias("d2"))))
    return pts.join(found.select("place", F.sqrt(kth["d2"]).alias("kdist")), "place").select(F.col("__id").alias(id_col), "kdist")


def neighbor_counts(points: DataFrame, id_col: str, cols: Sequence[str], eps: float) -> DataFrame:
    """Per point: ``n_within``, the rows (itself included) at distance <= eps.

    Every task compares two blocks of leaves. Leaves that lie entirely within eps of each other count as a whole and those
    further apart not at all; points are compared between the others. No pair of points becomes a row."""
    xs, e2 = [f"x{i}" for i in range(len(cols))], float(eps) * float(eps)
    pts, places = _leaves(points, id_col, cols)
    leaves, total = places.agg(F.max("leaf") + 1, F.count(F.lit(1))).first()
    blocks = min(leaves or 1, max(8, math.ceil(total / BLOCK_POINTS)))
    block = F.floor(F.col("leaf") * blocks / F.lit(leaves or 1)).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda o: F.least(block, o) * blocks + F.greatest(block, o))
    rows = places.select("place", "n", *xs, "leaf", block.alias("block"), F.explode(pair).alias("pair")).repartition(blocks * (blocks + 1) // 2, "pair")

    def compared(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("leaf", kind="stable")
        x, n, leaf, side = pdf[xs].to_numpy(), pdf["n"].to_numpy(np.float64), pdf["leaf"].to_numpy(), pdf["block"].to_numpy()
        starts = np.flatnonzero(np.diff(leaf, prepend=-1))
        ends, lo, hi = np.append(starts[1:], len(x)), np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
        low, high = divmod(int(pdf["pair"].iloc[0]), blocks)
        sizes, within, sq = np.add.reduceat(n, starts), np.zeros(len(x)), (x * x).sum(axis=1)
        # One product of these gives squared distances. Those too near to eps for its rounding are computed again.
        left = np.column_stack([x, sq, np.ones(len(x))])
        right = np.column_stack([-2 * x, np.ones(len(x)), sq]).T.copy()
        slack = 1e-13 * (float(sq.max()) + e2)
        for a in np.flatnonzero(side[starts] == low):
            others = np.flatnonzero((side[starts] == high) & (np.arange(len(starts)) >= a))
            gap = np.maximum(0, np.maximum(lo[others] - hi[a], lo[a] - hi[others]))
            span = np.maximum(hi[others] - lo[a], hi[a] - lo[others])
            near, full = (gap ** 2).sum(axis=1) <= e2 + slack, (span ** 2).sum(axis=1) <= e2 - slack
            own = slice(starts[a], ends[a])
            for b, whole in zip(others[near].tolist(), full[near].tolist()):
                other = slice(starts[b], ends[b])
                if whole:
                    within[own] += sizes[b]
                    if a != b:
                        within[other] += sizes[a]
                    continue
                d2 = left[own] @ right[:, other]
                close = d2 <= e2 - slack
                if np.count_nonzero(d2 <= e2 + slack) != np.count_nonzero(close):
                    close = squared_distances(x[own], x[other]) <= e2
                close = close.astype(np.float64)
                within[own] += close @ n[other]
                if a != b:
                    within[other] += n[own] @ close
        return pd.DataFrame({"place": pdf["place"], "n_within": within.astype(np.int64)})

    schema = f"place {places.schema['place'].dataType.simpleString()}, n_within bigint"
    counts = rows.groupBy("pair").applyInPandas(compared, schema).groupBy("place").agg(F.sum("n_within").alias("n_within"))
    return pts.join(counts, "place").select(F.col("__id").alias(id_col), "n_within")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component (``id``, ``label``).

    ``edges`` has columns ``a``, ``b`` (both directions not required). Every round can only
    lower labels, so the loop ends; pointer jumping makes the number of rounds grow with the
    logarithm of the component diameter rather than the diameter itself."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, "cc-edges")
    labels = materialize(vertices.select(F.col("id"), F.col("id").alias("label")), "cc-labels")
    while True:
        nbr = both.join(labels.select(F.col("id").alias("a"), "label"), "a").select(F.col("b").alias("id"), "label")
        step = labels.unionByName(nbr).groupBy("id").agg(F.min("label").alias("label"))
        # Pointer jumping: take the label of the label.
        jump = step.join(step.select(F.col("id").alias("label"), F.col("label").alias("__l2")), "label", "left")
        new = jump.select("id", F.least(F.col("label"), F.coalesce(F.col("__l2"), F.col("label"))).alias("label"))
        new = materialize(new, "cc-labels")
        changed = new.join(labels.select("id", F.col("label").alias("__old")), "id").where(
            F.col("label") != F.col("__old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels


# --------------------------------------------------------------------------- neighbourhoods by grid cell
#
# Fine cells have side eps / ceil(sqrt(d)), so any two points of one fine cell are within eps. A cell is named by its
# smallest point id. Two cells whose point boxes lie entirely within eps of each other count each other as a whole; points
# are compared only between cells that straddle the radius. The number of cell pairs depends on how much of the space is
# occupied, not on how many points share it.


def _sum(terms) -> Column:
    return functools.reduce(lambda a, b: a + b, terms)


def _fine_cells(points: DataFrame, id_col: str, cols: Sequence[str], eps: float) -> tuple[DataFrame, DataFrame]:
    """The points with their cell (``__id``, ``cell``, features), and the occupied cells with size, box and coarse cell."""
    k = math.ceil(math.sqrt(len(cols)))
    pts = points.select(F.col(id_col).alias("__id"), *[F.col(c).cast("double").alias(c) for c in cols])
    pts = pts.withColumn("__f", F.array(*[F.floor(F.col(c) / F.lit(eps / k)).cast("long") for c in cols]))
    cells = materialize(pts.groupBy("__f").agg(
        F.min("__id").alias("cell"), F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(c) for c in cols]).alias("lo"), F.array(*[F.max(c) for c in cols]).alias("hi"),
    ).withColumn("coarse", F.transform("__f", lambda x: F.floor(x / F.lit(k)).cast("long"))), "cells")
    return materialize(pts.join(cells.select("__f", "cell"), "__f").drop("__f"), "cell-points"), cells


def _cell_pairs(cells: DataFrame, d: int, eps: float) -> DataFrame:
    """Pairs of different cells whose boxes come within eps, in both directions: ``c1``, ``c2``, ``n2`` and ``full``
    (every point of one is within eps of every point of the other)."""
    coarse = cells.groupBy("coarse").agg(F.min("cell").alias("g"))
    offsets = F.array(*[F.array(*[F.lit(int(v)) for v in off]) for off in itertools.product((-1, 0, 1), repeat=d)])
    near = coarse.select(F.col("g").alias("g1"), "coarse", F.explode(offsets).alias("__o")).select(
        "g1", F.zip_with("coarse", "__o", lambda a, b: a + b).alias("coarse")
    ).join(coarse.withColumnRenamed("g", "g2"), "coarse").where(F.col("g1") <= F.col("g2")).select("g1", "g2")
    c = cells.join(coarse, "coarse").select("g", "cell", "n", *[F.col("lo")[i].alias(f"lo{i}") for i in range(d)],
                                            *[F.col("hi")[i].alias(f"hi{i}") for i in range(d)])
    a, b = (c.select(*[F.col(x).alias(f"{side}_{x}") for x in c.columns]) for side in "ab")
    j = a.join(near, F.col("a_g") == F.col("g1")).join(b, F.col("b_g") == F.col("g2"))
    j = j.where((F.col("g1") < F.col("g2")) | (F.col("a_cell") < F.col("b_cell")))
    gap = [F.greatest(F.lit(0.0), F.col(f"b_lo{i}") - F.col(f"a_hi{i}"), F.col(f"a_lo{i}") - F.col(f"b_hi{i}")) for i in range(d)]
    span = [F.greatest(F.col(f"b_hi{i}") - F.col(f"a_lo{i}"), F.col(f"a_hi{i}") - F.col(f"b_lo{i}")) for i in range(d)]
    e2 = F.lit(float(eps) * float(eps))
    j = j.where(_sum(g * g for g in gap) <= e2).withColumn("full", _sum(s * s for s in span) <= e2)
    both = F.array(F.struct(F.col("a_cell").alias("c1"), F.col("b_cell").alias("c2"), F.col("b_n").alias("n2"), "full"),
                   F.struct(F.col("b_cell").alias("c1"), F.col("a_cell").alias("c2"), F.col("a_n").alias("n2"), "full"))
    return materialize(j.select(F.inline(both)), "cell-pairs")


def _close_points(a: DataFrame, b: DataFrame, pairs: DataFrame, cols: Sequence[str], eps: float) -> DataFrame:
    """The rows of ``pairs`` once for each point of cell ``c1`` in ``a`` and of cell ``c2`` in ``b`` within eps."""
    left = a.select("__id", F.col("cell").alias("c1"), *[F.col(c).alias(f"__a_{c}") for c in cols])
    right = b.select(F.col("cell").alias("c2"), *[F.col(c).alias(f"__b_{c}") for c in cols])
    sq = _sum((F.col(f"__a_{c}") - F.col(f"__b_{c}")) * (F.col(f"__a_{c}") - F.col(f"__b_{c}")) for c in cols)
    return pairs.join(left, "c1").join(right, "c2").where(sq <= F.lit(float(eps) * float(eps)))


def _counts(some: DataFrame, pts: DataFrame, cells: DataFrame, pairs: DataFrame, cols: Sequence[str], eps: float) -> DataFrame:
    """Number of ``pts`` within eps of each point of ``some`` (itself included)."""
    whole = pairs.where("full").select("c1", "n2").unionByName(cells.select(F.col("cell").alias("c1"), F.col("n").alias("n2")))
    whole = whole.groupBy(F.col("c1").alias("cell")).agg(F.sum("n2").alias("__whole"))
    part = _close_points(some, pts, pairs.where(~F.col("full")), cols, eps).groupBy("__id").agg(F.count(F.lit(1)).alias("__part"))
    return some.select("__id", "cell").join(whole, "cell").join(part, "__id", "left").select(
        "__id", (F.col("__whole") + F.coalesce("__part", F.lit(0))).alias("n_within"))


def dbscan(points: DataFrame, id_col: str, cols: Sequence[str], eps: float = 1.5, min_samples: int = 5) -> DataFrame:
    """Density clusters: ``cluster`` (-1 for noise) and ``is_core`` per point.

    A point is core with at least ``min_samples`` points (itself included) within ``eps``. Cores within eps share a
    cluster; a border point takes the lowest-numbered cluster of its core neighbours; clusters are numbered 0.. by their
    smallest core id.

    A cell of ``min_samples`` points is all core, so neighbours are counted for sparser cells only. Cells entirely within
    eps of each other are linked first; points are then compared only between cells still in different components.
    """
    pts, cells = _fine_cells(points, id_col, cols, eps)
    pairs = _cell_pairs(cells, len(cols), eps)
    sparse = cells.where(F.col("n") < min_samples).select("cell")
    counts = _counts(pts.join(sparse, "cell", "left_semi"), pts, cells, pairs, cols, eps)
    lonely = counts.where(F.col("n_within") < min_samples).select("__id", F.lit(True).alias("__lonely"))
    pts = materialize(pts.join(lonely, "__id", "left").withColumn("__core", F.col("__lonely").isNull()), "core-points")
    cores, others = pts.where("__core"), pts.where(~F.col("__core"))
    ids = materialize(cores.groupBy("cell").agg(F.min("__id").alias("id")), "core-cells")
    linked = pairs.where(F.col("c1") < F.col("c2")).join(ids.toDF("c1", "a"), "c1").join(ids.toDF("c2", "b"), "c2")
    near = connected_components(ids.select("id"), linked.where("full").select("a", "b"))
    apart = linked.where(~F.col("full")).join(near.toDF("a", "la"), "a").join(near.toDF("b", "lb"), "b").where(
        F.col("la") != F.col("lb")).select("c1", "c2", "la", "lb")
    links = _close_points(cores, cores, apart, cols, eps).select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct()
    far = connected_components(near.select(F.col("label").alias("id")).distinct(), links)
    comp = near.join(far.toDF("label", "__l"), "label").select("id", F.col("__l").alias("label"))
    ranked = rank_within(comp.select("label").distinct(), [], ["label"], name="__rank")
    clusters = materialize(ids.join(comp, "id").join(ranked, "label").select(
        "cell", (F.col("__rank") - 1).cast("int").alias("cluster")), "cell-clusters")
    # Border points: the lowest cluster among cells with a core point within eps, their own cell included.
    around = pairs.join(others.select(F.col("cell").alias("c1")).distinct(), "c1", "left_semi").join(clusters.toDF("c2", "cluster"), "c2")
    whole = around.where("full").select("c1", "cluster").unionByName(clusters.toDF("c1", "cluster"))
    whole = others.select("__id", F.col("cell").alias("c1")).join(whole, "c1").select("__id", "cluster")
    part = _close_points(others, cores, around.where(~F.col("full")), cols, eps).select("__id", "cluster")
    border = whole.unionByName(part).groupBy("__id").agg(F.min("cluster").alias("__border"))
    out = pts.select("__id", "cell", "__core").join(clusters, "cell", "left").join(border, "__id", "left")
    return out.select(
        F.col("__id").alias(id_col),
        F.when(F.col("__core"), F.col("cluster")).otherwise(F.coalesce(F.col("__border"), F.lit(-1))).cast("int").alias("cluster"),
        F.col("__core").alias("is_core"),
    )
