"""Ordinary least squares per group from sufficient statistics.

One aggregation collects, per group, the cross products ``X'X`` and ``X'y`` (X holds the
constant and the regressors). Each group's p x p system is then solved by NumPy inside a
task over the small moments table, so no group's rows are ever gathered. Residual
diagnostics take a second pass: the coefficients are joined back (one row per group) and
residual moments are aggregated; the Durbin-Watson term uses the previous residual of the
same group in period order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _design(xs: Sequence[str]) -> list:
    return [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]


def moments(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: n, sum of y, sum of y^2, and the upper triangle of X'X and X'y."""
    cols = _design(xs)
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).alias("sy"), F.sum(F.col(y) * F.col(y)).alias("syy")]
    for i in range(p):
        aggs.append(F.sum(cols[i] * F.col(y)).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    return df.groupBy(*by).agg(*aggs)


def _betacf(a, b, x, iters=300):
    """Continued fraction of the regularized incomplete beta (Lentz), vectorised."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x):
    """Regularized incomplete beta I_x(a, b) for arrays."""
    from math import lgamma

    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    out = np.zeros_like(x)
    lbeta = np.vectorize(lambda p, q: lgamma(p) + lgamma(q) - lgamma(p + q))(a, b)
    with np.errstate(divide="ignore", invalid="ignore"):
        front = np.exp(a * np.log(np.clip(x, 1e-300, 1)) + b * np.log(np.clip(1 - x, 1e-300, 1)) - lbeta)
    swap = x > (a + 1) / (a + b + 2)
    direct = front * _betacf(a, b, x) / a
    flipped = 1.0 - front * _betacf(b, a, 1.0 - x) / b
    out = np.where(swap, flipped, direct)
    out = np.where(x <= 0, 0.0, np.where(x >= 1, 1.0, out))
    return out


def t_two_sided_p(t, df):
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, float)
    df = np.asarray(df, float)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def solve(moms: DataFrame, xs: Sequence[str], by: Sequence[str], min_extra: int = 0) -> DataFrame:
    """Coefficients per group (``b0`` constant, ``b1..``), plus ``inv`` the flattened
    (X'X)^-1 and ``cond`` the condition number of X'X. Null when n < p + min_extra or X'X is
    singular."""
    p = len(xs) + 1
    key_fields = [moms.schema[k] for k in by]
    schema_parts = [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
    schema_parts += ["n long"] + [f"b{i} double" for i in range(p)] + ["inv array<double>", "cond double"]
    schema = ", ".join(schema_parts)

    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                n = int(r["n"])
                xx = np.zeros((p, p))
                for i in range(p):
                    for j in range(i, p):
                        xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"]
                xy = np.array([r[f"xy{i}"] for i in range(p)])
                beta = [None] * p
                inv, cond = None, None
                if n >= p + min_extra:
                    ev = np.linalg.eigvalsh(xx)
                    if ev.min() > ev.max() * 1e-13 and ev.min() > 0:
                        inv_m = np.linalg.inv(xx)
                        beta = list(np.linalg.solve(xx, xy))
                        inv = list(inv_m.ravel())
                        cond = float(np.sqrt(ev.max() / ev.min()))
                rows.append([r[k] for k in by] + [n] + beta + [inv, cond])
            yield pd.DataFrame(rows, columns=list(by) + ["n"] + [f"b{i}" for i in range(p)] + ["inv", "cond"])

    return moms.mapInPandas(run, schema)


def predict(df: DataFrame, coef: DataFrame, xs: Sequence[str], by: Sequence[str], name: str = "pred") -> DataFrame:
    j = df.join(coef.select(*by, *[f"b{i}" for i in range(len(xs) + 1)]), list(by))
    pred = F.col("b0")
    for i, x in enumerate(xs):
        pred = pred + F.col(f"b{i + 1}") * F.col(x)
    return j.withColumn(name, pred)


def coefficient_table(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Estimate, standard error, t statistic and two-sided p-value per group and term;
    residual variance RSS/(n-p). All null when n <= p or the design is singular."""
    p = len(xs) + 1
    coef = solve(moments(df, y, xs, by), xs, by, min_extra=1)
    res = predict(df, coef, xs, by).withColumn("__e", F.col(y) - F.col("pred"))
    rss = res.groupBy(*by).agg(F.sum(F.col("__e") * F.col("__e")).alias("rss"))
    j = coef.join(rss, list(by), "left")
    schema_parts = [f"`{f.name}` {f.dataType.simpleString()}" for f in [coef.schema[k] for k in by]]
    schema = ", ".join(schema_parts + ["term string", "n long", "estimate double", "std_error double", "t_stat double", "p_value double"])

    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                n = int(r["n"])
                ok = r["inv"] is not None and not (isinstance(r["inv"], float)) and r["b0"] is not None and not pd.isna(r["b0"])
                if ok:
                    inv = np.array(r["inv"]).reshape(p, p)
                    dof = n - p
                    s2 = r["rss"] / dof
                    se = np.sqrt(np.clip(np.diag(inv) * s2, 0, None))
                    est = np.array([r[f"b{i}"] for i in range(p)])
                    with np.errstate(divide="ignore", invalid="ignore"):
                        t = est / se
                    pv = t_two_sided_p(np.abs(t), np.full(p, dof))
                for i, term in enumerate(terms):
                    if ok:
                        rows.append([r[k] for k in by] + [term, n, float(est[i]), float(se[i]), float(t[i]), float(pv[i])])
                    else:
                        rows.append([r[k] for k in by] + [term, n, None, None, None, None])
            yield pd.DataFrame(rows, columns=list(by) + ["term", "n", "estimate", "std_error", "t_stat", "p_value"])

    return j.mapInPandas(run, schema)


def fit_diagnostics(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Goodness of fit and residual diagnostics per group (null when n <= p or singular)."""
    p = len(xs) + 1
    k = p
    coef = solve(moments(df, y, xs, by), xs, by, min_extra=1)
    res = predict(df, coef, xs, by).withColumn("__e", F.col(y) - F.col("pred"))
    w = Window.partitionBy(*by).orderBy(order)
    res = res.withColumn("__de", F.col("__e") - F.lag("__e").over(w))
    stats = res.groupBy(*by).agg(
        F.sum(F.col("__e") * F.col("__e")).alias("rss"),
        F.sum(F.col("__de") * F.col("__de")).alias("dw_num"),
        F.avg("__e").alias("emean"),
        F.avg(F.col(y)).alias("ymean"),
    )
    res2 = res.join(stats.select(*by, "emean", "ymean"), list(by))
    cm = res2.groupBy(*by).agg(
        F.avg(F.pow(F.col("__e") - F.col("emean"), 2)).alias("m2"),
        F.avg(F.pow(F.col("__e") - F.col("emean"), 3)).alias("m3"),
        F.avg(F.pow(F.col("__e") - F.col("emean"), 4)).alias("m4"),
        F.sum(F.pow(F.col(y) - F.col("ymean"), 2)).alias("tss"),
    )
    j = coef.select(*by, "n", "cond", F.col("b0").isNotNull().alias("__ok")).join(stats, list(by), "left").join(cm, list(by), "left")
    n = F.col("n").cast("double")
    ok = F.col("__ok")
    # Constant returns leave no variation to explain, and ratios over zero are null.
    r2 = 1 - F.try_divide(F.col("rss"), F.col("tss"))
    llf = -n / 2 * (F.log(F.lit(2 * np.pi)) + F.log(F.col("rss") / n) + 1)
    skew = F.try_divide(F.col("m3"), F.pow(F.col("m2"), 1.5))
    kurt = F.try_divide(F.col("m4"), F.pow(F.col("m2"), 2))

    def g(e):
        return F.when(ok, e)

    return j.select(
        *by,
        F.col("n").cast("long").alias("n"),
        g(r2).alias("r2"),
        g(1 - (1 - r2) * (n - 1) / (n - k)).alias("adj_r2"),
        g(F.try_divide(r2 / (k - 1), (1 - r2) / (n - k))).alias("f_stat"),
        g(llf).alias("llf"),
        g(2 * k - 2 * llf).alias("aic"),
        g(k * F.log(n) - 2 * llf).alias("bic"),
        g(F.try_divide(F.col("dw_num"), F.col("rss"))).alias("durbin_watson"),
        g(skew).alias("skew"),
        g(kurt).alias("kurtosis"),
        g(n / 6 * (skew * skew + (kurt - 3) * (kurt - 3) / 4)).alias("jarque_bera"),
        g(F.col("cond")).alias("cond_number"),
    )


#: Residuals whose mean square is this small beside that of ``y`` are rounding: the model fits exactly.
EXACT_FIT = 1e-24


def _skew_score(g: Column, n: Column) -> Column:
    """Normal score of a sample's skewness (D'Agostino 1970)."""
    beta = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta - 1)) - 1
    y = g * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    return F.asinh(y / F.sqrt(2 / (w2 - 1))) / F.sqrt(F.log(w2) / 2)


def _kurtosis_score(b: Column, n: Column) -> Column:
    """Normal score of a sample's kurtosis (Anscombe and Glynn 1983)."""
    x = (b - 3 * (n - 1) / (n + 1)) / F.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)))
    root = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / root * (2 / root + F.sqrt(1 + 4 / (root * root)))
    return (1 - 2 / (9 * a) - F.cbrt(F.try_divide(1 - 2 / a, 1 + x * F.sqrt(2 / (a - 4))))) / F.sqrt(2 / (9 * a))


def omnibus_test(skew: Column, kurtosis: Column, n: Column) -> Column:
    """D'Agostino and Pearson's K2: how far skewness and kurtosis lie from those of a normal law. Needs ``n >= 8``."""
    return F.pow(_skew_score(skew, n), 2) + F.pow(_kurtosis_score(kurtosis, n), 2)


def residual_normality(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``n``, ``skew``, ``kurtosis``, ``omnibus`` and ``p_value`` of each group's residuals.

    All but ``n`` are null for fewer than 8 rows, a singular design or an exact fit.
    """
    coef = solve(moments(df, y, xs, by), xs, by, min_extra=1)
    # With an intercept, residuals have mean zero, so their raw moments are the central ones.
    e = F.col(y) - F.col("pred")
    powers = predict(df, coef, xs, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y) * F.col(y)).alias("__yy"), *[F.avg(F.pow(e, F.lit(p))).alias(f"__m{p}") for p in (2, 3, 4)])
    usable = (F.col("n") >= 8) & (F.col("__m2") > EXACT_FIT * F.col("__yy"))
    shape = powers.select(*by, "n", F.when(usable, F.try_divide(F.col("__m3"), F.pow("__m2", F.lit(1.5)))).alias("skew"),
                          F.when(usable, F.try_divide(F.col("__m4"), F.pow("__m2", F.lit(2)))).alias("kurtosis"))
    n = F.when(F.col("n") >= 8, F.col("n").cast("double"))
    tested = shape.withColumn("omnibus", omnibus_test(F.col("skew"), F.col("kurtosis"), n))
    return tested.withColumn("p_value", F.exp(-F.col("omnibus") / 2))
