"""Vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two vectors of equal length."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; 0 when either norm is 0; an error when lengths differ."""
    checked = F.when(
        F.size(a) != F.size(b), F.raise_error(F.lit("vectors of unequal length"))
    ).otherwise(dot(a, b))
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(checked / (na * nb))


def euclidean_cols(xs: list[Column], ys: list[Column]) -> Column:
    """Euclidean distance between two points given as parallel lists of scalar columns."""
    total = None
    for x, y in zip(xs, ys):
        term = (x - y) * (x - y)
        total = term if total is None else total + term
    return F.sqrt(total)
