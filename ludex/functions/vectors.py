"""Vector arithmetic as array expressions.

Dense vectors are ``array<float>`` or ``array<double>``; sparse content vectors
are ``array<struct<idx:int, w:double>>`` holding only non-zero positions. All
sums run in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dense_dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long dense vectors; NULL if either is NULL."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def sparse_dot_map(v: Column, weights: Column) -> Column:
    """Dot product of a sparse vector with a ``map<int, double>`` of weights."""
    return F.aggregate(
        v,
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + e["w"] * F.coalesce(F.try_element_at(weights, e["idx"]), F.lit(0.0)),
    )


def sparse_dot_dense(v: Column, dense: Column) -> Column:
    """Dot product of a sparse vector with a dense ``array<double>``; positions past its end count as 0."""
    return F.aggregate(
        v,
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + e["w"] * F.coalesce(F.try_element_at(dense, e["idx"] + 1), F.lit(0.0)),
    )


def sparse_as_map(v: Column) -> Column:
    """A sparse vector as ``map<int, double>`` from position to weight."""
    return F.map_from_entries(F.transform(v, lambda e: F.struct(e["idx"].alias("key"), e["w"].alias("value"))))


def sparse_dot(a: Column, b: Column) -> Column:
    """Dot product of two sparse vectors."""
    return sparse_dot_map(a, sparse_as_map(b))
