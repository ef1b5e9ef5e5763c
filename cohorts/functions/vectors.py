"""Arithmetic on a ``vector`` column of type ``array<double>``.

Single sums are unrolled, which keeps them inside whole-stage code generation. Distances to many
centroids use higher-order functions, because unrolling them would exceed the JVM's method size limit.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: float) -> str:
    """Return SQL for ``value`` as a double, without loss of precision."""
    return f"double('{float(value)!r}')"


def dot(weights: Iterable[float]) -> Column:
    """Return the dot product of ``vector`` and constant ``weights``."""
    return F.expr(
        _sum(
            [f"vector[{dim}] * {literal(weight)}" for dim, weight in enumerate(weights)]
        )
    )


def squared_distance_sql(left: str, right: str, num_dims: int) -> str:
    """Return SQL for the squared Euclidean distance between two array expressions."""
    return _sum([f"pow({left}[{dim}] - {right}[{dim}], 2)" for dim in range(num_dims)])


def squared_distances(centers: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances from ``vector`` to each of the constant ``centers``."""
    centers_sql = ", ".join(
        f"array({', '.join(map(literal, center))})" for center in centers
    )
    distance_sql = "aggregate(zip_with(vector, center, (x, c) -> x - c), 0D, (total, step) -> total + step * step)"
    return F.expr(f"transform(array({centers_sql}), center -> {distance_sql})")


def with_nearest_center(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as ``cluster``, and its ``distance``. Ties go to the lowest index."""
    return (
        points.withColumn("_squared", squared_distances(centers))
        .selectExpr(
            "*",
            "int(array_position(_squared, array_min(_squared)) - 1) AS cluster",
            "sqrt(array_min(_squared)) AS distance",
        )
        .drop("_squared")
    )


def mean_and_covariance(
    points: DataFrame, num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance of scaled vectors in one pass. Empty input gives zeros."""
    pairs = list(combinations_with_replacement(range(num_dims), 2))
    sums_sql = ", ".join(f"sum(vector[{dim}])" for dim in range(num_dims))
    products_sql = ", ".join(
        f"sum(vector[{row}] * vector[{column}])" for row, column in pairs
    )
    num_points, sums, product_sums = points.selectExpr(
        "count(*)", f"array({sums_sql})", f"array({products_sql})"
    ).first()
    moments = np.zeros((num_dims, num_dims))
    if not num_points:
        return np.zeros(num_dims), moments
    for (row, column), total in zip(pairs, product_sums):
        moments[row, column] = moments[column, row] = total / num_points
    mean = np.array(sums) / num_points
    return mean, moments - np.outer(mean, mean)


def _sum(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)})"
