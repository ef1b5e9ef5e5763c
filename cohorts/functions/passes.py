"""Passes over a table of vectors in which each task reduces its Arrow batches with NumPy.

Iterative models use these where one pass evaluates hundreds of centres. A matrix product per batch
does that far faster than generated code, which would also have to be compiled anew every time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Kernel = Callable[[np.ndarray], np.ndarray]

MIN_POINTS_PER_TASK = 5_000
MAX_POINTS_PER_TASK = 1_000_000
# Up to this many tasks send their subtotals back directly; more are first added up by a shuffle.
MAX_DIRECT_COLLECT_TASKS = 64


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def sum_batches(
    points: DataFrame, kernel: Kernel, tasks: int | None = None
) -> np.ndarray:
    """The flattened sum of ``kernel(vectors)`` over all batches of the ``vector`` column.

    ``tasks`` is the number of partitions of ``points``, where it is known.
    """

    def subtotal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            kernel(as_matrix(batch["vector"])).ravel()
            for batch in batches
            if batch.num_rows
        )
        first = next(results, None)
        if first is not None:
            yield pa.record_batch({"total": [sum(results, first).astype(float)]})

    subtotals = points.select("vector").mapInArrow(subtotal, "total array<double>")
    if tasks is not None and tasks <= MAX_DIRECT_COLLECT_TASKS:
        return np.sum([row.total for row in subtotals.collect()], axis=0)
    totals = subtotals.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col"))
    return np.array([total for _, total in sorted(totals.collect())])


@dataclass(frozen=True)
class PointSet:
    """Cached rows of ``id`` and ``vector``, laid out for many passes."""

    rows: DataFrame
    size: int
    tasks: int

    def total(self, kernel: Kernel) -> np.ndarray:
        """One pass: the flattened sum of ``kernel(vectors)`` over all batches."""
        return sum_batches(self.rows, kernel, self.tasks)


@contextmanager
def cached_points(points: DataFrame, key: str) -> Iterator[PointSet]:
    """Cache ``points``, identified by the unique column ``key``, for the length of the block."""
    size = points.count()
    cores = points.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        1,
        math.ceil(size / MAX_POINTS_PER_TASK),
        min(cores, size // MIN_POINTS_PER_TASK),
    )
    rows = (
        points.select(F.col(key).alias("id"), "vector")
        .repartition(tasks, "id")
        .persist()
    )
    try:
        yield PointSet(rows, size, tasks)
    finally:
        rows.unpersist()
