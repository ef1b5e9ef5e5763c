"""Exact quantiles for columns of any cardinality.

Spark's ``percentile`` and ``median`` gather every distinct value in one task. Here values are
counted and ranked in parallel, and only a bounded number are collected to the driver.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohorts.functions.ranking import with_running_total
from cohorts.workspace import materialize

SMALL_HISTOGRAM = 1000


class _ValueRun(NamedTuple):
    """A run of equal values at sorted positions ``start`` (inclusive) to ``end`` (exclusive)."""

    value: float
    start: int
    end: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles by linear interpolation at the sorted positions ``p * (n - 1)``.

    Nulls are ignored, and a column with no values gets ``None`` for every quantile.
    """
    values_sql = ", ".join(f"double({column})" for column in columns)
    histogram_df = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (series, value)")
        .filter("value IS NOT NULL")
        .groupBy("series", "value")
        .agg(F.count("*").alias("copies"))
    )
    count_rows = histogram_df.limit(SMALL_HISTOGRAM + 1).collect()
    is_small = len(count_rows) <= SMALL_HISTOGRAM
    if not is_small:
        histogram_df = materialize(histogram_df)
        count_rows = (
            histogram_df.groupBy("series")
            .agg(F.sum("copies").alias("copies"))
            .collect()
        )

    # The columns' sorted values are concatenated so that a single ranking covers all of them.
    sizes = [
        sum(row.copies for row in count_rows if row.series == series)
        for series in range(len(columns))
    ]
    positions = {
        column: [offset + Fraction(str(p)) * (size - 1) for p in probabilities]
        for column, size, offset in zip(columns, sizes, accumulate(sizes, initial=0))
        if size
    }
    all_positions = [
        position
        for column_positions in positions.values()
        for position in column_positions
    ]
    runs = (
        _build_runs(count_rows)
        if is_small
        else _collect_covering_runs(histogram_df, all_positions)
    )
    return {
        column: (
            [_interpolate_at(runs, position) for position in positions[column]]
            if size
            else [None] * len(probabilities)
        )
        for column, size in zip(columns, sizes)
    }


def _build_runs(count_rows: list[Row]) -> list[_ValueRun]:
    count_rows = sorted(count_rows)
    ends = accumulate(row.copies for row in count_rows)
    return [
        _ValueRun(row.value, end - row.copies, end)
        for row, end in zip(count_rows, ends)
    ]


def _collect_covering_runs(
    histogram_df: DataFrame, places: Sequence[Fraction]
) -> list[_ValueRun]:
    indices = sorted(
        {
            round_fn(position)
            for position in places
            for round_fn in (math.floor, math.ceil)
        }
    )
    ranked_df = with_running_total(
        histogram_df, ["series", "value"], F.col("copies"), "start"
    )
    covering_df = ranked_df.filter(
        " OR ".join(f"{index} - start BETWEEN 0 AND copies - 1" for index in indices)
    )
    return [
        _ValueRun(row.value, row.start, row.start + row.copies)
        for row in covering_df.collect()
    ]


def _interpolate_at(runs: Sequence[_ValueRun], place: Fraction) -> float:
    lower, upper = (
        next(run.value for run in runs if run.start <= index < run.end)
        for index in (math.floor(place), math.ceil(place))
    )
    return lower if lower == upper else lower + (upper - lower) * float(place % 1)
