"""Multi-start k-means for several values of k at once.

Spark ML fits one start per job, so a search over eight values of k with ten starts each would scan
the users thousands of times. Here each pass over the users updates all starts together, and a start
runs until no point changes cluster or it reaches ``MAX_ITERATIONS``.

Initialization uses k-means|| (Bahmani et al., 2012), whose passes are also shared across starts: a few
passes sample candidates from all points, each point is assigned to its nearest candidate, and each
start clusters the resulting weighted groups with its own random seed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.passes import PointSet, as_matrix, cached_points
from cohorts.functions.ranking import uniform
from cohorts.functions.vectors import squared_distances, with_nearest_center
from cohorts.operators import centers as steps

NUM_STARTS = 10
MAX_ITERATIONS = 300
CANDIDATE_PASSES = 4
# Candidates sampled per pass; raised to twice the largest k if that is greater.
OVERSAMPLING = 128
# Each start clusters the candidates this many times and keeps the best result.
NUM_INIT_TRIALS = 3
# Relative tolerance for floating-point differences in means caused by summation order.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Clustering:
    """A fitted clustering: the ``centers`` used to assign points, and each cluster's size and mean."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster`` and its ``distance`` to that cluster's mean."""
        distance = F.sqrt(F.get(squared_distances(self.means), "cluster"))
        return with_nearest_center(points, self.centers).withColumn(
            "distance", distance
        )

    def largest_first(self) -> "Clustering":
        """Relabel clusters by descending size, so equivalent results from different starts share labels."""
        order = np.lexsort([*self.means.round(9).T[::-1], -self.sizes])
        return Clustering(
            self.centers[order], self.sizes[order], self.means[order], self.inertia
        )


class _Grouping(NamedTuple):
    """The count and mean of the points assigned to each of ``centers``."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    def repeats(self, previous: "_Grouping") -> bool:
        """Return whether assignments are unchanged. A reassigned point would shift both clusters' means."""
        tolerance = _ROUNDING_TOLERANCE * abs(previous.means).max(axis=1, keepdims=True)
        return (
            np.array_equal(self.sizes, previous.sizes)
            and not (abs(self.means - previous.means) > tolerance).any()
        )


def fit(points: DataFrame, k: int, seed: int, key: str = "userid") -> Clustering:
    """Cluster the ``vector`` column and return the best of ``NUM_STARTS`` starts. ``key`` must be unique."""
    with cached_points(points, key) as cached:
        validate_point_count(cached.size, k)
        return _fit_multi_start(
            cached, _sample_weighted_candidates(cached, k, seed), [k], seed
        )[k]


def fit_for_each_k(
    points: DataFrame, k_values: Sequence[int], seed: int, key: str = "userid"
) -> dict[int, Clustering]:
    """Fit a clustering as in ``fit`` for each of ``k_values`` below the number of distinct vectors."""
    with cached_points(points, key) as cached:
        if not cached.size:
            return {}
        vectors, weights = _sample_weighted_candidates(cached, max(k_values) + 1, seed)
        return _fit_multi_start(
            cached, (vectors, weights), [k for k in k_values if k < len(vectors)], seed
        )


def refit(points: DataFrame, centers: np.ndarray, key: str = "userid") -> np.ndarray:
    """Update ``centers`` until convergence, preserving their order. The result is deterministic."""
    with cached_points(points, key) as cached:
        return _run_lloyd(cached, [centers])[0].means if cached.size else centers


def validate_point_count(num_points: int, k: int) -> None:
    """Raise ``ValueError`` if there are fewer points than clusters."""
    if num_points < k:
        raise ValueError(
            f"{k} clusters need at least {k} points, but there are {num_points}"
        )


def _sample_weighted_candidates(
    points: PointSet, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centers and return the mean and count of the points assigned to each.

    There are at least ``k`` candidates if the data has that many distinct vectors.
    """
    sample_size = max(OVERSAMPLING, 2 * k)
    candidates: set[tuple[float, ...]] = set()
    for pass_number in count(1):
        sampled = _sample_by_distance(
            points,
            np.array(sorted(candidates)),
            sample_size,
            uniform(seed, F.lit(pass_number), "id"),
        )
        candidates.update(sampled)
        if len(sampled) < sample_size or (
            pass_number >= CANDIDATE_PASSES and len(candidates) >= k
        ):
            break
    (grouping,) = _run_lloyd_iteration(points, [np.array(sorted(candidates))])
    return grouping.means, grouping.sizes


def _sample_by_distance(
    points: PointSet, candidates: np.ndarray, sample_size: int, random_value: Column
) -> list[tuple[float, ...]]:
    """Sample up to ``sample_size`` points, weighted by squared distance to the nearest candidate.

    Each point's sort key is an exponential variate divided by its weight. Taking the smallest keys
    gives a weighted sample in one pass.
    """

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            weights = np.ones(len(batch))
            if len(candidates):
                weights = steps.squared_gaps(
                    vectors, candidates[steps.find_nearest_centers(vectors, candidates)]
                )
            eligible = batch.filter(weights > 0)
            yield pa.record_batch(
                {
                    "wait": eligible["lot"].to_numpy() / weights[weights > 0],
                    "vector": eligible["vector"],
                }
            )

    variates = points.rows.select("vector", (-F.log1p(-random_value)).alias("lot"))
    keyed_points = variates.mapInArrow(
        compute_sort_keys, "wait double, vector array<double>"
    )
    return [
        tuple(row.vector)
        for row in keyed_points.orderBy("wait").limit(sample_size).collect()
    ]


def _init_centers(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose the initial centers for one start."""
    trials = [
        steps.run_weighted_lloyd(
            vectors,
            weights,
            steps.init_kmeans_plus_plus(vectors, weights, k, rng),
            MAX_ITERATIONS,
        )
        for _ in range(NUM_INIT_TRIALS)
    ]
    return min(trials, key=lambda centers: steps.inertia(vectors, centers, weights))


def _fit_multi_start(
    points: PointSet,
    candidates: tuple[np.ndarray, np.ndarray],
    k_values: Sequence[int],
    seed: int,
) -> dict[int, Clustering]:
    initial_centers = (
        _init_centers(*candidates, k, np.random.default_rng([seed, k, start]))
        for k in k_values
        for start in range(NUM_STARTS)
    )
    # Deduplicate starts, since identical initial centers give identical results.
    starts = dict.fromkeys(
        tuple(sorted(map(tuple, centers))) for centers in initial_centers
    )
    results = _run_lloyd(points, list(map(np.array, starts)))

    def selection_key(result: Clustering) -> tuple[int, float]:
        return (result.sizes == 0).sum(), result.inertia

    return {
        k: min(
            (result for result in results if len(result.centers) == k),
            key=selection_key,
        ).largest_first()
        for k in k_values
    }


def _run_lloyd(points: PointSet, starts: Sequence[np.ndarray]) -> list[Clustering]:
    """Run Lloyd's algorithm over all points from each start, using one Spark job per iteration.

    A start has converged when the next iteration leaves its assignments unchanged. Inertia is only
    needed for the final results, so it is computed in one last pass.
    """
    if not starts:
        return []
    latest: dict[int, _Grouping] = {}
    active = dict(enumerate(starts))
    for _ in range(MAX_ITERATIONS):
        if not active:
            break
        for start, grouping in zip(
            list(active), _run_lloyd_iteration(points, list(active.values()))
        ):
            if start in latest and grouping.repeats(latest[start]):
                del active[start]
            else:
                latest[start], active[start] = grouping, grouping.means
    results = [latest[start] for start in range(len(starts))]
    inertias = points.total(
        lambda vectors: np.array(
            [steps.inertia(vectors, result.centers) for result in results]
        )
    )
    return [
        Clustering(*result, inertia)
        for result, inertia in zip(results, inertias.tolist())
    ]


def _run_lloyd_iteration(
    points: PointSet, center_sets: Sequence[np.ndarray]
) -> list[_Grouping]:
    """Compute cluster sizes and means for each set of centers in a single pass."""
    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    totals = points.total(lambda vectors: _compute_partial_sums(center_sets, vectors))
    return [
        _Grouping(centers, sums[:, 0], steps.move(centers, sums[:, 1:], sums[:, 0]))
        for centers, sums in zip(
            center_sets, np.split(totals.reshape(end_offsets[-1], -1), end_offsets[:-1])
        )
    ]


def _compute_partial_sums(
    center_sets: Sequence[np.ndarray], vectors: np.ndarray
) -> np.ndarray:
    """Aggregate one batch into a row per center in each set, holding its point count and vector sum."""
    augmented = np.asfortranarray(np.column_stack([np.ones(len(vectors)), vectors]))
    return np.vstack(
        [
            steps.sum_by_nearest_center(augmented, augmented[:, 1:], centers)
            for centers in center_sets
        ]
    )
