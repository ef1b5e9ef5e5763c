"""Mini-batch k-means (Sculley, 2010): each center is the running mean of the vectors assigned to it."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import create_local_df
from cohorts.functions.passes import sum_batches
from cohorts.functions.ranking import rank_within_group, uniform
from cohorts.functions.vectors import with_nearest_center
from cohorts.operators import centers as steps
from cohorts.operators.kmeans import validate_point_count

EPOCHS = 30
BATCH_SIZE = 256


@dataclass(frozen=True)
class RunningCenters:
    """Cluster centers, one per row, with the number of vectors assigned to each so far."""

    centers: np.ndarray
    weights: np.ndarray

    @classmethod
    def starting_at(cls, centers: np.ndarray) -> "RunningCenters":
        """Initialize from ``centers`` with zero weights."""
        return cls(centers, np.zeros(len(centers)))

    def absorb(self, sums: np.ndarray, counts: np.ndarray) -> "RunningCenters":
        """Return the centers updated with a batch's per-cluster vector ``sums`` and ``counts``."""
        weights = self.weights + counts
        return RunningCenters(
            steps.move(
                self.centers, self.centers * self.weights[:, None] + sums, weights
            ),
            weights,
        )

    def learn(self, points: DataFrame) -> "RunningCenters":
        """Return the centers updated with a batch of any size, aggregated in Spark to one sum per center."""
        sum_exprs = ", ".join(
            f"sum(vector[{dim}])" for dim in range(self.centers.shape[1])
        )
        totals = (
            with_nearest_center(points, self.centers)
            .groupBy("cluster")
            .agg(F.expr(f"array({sum_exprs})"), F.count("*"))
        )
        sums = np.zeros(self.centers.shape)
        counts = np.zeros(len(self.centers))
        for cluster, vector_sum, count in totals.collect():
            sums[cluster], counts[cluster] = vector_sum, count
        return self.absorb(sums, counts)


@dataclass(frozen=True)
class TrainingResult:
    """The final ``centers`` and a ``history`` of ``epoch, inertia, center_shift, centers``."""

    centers: np.ndarray
    history: DataFrame


def train(
    points: DataFrame,
    k: int,
    seed: int,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
) -> TrainingResult:
    """Train ``k`` centers on one random batch of users per epoch.

    Sampling does not depend on the centers, so two passes cover any number of epochs: one to sample
    all batches, and one to score every epoch's centers on all users.
    """
    num_points = points.count()
    validate_point_count(min(num_points, batch_size), k)
    batches = _sample_batches(points, num_points, seed, epochs, batch_size)

    unit_weights = np.ones(batches.shape[1])
    state = RunningCenters.starting_at(
        steps.init_kmeans_plus_plus(
            batches[0], unit_weights, k, np.random.default_rng(seed)
        )
    )
    center_history = []
    for batch in batches:
        labels = steps.find_nearest_centers(batch, state.centers)
        state = state.absorb(
            steps.sum_by_label(batch, labels, k),
            steps.sum_by_label(unit_weights, labels, k),
        )
        center_history.append(state.centers)

    inertias = sum_batches(
        points,
        lambda vectors: np.array(
            [steps.inertia(vectors, centers) for centers in center_history]
        ),
    )
    shifts = [
        0.0,
        *np.linalg.norm(np.diff(center_history, axis=0), axis=(1, 2)).tolist(),
    ]
    history = create_local_df(
        points.sparkSession,
        zip(
            range(1, epochs + 1),
            inertias.tolist(),
            shifts,
            np.array(center_history).tolist(),
        ),
        "epoch int, inertia double, center_shift double, centers array<array<double>>",
    )
    return TrainingResult(state.centers, history)


def _sample_batches(
    points: DataFrame, num_points: int, seed: int, epochs: int, batch_size: int
) -> np.ndarray:
    """Sample ``batch_size`` vectors per epoch by taking the users with the smallest random keys."""
    # The probability that fewer than ``batch_size`` keys fall below this threshold is less than 1e-40.
    threshold = (4 * batch_size + 200) / num_points
    candidates = (
        points.withColumn("epoch", F.expr(f"explode(sequence(1, {epochs}))"))
        .withColumn("lot", uniform(seed, "epoch", "userid"))
        .filter(F.col("lot") < threshold)
    )
    sampled = rank_within_group(
        candidates, ["epoch"], ["lot", "userid"], batch_size
    ).select("epoch", "rank", "vector")
    return np.array([row.vector for row in sorted(sampled.collect())]).reshape(
        epochs, min(num_points, batch_size), -1
    )
