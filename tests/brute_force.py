"""Brute-force reference implementations used to validate the Spark jobs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohorts.plans.features_sql import STANDARD_SCALED_FEATURES
from cohorts.plans.matrix_sql import PLAY_COUNTS
from tests.support import rows, run_sql, table


def scaled_vectors(data_dir: str) -> np.ndarray:
    """Compute standardised user feature vectors without Spark, ordered by user ID."""
    return np.array(
        [row[1:] for row in rows(run_sql(STANDARD_SCALED_FEATURES, data_dir))]
    )


def play_matrix(data_dir: str) -> np.ndarray:
    """Return the dense user-by-artist play count matrix, with both axes sorted by name."""
    play_counts = run_sql(PLAY_COUNTS, data_dir).to_pandas()
    return (
        play_counts.pivot(index="userid", columns="artist_name", values="play_count")
        .fillna(0)
        .to_numpy()
    )


def as_points(spark: SparkSession, vectors, labels=None) -> DataFrame:
    """Build a DataFrame of ``userid``, ``vector`` and ``cluster`` whose IDs sort in the order of ``vectors``."""
    labels = [0] * len(vectors) if labels is None else labels
    points = [
        (f"u{index:06d}", [float(value) for value in vector], int(label))
        for index, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return table(spark, "userid string, vector array<double>, cluster int", points)


def pairwise_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array(
        [np.linalg.norm(vectors - other, axis=1) for other in np.asarray(others)]
    ).T


def inertia(vectors: np.ndarray, centers: np.ndarray) -> float:
    return (pairwise_distances(vectors, centers).min(axis=1) ** 2).sum()


def cluster_means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_cluster_sum_of_squares(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        vectors[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def run_lloyd(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    centers = np.array(centers, dtype=float)
    labels = None
    for _ in range(300):
        labels, previous_labels = (
            pairwise_distances(vectors, centers).argmin(axis=1),
            labels,
        )
        if np.array_equal(labels, previous_labels):
            break
        centers[np.unique(labels)] = cluster_means(vectors, labels)
    return centers


def best_inertia(vectors: np.ndarray, k: int) -> float:
    """Return the lowest inertia from ten k-means runs with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(10):
        centers = [rng.choice(vectors)]
        while len(centers) < k:
            squared_distances = pairwise_distances(vectors, centers).min(axis=1) ** 2
            centers.append(
                rng.choice(vectors, p=squared_distances / squared_distances.sum())
            )
        inertias.append(inertia(vectors, run_lloyd(vectors, centers)))
    return min(inertias)


def silhouette(vectors: np.ndarray, labels: np.ndarray, power: int = 1) -> float:
    scores = []
    for vector, label in zip(vectors, labels):
        distances, same_cluster = (
            np.linalg.norm(vectors - vector, axis=1) ** power,
            labels == label,
        )
        a = distances[same_cluster].sum() / max(1, same_cluster.sum() - 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (b - a) / max(a, b) if same_cluster.sum() > 1 and max(a, b) else 0
        )
    return float(np.mean(scores))


def davies_bouldin(vectors: np.ndarray, labels: np.ndarray) -> float:
    means = cluster_means(vectors, labels)
    clusters = [vectors[labels == label] for label in np.unique(labels)]
    scatter = np.array(
        [
            pairwise_distances(cluster, [mean]).mean()
            for cluster, mean in zip(clusters, means)
        ]
    )
    separation = pairwise_distances(means, means)
    return float(
        ((scatter + scatter[:, None]) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )


def calinski_harabasz(vectors: np.ndarray, labels: np.ndarray) -> float:
    n = len(vectors)
    k = len(np.unique(labels))
    wcss = within_cluster_sum_of_squares(vectors, labels)
    return (vectors.var(axis=0).sum() * n - wcss) / (k - 1) / (wcss / (n - k))


def replay_history_events(
    saved_rows: list[tuple], events: list[tuple], limit: int
) -> list[tuple]:
    """Apply ``history_events`` rows to the saved lists sequentially and return the updated rows."""
    histories: dict[str, dict] = {}
    for account, _, artist, track, timestamp in sorted(saved_rows, reverse=True):
        histories.setdefault(account, {})[artist.lower(), track.lower()] = (
            artist,
            track,
            timestamp,
        )
    for _, account, event_type, *names, timestamp in sorted(
        set(events), key=lambda event: (event[-1], event[0])
    ):
        history = histories.setdefault(account, {})
        names = [(name or "").strip() for name in names]
        if event_type == "clear":
            history.clear()
        elif event_type == "commit" and account and all(names):
            history.setdefault(
                tuple(name.lower() for name in names), (*names, timestamp)
            )
            if len(history) > limit:
                del history[next(iter(history))]
    return [
        (account, position, *song)
        for account, history in histories.items()
        for position, song in enumerate(reversed(history.values()), start=1)
    ]
