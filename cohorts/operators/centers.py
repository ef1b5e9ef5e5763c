"""NumPy k-means routines that operate on one Arrow batch or one bounded sample of vectors at a time."""

import math

import numpy as np

# Relative tolerance for treating squared distances as tied, so rounding error does not break ties.
_TIE = 1e-13
# Number of distances per chunk, sized to fit in the CPU cache.
_DISTANCES_AT_ONCE = 2**17


def find_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by lowest index."""
    chunks = np.array_split(
        vectors, len(vectors) * len(centers) // _DISTANCES_AT_ONCE + 1
    )
    return np.concatenate(
        [_is_nearest(chunk, centers).argmax(axis=0) for chunk in chunks]
    )


def sum_by_nearest_center(
    values: np.ndarray, vectors: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` by the centre that ``find_nearest_centers`` would assign to their vectors."""
    is_nearest = _is_nearest(vectors, centers)
    if np.count_nonzero(is_nearest) != len(vectors):
        return sum_by_label(values, is_nearest.argmax(axis=0), len(centers))
    return is_nearest.astype(float) @ values


def _is_nearest(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return an (n_centers, n_vectors) boolean mask of each vector's nearest centres, including ties."""
    squared_norms = (centers**2).sum(axis=1, keepdims=True)
    scores = -2.0 * centers @ vectors.T
    scores += squared_norms
    min_scores = scores.min(axis=0)
    scores -= _TIE * squared_norms
    return scores <= min_scores + _TIE * abs(min_scores)


def squared_gaps(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise squared Euclidean distances to ``others``, which may be a single vector."""
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


def inertia(
    vectors: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> float:
    """Compute the weighted sum of squared distances to the nearest centre."""
    return float(
        (
            weights
            * squared_gaps(vectors, centers[find_nearest_centers(vectors, centers)])
        ).sum()
    )


def sum_by_label(values: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the rows of ``values`` for each of the ``k`` labels."""
    return (labels == np.arange(k)[:, None]) @ values


def move(centers: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Recompute each centre as the mean of its assigned vectors. Empty clusters keep their previous centre."""
    return np.divide(
        sums, sizes[:, None], out=centers.astype(float), where=sizes[:, None] > 0
    )


def init_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``k`` vectors as initial centres using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    center_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    closest_dist_sq = squared_gaps(vectors, vectors[center_indices[0]])
    while len(center_indices) < k:
        sampling_weights = (
            weights * closest_dist_sq if closest_dist_sq.any() else weights
        )
        candidates = rng.choice(
            len(vectors),
            size=2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_dist_sq = np.minimum(
            closest_dist_sq,
            [squared_gaps(vectors, vectors[index]) for index in candidates],
        )
        best = (candidate_dist_sq @ weights).argmin()
        center_indices.append(candidates[best])
        closest_dist_sq = candidate_dist_sq[best]
    return vectors[center_indices]


def run_weighted_lloyd(
    vectors: np.ndarray, weights: np.ndarray, centers: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run up to ``max_iter`` iterations of Lloyd's algorithm on a weighted sample and return the centres."""
    weighted = np.column_stack([vectors * weights[:, None], weights])
    for _ in range(max_iter):
        totals = sum_by_label(
            weighted, find_nearest_centers(vectors, centers), len(centers)
        )
        centers, previous_centers = (
            move(centers, totals[:, :-1], totals[:, -1]),
            centers,
        )
        if np.array_equal(centers, previous_centers):
            break
    return centers
