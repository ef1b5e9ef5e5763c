"""Validate the co-clustering embedding against a dense SVD and the fit against planted communities."""

from unittest.mock import Mock

import numpy as np
import pytest

from cohorts.operators import biclusters, spectral
from cohorts.operators.matrix import PlayMatrix
from cohorts.plans import models
from tests import brute_force
from tests.support import NO_BROADCAST, assert_rows, rows, settings, table


def make_play_matrix(spark, counts: np.ndarray) -> PlayMatrix:
    cells = [
        (f"{user:04d}", f"{artist:04d}", int(count))
        for (user, artist), count in np.ndenumerate(counts)
        if count
    ]
    return PlayMatrix(
        table(spark, "userid string, artist_name string, play_count bigint", cells)
    )


def assert_singular_vectors(counts: np.ndarray, coordinates: np.ndarray) -> None:
    """Assert that the embedding matches the second and third singular vectors of the normalized matrix.

    ``coordinates`` must contain the artist rows followed by the user rows.
    """
    user_roots = np.sqrt(counts.sum(axis=1))[:, None]
    artist_roots = np.sqrt(counts.sum(axis=0))[:, None]
    normalized = counts / user_roots / artist_roots.T
    singular_values = np.linalg.svd(normalized, compute_uv=False)[1:3]
    right = coordinates[: len(artist_roots)] * artist_roots
    left = coordinates[len(artist_roots) :] * user_roots
    assert (
        np.linalg.norm(normalized @ right - left * singular_values, axis=0).max()
        <= 0.002
    )
    assert (
        np.linalg.norm(normalized.T @ left - right * singular_values, axis=0).max()
        <= 0.002
    )
    for vectors, roots in ((left, user_roots), (right, artist_roots)):
        basis = np.hstack([roots / np.linalg.norm(roots), vectors])
        np.testing.assert_allclose(basis.T @ basis, np.eye(3), atol=1e-4)


def test_embedding_and_fit_on_sample_data(spark, medium_data, store, options):
    embedding = rows(models.cocluster_embedding(spark, medium_data))
    coordinates = np.array([row[3:] for row in embedding])
    assert_singular_vectors(brute_force.play_matrix(medium_data), coordinates)

    assignments = rows(models.cocluster_fit(spark, medium_data, options))
    assert [row[:2] for row in assignments] == [row[:2] for row in embedding]
    labels = np.array([row[2] for row in assignments])
    assert brute_force.within_cluster_sum_of_squares(
        coordinates, labels
    ) <= 1.1 * brute_force.best_inertia(coordinates, 4)
    saved_model = spectral.CoclusterModel(
        store.read("user_biclusters"), store.read("artist_biclusters")
    )
    assert_rows(saved_model.both_sides(), assignments)


@pytest.mark.parametrize(
    "counts",
    [
        pytest.param(np.outer([1, 2, 3, 4], [5, 1, 2]), id="everyone alike"),
        pytest.param(np.kron(np.eye(2), np.ones((3, 2))), id="two islands"),
        pytest.param(np.kron(np.eye(6), [[3, 1], [1, 2]]), id="six islands"),
        pytest.param(np.array([[4, 1, 0], [1, 3, 1], [0, 2, 9]]), id="smallest"),
        pytest.param(
            np.random.default_rng(0).poisson(200, size=(30, 25)), id="faint structure"
        ),
        pytest.param(
            np.random.default_rng(0).poisson(0.2, size=(120, 90)), id="no gap"
        ),
    ],
)
def test_embedding_handles_edge_case_matrices(spark, counts):
    embedding = rows(spectral.embed(make_play_matrix(spark, counts), 2, seed=42))
    assert_singular_vectors(counts, np.array([row[3] for row in embedding]))


def test_recovers_planted_communities_despite_high_degree_user(spark):
    user_labels = np.arange(90) % 3
    artist_labels = np.arange(45) % 3
    counts = np.random.default_rng(1).poisson(
        np.where(user_labels[:, None] == artist_labels, 3, 0.05)
    )
    counts[0] = np.where(artist_labels == 0, 100, 1)
    with settings(spark, NO_BROADCAST):
        model = spectral.cocluster(make_play_matrix(spark, counts), 3, seed=42)
    label_pairs = {
        (int(name) % 3, label) for _, name, label in rows(model.both_sides())
    }
    assert len(label_pairs) == len({label for _, label in label_pairs}) == 3


@pytest.mark.parametrize("shape", [(3, 5), (5, 2), (0, 0)])
def test_cocluster_rejects_undersized_matrix(spark, shape):
    with pytest.raises(ValueError, match="at least 4 users and 3 artists"):
        spectral.cocluster(make_play_matrix(spark, np.ones(shape)), 4, seed=42)


def test_bicluster_summaries_reuse_label_joins(spark, monkeypatch):
    monkeypatch.setattr(biclusters, "lookup_join", Mock(wraps=biclusters.lookup_join))
    labels = table(spark, "name string, bicluster int", [("0000", 0), ("0001", 1)])
    label_dfs = (
        labels.withColumnRenamed("name", key) for key in ("userid", "artist_name")
    )
    biclustering = biclusters.Biclusters(
        make_play_matrix(spark, np.array([[5, 1], [2, 7]])), *label_dfs
    )

    assert rows(biclustering.stats(2).select("bicluster", "total_plays")) == [
        (0, 5),
        (1, 7),
    ]
    assert rows(
        biclustering.member_profiles(biclustering.top_artists()).select("inside_plays")
    ) == [(5,), (5,), (7,), (7,)]
    assert biclusters.lookup_join.call_count == 2
