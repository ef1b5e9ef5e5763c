"""Tests for k-means fitting, k search, resuming and mini-batch training against brute force and synthetic clusters."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from cohorts.operators import centers as steps
from cohorts.operators import k_search, kmeans, minibatch
from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.operators.scaling import ClusterModel
from cohorts.plans import models
from cohorts.plans.study import Study
from tests import brute_force
from tests.support import assert_rows, rows


def make_points(spark, vectors):
    return brute_force.as_points(spark, vectors).drop("cluster")


def test_fit_is_near_optimal_and_saved_model_reproduces_labels(
    spark, medium_data, options
):
    vectors = brute_force.scaled_vectors(medium_data)
    fitted = models.kmeans_fit(spark, medium_data, options)
    _, labels, actual_distances = map(np.array, zip(*rows(fitted)))
    distances = brute_force.pairwise_distances(
        vectors, brute_force.cluster_means(vectors, labels)
    )

    assert set(labels) == set(range(5))
    np.testing.assert_allclose(
        actual_distances, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).all()
    assert (actual_distances**2).sum() <= 1.1 * brute_force.best_inertia(vectors, 5)
    predicted = models.kmeans_predict(
        spark, medium_data, replace(options, results_dir=options.out_dir)
    )
    assert_rows(predicted.drop("distance"), fitted.drop("distance"))


def test_fit_recovers_clusters_and_outlier_regardless_of_partitioning(spark):
    sizes = [9000, 2500, 500, 1]
    means = np.array([[0, 0], [14, 0], [0, 14], [4000, 4000]])
    true_labels = np.repeat(range(4), sizes)
    points = make_points(
        spark,
        means[true_labels]
        + np.random.default_rng(0).normal(size=(len(true_labels), 2)),
    )
    clustering = kmeans.fit(points, 4, seed=42)
    assert [
        label
        for _, label in rows(clustering.assign(points).select("userid", "cluster"))
    ] == true_labels.tolist()
    np.testing.assert_allclose(
        kmeans.fit(points.repartition(5), 4, seed=42).centers, clustering.centers
    )


def test_rare_distinct_vectors_leave_no_cluster_empty(spark):
    vectors = [[0, 0]] * 6000 + [[100, 0]] * 6000 + [[50, 0.1], [50, 0.2], [50, 0.3]]
    assert kmeans.fit(make_points(spark, vectors), 5, seed=42).sizes.tolist() == [
        6000,
        6000,
        1,
        1,
        1,
    ]


def test_identical_vectors_share_a_cluster(spark):
    clustering = kmeans.fit(make_points(spark, [[0.1, 0.7]] * 6), 5, seed=42)
    assert clustering.sizes.tolist() == [6, 0, 0, 0, 0]


@pytest.mark.parametrize("train", [kmeans.fit, minibatch.train])
@pytest.mark.parametrize("size", [0, 4])
def test_training_raises_with_fewer_than_k_points(spark, train, size):
    with pytest.raises(ValueError, match="need at least 5 points"):
        train(make_points(spark, np.eye(size)), 5, 42)


def test_search_scores_every_k(spark, medium_data):
    vectors = brute_force.scaled_vectors(medium_data)
    scores = models.kmeans_k_search(spark, medium_data).collect()
    assert [row.k for row in scores] == list(range(3, 11))
    assert [row for row in scores if row.is_best] == [
        max(scores, key=lambda row: row.silhouette)
    ]
    for row in scores:
        labels = brute_force.pairwise_distances(vectors, row.centers).argmin(axis=1)
        assert len(set(labels)) == row.k
        assert row.inertia == pytest.approx(brute_force.inertia(vectors, row.centers))
        assert row.inertia <= 1.1 * brute_force.best_inertia(vectors, row.k)
        assert row.silhouette == pytest.approx(brute_force.silhouette(vectors, labels))
        assert row.davies_bouldin == pytest.approx(
            brute_force.davies_bouldin(vectors, labels)
        )
        assert row.calinski_harabasz == pytest.approx(
            brute_force.calinski_harabasz(vectors, labels)
        )


@pytest.mark.parametrize(("distinct", "ks"), [(0, []), (3, []), (5, [3, 4])])
def test_search_only_scores_k_below_distinct_vector_count(spark, distinct, ks):
    points = make_points(spark, [[i**2] for i in range(distinct)] * 4)
    fits = kmeans.fit_for_each_k(points, range(3, 11), seed=42)
    assert [row.k for row in k_search.score(points, fits, seed=42).collect()] == ks


def test_resume_matches_reference_lloyd_and_preserves_saved_model(
    spark, medium_data, store, options
):
    study = Study(spark, medium_data)
    saved_model = study.saved_model
    vectors = np.array(
        [vector for _, vector in rows(saved_model.scaler.points(study.features))]
    )
    centers = brute_force.run_lloyd(vectors, saved_model.centers)

    _, initial_labels, final_labels, distances = zip(
        *rows(models.kmeans_resume(spark, medium_data, options))
    )
    assert (
        list(initial_labels)
        == brute_force.pairwise_distances(vectors, saved_model.centers)
        .argmin(axis=1)
        .tolist()
    )
    assert (
        list(final_labels)
        == brute_force.pairwise_distances(vectors, centers).argmin(axis=1).tolist()
    )
    np.testing.assert_allclose(
        distances,
        brute_force.pairwise_distances(vectors, centers).min(axis=1),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        ClusterModel.from_table(store.read("kmeans_model"), NUMERIC_FEATURES).centers,
        centers,
    )
    with pytest.raises(ValueError, match="old model"):
        models.kmeans_resume(
            spark, medium_data, replace(options, results_dir=options.out_dir)
        )


def test_lloyd_assigns_points_once_per_iteration_and_computes_inertia_at_end(
    monkeypatch,
):
    vectors = np.random.default_rng(0).normal(size=(2000, 3))
    points = Mock(total=Mock(side_effect=lambda kernel: kernel(vectors).ravel()))
    for name in ("squared_gaps", "_is_nearest"):
        monkeypatch.setattr(steps, name, Mock(wraps=getattr(steps, name)))
    (actual,) = kmeans._run_lloyd(points, [vectors[:5]])

    assert steps._is_nearest.call_count == points.total.call_count > 10
    assert steps.squared_gaps.call_count == 1
    np.testing.assert_allclose(
        actual.means, brute_force.run_lloyd(vectors, vectors[:5])
    )
    assert actual.inertia == pytest.approx(brute_force.inertia(vectors, actual.centers))


def test_refit_keeps_empty_cluster_center_and_breaks_ties_by_lowest_index(spark):
    centers = kmeans.refit(
        make_points(spark, [[0], [2], [4]]), np.array([[1.0], [3.0], [99.0]])
    )
    assert centers.tolist() == [[1], [4], [99]]


def test_minibatch_reports_full_dataset_metrics_per_epoch(
    spark, medium_data, store, options
):
    vectors = brute_force.scaled_vectors(medium_data)
    history = rows(models.kmeans_minibatch(spark, medium_data, options))
    epochs, inertias, shifts, centers = map(np.array, zip(*history))

    assert epochs.tolist() == list(range(1, 31))
    np.testing.assert_allclose(
        inertias,
        [brute_force.inertia(vectors, epoch_centers) for epoch_centers in centers],
    )
    np.testing.assert_allclose(
        shifts, [0, *(np.linalg.norm(delta) for delta in np.diff(centers, axis=0))]
    )
    assert inertias[-1] < (vectors**2).sum()
    final_labels = brute_force.pairwise_distances(vectors, centers[-1]).argmin(axis=1)
    assert [
        row[1] for row in rows(store.read("user_clusters"))
    ] == final_labels.tolist()
    assert_rows(models.kmeans_minibatch(spark, medium_data), history)


def test_minibatch_center_is_running_mean_of_assigned_points():
    state = minibatch.RunningCenters.starting_at(np.array([[50.0], [7.0]]))
    state = state.absorb(np.array([[3.0], [0.0]]), np.array([2, 0])).absorb(
        np.array([[9.0], [0.0]]), np.array([1, 0])
    )
    assert (state.centers.tolist(), state.weights.tolist()) == ([[4], [7]], [3, 0])
