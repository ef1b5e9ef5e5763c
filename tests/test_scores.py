"""Tests for clustering metrics, agreement scores and evaluation reports."""

import json
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cohorts.operators import agreement, clusters, silhouette
from cohorts.operators.clusters import ClusterGeometry
from cohorts.plans import evaluation, evaluation_sql, log_sql, matrix_sql
from tests import brute_force
from tests.brute_force import as_points
from tests.support import assert_rows, rows, run_sql, settings, table


def record(sql: str, data_dir: str) -> dict:
    return run_sql(sql, data_dir).to_pylist()[0]


def read_single_file(store, name: str) -> str:
    (folder,) = store.snapshot().folders(name)
    (file,) = Path(folder).glob("part-*")
    return file.read_text(encoding="utf-8")


def test_exact_silhouette_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_BLOCK", 3)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 3)).repeat(3, axis=0)
    labels = np.append(rng.choice([-1, 4, 70], 35), 9)
    actual = silhouette.compute_exact(as_points(spark, vectors, labels))
    assert_rows(
        actual,
        [("cluster", 36, 4, brute_force.silhouette(vectors, labels))],
        tolerance=1e-12,
    )


def test_exact_silhouette_when_tiles_span_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_BLOCK", 9)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 3))
    labels = rng.choice(4, 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = silhouette.compute_exact(as_points(spark, vectors, labels))
    assert_rows(
        actual,
        [("cluster", 100, 4, brute_force.silhouette(vectors, labels))],
        tolerance=1e-12,
    )


def test_exact_silhouette_emits_one_partial_sum_per_point_and_block(spark, monkeypatch):
    mean_scores = silhouette._mean_scores
    row_counts = []

    def spy_mean_scores(sums):
        row_counts.append(sums.count())
        return mean_scores(sums)

    monkeypatch.setattr(silhouette, "MAX_BLOCK", 20)
    monkeypatch.setattr(silhouette, "_mean_scores", spy_mean_scores)
    vectors = np.random.default_rng(2).normal(size=(160, 3))
    labels = np.arange(160) % 4
    actual = silhouette.compute_exact(as_points(spark, vectors, labels))
    assert_rows(
        actual,
        [("cluster", 160, 4, brute_force.silhouette(vectors, labels))],
        tolerance=1e-12,
    )
    assert row_counts == [160 * 8]


def test_triangular_tiles_pair_blocks_once_and_balance_skewed_clusters(spark):
    points = table(
        spark,
        "userid string, labels array<int>",
        [(f"u{n}", [int(n < 1900)]) for n in range(2000)],
    )
    sizes = rows(
        silhouette._build_triangular_tiles(points, 2000, blocks=4)
        .groupBy("tile", "is_scored")
        .count()
    )
    assert {tile for tile, *_ in sizes} == set(range(10))
    assert sum(size for *_, size in sizes) == 4 * 2000
    assert all(400 < size < 600 for *_, size in sizes)


def test_intra_block_distance_sums_cover_every_pair(monkeypatch):
    monkeypatch.setattr(silhouette, "_SMALL_TRIANGLE", 5)
    monkeypatch.setattr(silhouette, "_SQUARE", 4)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(57, 3))
    labels = rng.choice(3, (57, 2))
    block = pa.table(
        {
            "userid": list(map(str, range(57))),
            "vector": vectors.tolist(),
            "labels": labels.tolist(),
        }
    )
    sums = pa.Table.from_batches(
        silhouette._sum_intra_block_distances(
            pa.Table.from_batches(block.to_batches(7))
        )
    )
    totals, member_counts = np.zeros((2, 57, 2, 3))
    for userid, labeling, _, cluster, total, size in rows(sums):
        totals[int(userid), labeling, cluster] += total
        member_counts[int(userid), labeling, cluster] += size
    membership = labels[:, :, None] == np.arange(3)
    assert totals == pytest.approx(
        np.tensordot(np.linalg.norm(vectors[:, None] - vectors, axis=2), membership, 1)
    )
    assert (member_counts == membership.sum(axis=0)).all()


@pytest.mark.parametrize(
    "userids", [[], ["a", "a", None, None, "", "b", "c", "c", "d"]]
)
def test_exact_and_approximate_silhouette_match_on_edge_case_ids(
    spark, monkeypatch, either_join, userids
):
    monkeypatch.setattr(silhouette, "MAX_BLOCK", 3)
    input_rows = [
        (userid, [float(n * n % 7), float(n % 2)], n % 3)
        for n, userid in enumerate(userids)
    ]
    points = table(
        spark,
        "userid string, vector array<double>, cluster int",
        input_rows + input_rows[:2],
    )
    assert_rows(
        silhouette.compute_exact(points),
        silhouette.compute_approximate(points, seed=0),
        tolerance=1e-12,
    )


def test_tile_peak_memory_stays_bounded_as_reference_points_grow():
    def make_batch(size: int, is_scored: bool) -> pa.RecordBatch:
        point = {
            "userid": "u",
            "vector": [float(is_scored)],
            "tile": 0,
            "is_scored": is_scored,
        }
        return pa.RecordBatch.from_pylist(
            [{**point, "labels": [n % k for k in range(3, 11)]} for n in range(size)]
        )

    def measure_peak_bytes(n_batches: int) -> int:
        tile = [make_batch(10, True), *[make_batch(1000, False)] * n_batches]
        tracemalloc.start()
        try:
            sums = pa.Table.from_batches(silhouette._sum_tile_distances(tile))
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert sum(sums["total"].to_pylist()) == pytest.approx(
            10 * 8 * 1000 * n_batches
        )
        return peak

    small_tile_peak = measure_peak_bytes(3)
    large_tile_peak = measure_peak_bytes(100)
    assert large_tile_peak < 1.5 * small_tile_peak


@pytest.mark.parametrize("n_points", [500_000, 50_000_000])
def test_grid_for_small_sample_bounds_block_size_without_replicating_points(n_points):
    n_copies, n_blocks = silhouette._choose_grid_shape(10_000, n_points, cores=12)
    assert n_copies == 1
    assert n_blocks >= max(12, n_points / silhouette.MAX_BLOCK)


@pytest.mark.parametrize("first_sample", [50, 3000])
def test_approximate_silhouette_is_accurate_on_imbalanced_clusters(
    spark, monkeypatch, first_sample
):
    monkeypatch.setattr(silhouette, "FIRST_SAMPLE", first_sample)
    labels = np.repeat(range(4), [5000, 990, 9, 1])
    vectors = (
        np.random.default_rng(0).standard_t(3, size=(6000, 2)) + 6 * labels[:, None]
    )
    ((_, n_users, n_clusters, estimate),) = rows(
        silhouette.compute_approximate(as_points(spark, vectors, labels), seed=42)
    )
    assert (n_users, n_clusters) == (6000, 4)
    assert 0 < abs(estimate - brute_force.silhouette(vectors, labels)) <= 0.01


@pytest.mark.parametrize(
    ("vectors", "labels", "score", "separation"),
    [
        pytest.param([[1], [3]], [0, 0], None, (2.0, None, None), id="one cluster"),
        pytest.param([[1], [3]], [0, 1], None, (0.0, None, None), id="only singletons"),
        pytest.param(
            [[0.1]] * 6, [0, 0, 0, 1, 1, 1], 0.0, (0.0, 0.0, 1.0), id="one spot"
        ),
        pytest.param(
            [[0.1]] * 3 + [[0.7]], [0, 0, 0, 1], 0.75, (0.0, 0.0, 1.0), id="two spots"
        ),
        pytest.param(
            [[-1], [1], [-1], [1]],
            [0, 0, 1, 1],
            -0.5,
            (4.0, 0.0, 0.0),
            id="same centres",
        ),
    ],
)
def test_scores_of_degenerate_clusterings(spark, vectors, labels, score, separation):
    points = as_points(spark, vectors, labels)
    counts = (len(labels), len(set(labels)))
    geometry = ClusterGeometry(points, 1)
    assert_rows(silhouette.compute_exact(points).drop("labeling"), [(*counts, score)])
    assert_rows(geometry.squared_silhouette(), [(*counts, score)])
    assert_rows(geometry.separation().drop("labeling"), [(*counts, *separation)])


def test_separation_rejects_too_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_CLUSTERS", 3)
    with pytest.raises(ValueError, match="more than 3 clusters"):
        ClusterGeometry(as_points(spark, np.eye(4), range(4)), 4).separation()


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([0, 0, 1, 2], [5, 5, 3, 0], (1.0, 1.0)),
        ([0, 0, 0], [1, 1, 1], (1.0, 1.0)),
        ([0, 1, 2], [2, 1, 0], (1.0, 1.0)),
        ([0, 0, 0], [0, 1, 2], (0.0, 0.0)),
        ([0, 0, 1, 1], [0, 1, 0, 1], (-0.5, 0.0)),
    ],
)
def test_agreement_scores_match_known_values(spark, first, second, expected):
    assignments = table(spark, "kmeans_cluster int, bicluster int", zip(first, second))
    assert_rows(
        agreement.compute_agreement_scores(agreement.contingency(assignments)),
        [(len(first), *expected)],
        tolerance=1e-12,
    )


def test_agreement_does_not_overflow_with_billions_of_users(spark):
    cluster_size = 10**10
    labels = [(0, 0), (1, 1), (0, None), (1, None), (None, 0), (None, 1)]
    counts = [
        *((*pair, cluster_size) for pair in labels),
        (None, None, 2 * cluster_size),
    ]
    actual = agreement.compute_agreement_scores(
        table(spark, "kmeans_cluster int, bicluster int, n_users bigint", counts)
    )
    assert_rows(actual, [(2 * cluster_size, 1.0, 1.0)])


def test_heatmap_is_a_full_grid_of_members_in_bicluster_order(spark, medium_data):
    grid = evaluation.bicluster_heatmap_sample(spark, medium_data).collect()
    assert len({(cell.row_no, cell.col_no) for cell in grid}) == len(grid) == 150 * 150
    axes = {
        evaluation_sql.MEMBER_USERS: {
            (cell.row_no, (cell.user_bicluster, cell.userid)) for cell in grid
        },
        evaluation_sql.MEMBER_ARTISTS: {
            (cell.col_no, (cell.artist_bicluster, cell.artist_name)) for cell in grid
        },
    }
    for members_sql, axis in axes.items():
        sampled_members = {member for _, member in axis}
        assert axis == set(enumerate(sorted(sampled_members)))
        assert sampled_members < {
            (label, name) for name, label in rows(run_sql(members_sql, medium_data))
        }
    counts = {
        (user, artist): count
        for user, artist, count in rows(run_sql(matrix_sql.PLAY_COUNTS, medium_data))
    }
    assert all(
        cell.play_count == counts.get((cell.userid, cell.artist_name), 0)
        for cell in grid
    )


@pytest.fixture(scope="module")
def expected(small_data) -> dict[str, dict]:
    """Compute the expected metrics for the sample labels using the reference SQL."""
    separation = record(evaluation_sql.CLUSTER_SEPARATION, small_data)
    statistics = record(log_sql.DATASET_STATISTICS, small_data)
    sizes = {
        cluster: size
        for cluster, _, _, size in rows(
            run_sql(evaluation_sql.CLUSTER_CENTERS, small_data)
        )
    }
    return {
        "dataset_stats": statistics,
        "kmeans_metrics": {
            "n_clusters": len(sizes),
            "n_unlabelled": statistics["unique_users"] - separation["n_users"],
            "silhouette_score": record(evaluation_sql.SILHOUETTE_EXACT, small_data)[
                "silhouette"
            ],
            "davies_bouldin_score": separation["davies_bouldin"],
            "calinski_harabasz_score": separation["calinski_harabasz"],
            "cluster_sizes": [
                {"cluster": cluster, "size": size} for cluster, size in sizes.items()
            ],
            "min_cluster_size": min(sizes.values()),
            "max_cluster_size": max(sizes.values()),
            "cluster_balance": np.std([*sizes.values()]) / np.mean([*sizes.values()]),
        },
        "bicluster_metrics": record(evaluation_sql.EVALUATE_BICLUSTERING, small_data),
        "comparison_metrics": record(evaluation_sql.SEGMENTATION_AGREEMENT, small_data),
    }


def test_clustering_metrics_match_reference_sql(spark, small_data, expected):
    actual = evaluation.evaluate_clustering(spark, small_data)
    assert actual.columns == list(expected["kmeans_metrics"])
    assert_rows(actual, [expected["kmeans_metrics"].values()])


def test_comparison_table(spark, small_data, expected):
    metrics = {**expected["kmeans_metrics"], **expected["bicluster_metrics"]}
    lines = [
        "Bi-Clustering|-|-|-|-|-|{avg_bicluster_density:.4f}|{n_biclusters}|{user_coverage:.2%}|{artist_coverage:.2%}",
        "K-Means Clustering|{silhouette_score:.4f}|{davies_bouldin_score:.4f}|{calinski_harabasz_score:.1f}"
        "|{n_clusters}|{cluster_balance:.4f}|-|-|-|-",
    ]
    assert_rows(
        evaluation.comparison_table(spark, small_data),
        [line.format(**metrics).split("|") for line in lines],
    )


def test_comparison_report_writes_single_ordered_text_file(
    spark, small_data, store, options, expected
):
    report_rows = rows(evaluation.comparison_report(spark, small_data, options))
    scores = {
        name: value for section in expected.values() for name, value in section.items()
    }
    assert [position for position, *_ in report_rows] == list(range(1, 16))
    for _, _, metric, formatted in report_rows:
        assert formatted == format(
            scores[metric.lower().replace(" ", "_")],
            "d" if metric.startswith("n_") else ".4f",
        )

    lines = [f"  {metric}: {formatted}" for _, _, metric, formatted in report_rows]
    assert read_single_file(store, "comparison_summary").splitlines() == [
        *("=" * 60, "MODEL COMPARISON SUMMARY", "=" * 60),
        *("", "K-Means Clustering:", *lines[:5]),
        *("", "Bi-Clustering:", *lines[5:13]),
        *("", "Clustering vs Bi-Clustering Agreement:", *lines[13:]),
        "=" * 60,
    ]


def test_published_results_round_trip(spark, small_data, store, options, expected):
    n_users = len(run_sql("SELECT * FROM user_segments", small_data))
    k = len(run_sql(evaluation_sql.CLUSTER_SIZES, small_data))
    counts = {
        "assignments": n_users,
        "migration": n_users,
        "crosstab": k + 1,
        "cluster_sizes": k,
        "bicluster_stats": 4,
    }
    numeric_metrics = {"optimal_k": 5, "n_biclusters": 4} | {
        f"{section}.{name}": value
        for section, scores in expected.items()
        for name, value in scores.items()
        if isinstance(value, int | float) and name != "silhouette_score"
    }
    assert_rows(
        evaluation.publish_results(spark, small_data, options),
        [(name, "rows", float(count)) for name, count in counts.items()]
        + [
            ("analysis", entry, float(value))
            for entry, value in numeric_metrics.items()
        ],
    )
    analysis = json.loads(read_single_file(store, "analysis"))
    for section, scores in expected.items():
        assert list(analysis[section]) == list(scores)
    header, *_, totals = read_single_file(store, "crosstab").splitlines()
    assert header == "kmeans_cluster,0,1,2,3,All"
    assert totals.startswith("All,") and totals.endswith(f",{n_users}")
    assert [
        line[0] for line in read_single_file(store, "bicluster_stats").splitlines()
    ] == list("b0123")
