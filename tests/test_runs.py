"""End-to-end tests for pipeline runs and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest

from cohorts import cli
from cohorts.plans import (
    evaluation_sql,
    features_sql,
    log_sql,
    matrix_sql,
    models_sql,
    recommendations_sql,
    runs,
)
from cohorts.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_listen,
    rows,
    run_sql,
    table,
    write_inputs,
)

PUBLISHED_TABLE_NAMES = {
    "user_segments": "assignments",
    "artist_segments": "artist_biclusters",
    "saved_model": "kmeans_model",
}


def with_fitted_labels(store: Store, data_dir: str, target_dir: Path) -> str:
    """Create a data directory with the run's labels and model in place of the input ones, and return its path."""
    for name, published_name in PUBLISHED_TABLE_NAMES.items():
        store.read(published_name).write.parquet(str(target_dir / f"{name}.parquet"))
    for name in ("listens", "profiles", "accounts", "saved_songs"):
        (target_dir / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    return str(target_dir)


def assert_outputs_match_fit(
    store: Store, fitted_dir: str, **sql_by_table: str
) -> None:
    sql_by_table |= {
        "cluster_sizes": evaluation_sql.CLUSTER_SIZES,
        "cluster_feature_stats": evaluation_sql.CLUSTER_FEATURE_STATS,
        "bicluster_stats": evaluation_sql.BICLUSTER_STATS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(store.read(name), sql, fitted_dir)
    assignments = store.read("assignments")
    assert_rows(
        assignments.drop("bicluster"),
        run_sql(models_sql.KMEANS_PREDICT, fitted_dir).drop_columns("distance"),
    )
    assert_rows(assignments.drop("kmeans_cluster"), store.read("user_biclusters"))
    assert_rows(store.read("migration"), assignments)
    analysis = store.read("analysis")
    assert_matches_sql(
        analysis.select("dataset_stats.*"), log_sql.DATASET_STATISTICS, fitted_dir
    )
    assert_matches_sql(
        analysis.select("comparison_metrics.*"),
        evaluation_sql.SEGMENTATION_AGREEMENT,
        fitted_dir,
    )
    assert store.read("comparison_summary").count() == 25
    assert not len(run_sql(evaluation_sql.LABEL_COVERAGE, fitted_dir))


def test_segmentation_run_is_deterministic_and_atomic(
    spark, small_data, tmp_path, store, options
):
    assignments = rows(runs.segmentation_run(spark, small_data, options))
    fitted_dir = with_fitted_labels(store, small_data, tmp_path / "fitted")
    assert_outputs_match_fit(
        store,
        fitted_dir,
        discriminative_features=evaluation_sql.DISCRIMINATIVE_FEATURES,
    )
    assert rows(store.read("projection").select("userid", "kmeans_cluster")) == [
        row[:2] for row in assignments
    ]
    assert store.read("k_search").count() == 8

    first_snapshot = store.snapshot()
    tiny_data_dir = write_inputs(
        spark, tmp_path / "tiny", listens=[make_listen("u", "A")] * 30, profiles=[]
    )
    with pytest.raises(ValueError, match="at least"):
        runs.segmentation_run(spark, tiny_data_dir, options)
    assert store.snapshot().manifest == first_snapshot.manifest

    assert (
        rows(runs.segmentation_run(spark, small_data, replace(options, search_k=False)))
        == assignments
    )
    assert set(store.snapshot().changed_since(first_snapshot)) == set(
        first_snapshot.manifest["tables"]
    ) - {"k_search"}
    assert "k_search" not in store.snapshot()


def test_behavior_analysis_run(spark, small_data, tmp_path, store, options):
    actual = runs.behavior_analysis_run(spark, small_data, options)
    assert_matches_sql(
        actual.drop("kmeans_cluster", "behavior_group"),
        features_sql.USER_FEATURES,
        small_data,
    )
    groups = actual.select(
        "userid", "total_plays", "artist_diversity", "behavior_group"
    )
    assert_matches_sql(groups, features_sql.BEHAVIOR_GROUPS, small_data)
    assert_rows(
        actual.select("userid", "kmeans_cluster"),
        store.read("assignments").drop("bicluster"),
    )
    assert (store.read("training_history").count(), store.read("k_search").count()) == (
        30,
        8,
    )
    assert_outputs_match_fit(
        store,
        with_fitted_labels(store, small_data, tmp_path / "fitted"),
        matrix_sparsity=matrix_sql.MATRIX_SPARSITY,
        feature_summary=features_sql.FEATURE_SUMMARY,
        feature_correlations=features_sql.FEATURE_CORRELATIONS,
        behavior_group_summary=features_sql.BEHAVIOR_GROUP_SUMMARY,
        bicluster_top_artists=evaluation_sql.BICLUSTER_TOP_ARTISTS,
    )


def test_recommendations_use_labels_from_same_run(
    spark, small_data, tmp_path, store, options
):
    initial_checkpoint_paths = set(
        Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    )
    actual = runs.segment_and_recommend(spark, small_data, options)
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
        == initial_checkpoint_paths
    )
    fitted_dir = with_fitted_labels(store, small_data, tmp_path / "fitted")
    assert_outputs_match_fit(store, fitted_dir)
    for model in ("clustering", "biclustering"):
        recommendations = actual.filter(actual.model == model).drop("model")
        assert_matches_sql(
            recommendations,
            recommendations_sql.peer_recommendations_sql(model),
            fitted_dir,
        )


def test_cli_runs_segmentation_on_sample(spark, medium_data, store, capsys):
    flags = "--k 3 --biclusters 2 --row-limit 20000 --user-sample 60 --min-artist-plays 1 --min-user-plays 1"
    cli.main(
        [
            "segmentation_run",
            "--data",
            medium_data,
            "--out",
            store.path,
            "--skip-k-search",
            *flags.split(),
        ]
    )
    users, clusters, _ = zip(*rows(store.read("assignments")))
    (last_user,) = rows(
        run_sql(
            "SELECT userid FROM listens ORDER BY userid LIMIT 1 OFFSET 19999",
            medium_data,
        )
    )[0]
    assert len(users) == 60 and max(users) <= last_user
    assert set(clusters) == {0, 1, 2}
    assert rows(store.read("artist_biclusters").select("bicluster").distinct()) == [
        (0,),
        (1,),
    ]
    assert (
        "k_search" not in store.snapshot()
        and "segmentation_run" not in store.snapshot()
    )
    assert f"assignments: {store.path}" in capsys.readouterr().out


def test_cli_publishes_result_under_job_name(spark, small_data, store):
    cli.main(["matrix_sparsity", "--data", small_data, "--out", store.path])
    assert_matches_sql(
        store.read("matrix_sparsity"), matrix_sql.MATRIX_SPARSITY, small_data
    )


def test_cli_processes_available_stream_input(spark, tmp_path, store):
    inbox = str(tmp_path / "inbox")
    table(spark, "listens", [make_listen("u", "A")]).write.parquet(inbox)
    cli.main(
        [
            "stream_play_counts",
            "--data",
            str(tmp_path),
            "--out",
            store.path,
            "--inbox",
            inbox,
        ]
    )
    assert store.read("live_play_counts").count() == 1
