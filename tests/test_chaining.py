"""Test model-fitting jobs, their downstream jobs, and the data refresh between fits."""

import logging
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cohorts import cli
from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.options import Options
from cohorts.plans import (
    accounts,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    ingest,
    ingest_sql,
    matrix_sql,
    models,
    models_sql,
    recommendations,
    recommendations_sql,
    runs,
)
from cohorts.sources.schemas import TABLE_SCHEMAS
from cohorts.sources.tables import read_table
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, rows, run_sql, table


def override_input_tables(
    source_dir: str, target_dir: Path, **tables: DataFrame
) -> str:
    """Write ``tables`` to ``target_dir``, symlink the other inputs from ``source_dir``, and return the new path."""
    for name, df in tables.items():
        df.write.parquet(str(target_dir / f"{name}.parquet"))
    for name in TABLE_SCHEMAS.keys() - tables.keys():
        if Path(source_dir, f"{name}.parquet").exists():
            (target_dir / f"{name}.parquet").symlink_to(
                Path(source_dir, f"{name}.parquet")
            )
    return str(target_dir)


def as_segments(user_clusters_df: DataFrame) -> DataFrame:
    return user_clusters_df.selectExpr(
        "userid", "cluster AS kmeans_cluster", "0 AS bicluster"
    )


def test_cluster_profiles_match_published_labels(
    spark, small_data, tmp_path, store, options
):
    profiles_df = runs.cluster_and_profile(spark, small_data, options)
    labels_df = store.read("user_clusters")
    model_df = store.read("kmeans_model")
    fitted_dir = override_input_tables(
        small_data,
        tmp_path / "fitted",
        user_segments=as_segments(labels_df),
        saved_model=model_df,
    )

    assert_matches_sql(labels_df, models_sql.KMEANS_PREDICT, fitted_dir)
    assert_matches_sql(
        profiles_df.drop("center", "size", "percentage"),
        evaluation_sql.CLUSTER_FEATURE_STATS,
        fitted_dir,
    )
    sizes_df = profiles_df.select("cluster", "size", "percentage").distinct()
    assert_matches_sql(sizes_df, evaluation_sql.CLUSTER_SIZES, fitted_dir)
    centers_df = profiles_df.filter("center IS NOT NULL").selectExpr(
        "cluster", "feature", "center", "size AS n_users"
    )
    assert_matches_sql(centers_df, evaluation_sql.CLUSTER_CENTERS, fitted_dir)
    assert_matches_sql(
        store.read("discriminative_features"),
        evaluation_sql.DISCRIMINATIVE_FEATURES,
        fitted_dir,
    )
    assert_rows(
        store.read("evaluate_clustering"),
        evaluation.evaluate_clustering(spark, fitted_dir),
    )
    assert "k_search" not in store.snapshot()

    recommendations_df = recommendations.recommend_by_cluster(
        spark, small_data, Options(results_dir=store.path)
    )
    assert_matches_sql(
        recommendations_df, recommendations_sql.RECOMMEND_BY_CLUSTER, fitted_dir
    )


def test_cli_forwards_fit_parameters(spark, small_data, store):
    flags = "--k 3 --scaling minmax --components 3 --k-range 2 4 --mini-batch --epochs 7 --batch-size 20"
    cli.main(
        [
            "cluster_and_profile",
            "--data",
            small_data,
            "--out",
            store.path,
            *flags.split(),
        ]
    )
    assert rows(store.read("k_search").select("k")) == [(2,), (3,), (4,)]
    assert store.read("training_history").count() == 7
    assert "pc3" in store.read("pca_projection").columns
    assert (
        store.read("cluster_profiles")
        .filter("cluster > 2 OR center NOT BETWEEN 0 AND 1.000001")
        .isEmpty()
    )


def test_large_fit_converges_and_logs_silhouette_sampling(
    spark, tmp_path, store, options, caplog
):
    plays_df = spark.range(12_000).selectExpr(
        "id", "explode(sequence(0, pmod(hash(id), 9))) AS number"
    )
    listens_df = plays_df.selectExpr(
        "format_string('%05d', id) AS userid",
        "timestamp_seconds(pmod(hash(id, number), 9000000)) AS played_at",
        *(
            f"string(pmod(hash(number, id, '{name}'), 7)) AS {name}"
            for name in table(spark, "listens", []).columns[2:]
        ),
    )
    data_dir = override_input_tables(
        "", tmp_path / "data", listens=listens_df, profiles=table(spark, "profiles", [])
    )
    fit_options = replace(options, min_user_plays=1)
    with caplog.at_level(logging.INFO, "cohorts"):
        runs.cluster_and_profile(spark, data_dir, fit_options)

    scaled_df = features.standard_scaled_features(spark, data_dir, fit_options).select(
        "userid", *NUMERIC_FEATURES
    )
    vectors = np.array([row[1:] for row in rows(scaled_df)])
    labels = np.array([row[1] for row in rows(store.read("user_clusters"))])
    centroids = brute_force.cluster_means(vectors, labels)
    assert (
        brute_force.pairwise_distances(vectors, centroids).argmin(axis=1) == labels
    ).all()
    assert brute_force.inertia(vectors, centroids) <= 1.1 * brute_force.best_inertia(
        vectors, 5
    )

    exact_score = (
        evaluation.silhouette_exact(
            spark, data_dir, replace(fit_options, results_dir=store.path)
        )
        .first()
        .silhouette
    )
    assert (
        0
        < abs(store.read("evaluate_clustering").first().silhouette_score - exact_score)
        <= 0.01
    )
    assert "of 12000 users, standard error 0.00" in caplog.text


def test_community_profiles_match_published_labels(
    spark, small_data, tmp_path, store, options
):
    profiles_df = runs.cocluster_and_profile(spark, small_data, options)
    users_df = store.read("user_biclusters").selectExpr(
        "userid", "0 AS kmeans_cluster", "bicluster"
    )
    artists_df = store.read("artist_biclusters")
    fitted_dir = override_input_tables(
        small_data,
        tmp_path / "fitted",
        user_segments=users_df,
        artist_segments=artists_df,
    )
    for name in ("bicluster_stats", "bicluster_top_artists", "evaluate_biclustering"):
        assert_matches_sql(
            store.read(name), getattr(evaluation_sql, name.upper()), fitted_dir
        )

    agg_exprs = (
        "sum(play_count)::BIGINT, sum(play_count * inside)::BIGINT, sum(inside)::BIGINT"
    )
    members_sql = f"""
        WITH cells AS (
            SELECT userid, artist_name, play_count, u.bicluster AS of_user, a.bicluster AS of_artist,
                   (u.bicluster = a.bicluster)::INT AS inside
            FROM ({matrix_sql.PLAY_COUNTS})
            JOIN user_segments u USING (userid) JOIN artist_segments a USING (artist_name))
        SELECT 'user', userid, of_user, {agg_exprs}, NULL FROM cells GROUP BY ALL
        UNION ALL
        SELECT 'artist', artist_name, of_artist, {agg_exprs}, rank
        FROM cells LEFT JOIN ({evaluation_sql.BICLUSTER_TOP_ARTISTS}) USING (artist_name) GROUP BY ALL
    """
    assert_rows(profiles_df, run_sql(members_sql, fitted_dir))
    recommendations_df = recommendations.artist_discovery(
        spark, small_data, Options(results_dir=store.path)
    )
    assert_matches_sql(
        recommendations_df, recommendations_sql.ARTIST_DISCOVERY, fitted_dir
    )


def test_refit_invalidates_only_dependent_results(
    spark, small_data, tmp_path, store, options
):
    chained_options = replace(options, results_dir=store.path)
    groups_df = runs.behavior_analysis_run(
        spark, small_data, replace(options, search_k=False)
    ).drop("kmeans_cluster")
    recommendations.recommend_by_cluster(spark, small_data, chained_options)

    models.cocluster_fit(spark, small_data, replace(options, biclusters=2))
    assert "clustering_recommendations" in store.snapshot()
    assert not any(
        name in store.snapshot()
        for name in ("assignments", "bicluster_stats", "analysis")
    )
    labels_df = (
        as_segments(store.read("user_clusters"))
        .drop("bicluster")
        .join(store.read("user_biclusters"), "userid")
    )
    artists_df = store.read("artist_biclusters")
    fitted_dir = override_input_tables(
        small_data,
        tmp_path / "fitted",
        user_segments=labels_df,
        artist_segments=artists_df,
    )
    assert_matches_sql(
        evaluation.bicluster_stats(spark, small_data, chained_options),
        evaluation_sql.BICLUSTER_STATS,
        fitted_dir,
    )
    agreement_df = evaluation.segmentation_agreement(spark, small_data, chained_options)
    assert_matches_sql(agreement_df, evaluation_sql.SEGMENTATION_AGREEMENT, fitted_dir)

    models.kmeans_fit(spark, small_data, replace(options, k=2))
    assert (
        "clustering_recommendations" not in store.snapshot()
        and "bicluster_stats" in store.snapshot()
    )
    assert_rows(store.read("behavior_groups"), groups_df)
    assert evaluation.cluster_sizes(spark, small_data, chained_options).count() == 2
    with pytest.raises(ValueError, match="holds another clustering"):
        evaluation.cluster_sizes(spark, small_data, options)


def test_falls_back_to_data_dir_when_results_have_no_labels(
    spark, small_data, tmp_path, store, options
):
    data_dir = override_input_tables(
        small_data, tmp_path / "data", history_events=table(spark, "history_events", [])
    )
    history.history_replay(spark, data_dir, options)
    for job in (recommendations.recommend_by_cluster, accounts.account_overview):
        assert_rows(
            job(spark, data_dir, Options(results_dir=store.path)), job(spark, data_dir)
        )
    with pytest.raises(FileNotFoundError, match="holds no results"):
        accounts.user_cards(
            spark, data_dir, Options(results_dir=str(tmp_path / "mistyped"))
        )


def test_refresh_labels_existing_and_merged_data_consistently(
    spark, medium_data, tmp_path, store, options
):
    def get_labeled_users(data_dir: str) -> dict[str, tuple]:
        query = f"""
            SELECT userid, features.total_plays, age, behavior_group, cluster, distance
            FROM ({features_sql.USER_FEATURES}) features
            JOIN ({features_sql.BEHAVIOR_GROUPS}) USING (userid) JOIN ({models_sql.KMEANS_PREDICT}) USING (userid)
        """
        return {
            userid: tuple(values) for userid, *values in rows(run_sql(query, data_dir))
        }

    new_profiles_sql = f"({ingest_sql.INGEST_PROFILE_FILES})"
    merge_queries = {
        "listens": f"FROM listens UNION ALL FROM ({ingest_sql.INGEST_LISTEN_FILES})",
        "profiles": f"FROM profiles ANTI JOIN {new_profiles_sql} USING (userid) UNION ALL FROM {new_profiles_sql}",
    }
    tables = {
        name: table(spark, name, rows(run_sql(sql, medium_data)))
        for name, sql in merge_queries.items()
    }
    before = get_labeled_users(medium_data)
    after = get_labeled_users(
        override_input_tables(medium_data, tmp_path / "merged", **tables)
    )
    expected = [
        (userid, *current, *before.get(userid, [None] * 4)[2:4])
        for userid, current in after.items()
    ]

    for _ in range(2):
        assert_rows(ingest.refresh_from_delivery(spark, medium_data, options), expected)
    assert len(after) > len(before)
    for name, expected_df in tables.items():
        assert_rows(read_table(spark, store.path, name), expected_df)
