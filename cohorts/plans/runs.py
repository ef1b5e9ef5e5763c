"""End-to-end pipelines from the listening log and profiles to fitted segmentations and downstream outputs.

Each run publishes in a single transaction. Readers see the previous run until the new one commits successfully.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohorts.functions.threads import run_concurrently
from cohorts.operators import (
    behavior,
    clusters,
    features,
    k_search,
    kmeans,
    matrix,
    minibatch,
    segments,
    spectral,
)
from cohorts.operators.scaling import ClusterModel
from cohorts.options import DEFAULTS, Options
from cohorts.plans.fits import publish_biclusters, publish_clusters
from cohorts.plans.scorecard import OutputSpec, Scorecard, write_outputs
from cohorts.plans.study import FullStudy, Study
from cohorts.sources.store import Transaction
from cohorts.workspace import materialize


def segmentation_run(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit both segmentations and publish their scores, artifacts, chart tables and models."""
    study = FullStudy(spark, data_dir, options)
    with _segmentation_transaction(study) as (txn, scorecard):
        chart_outputs = {
            "projection": OutputSpec(scorecard.projection),
            "discriminative_features": OutputSpec(
                lambda: clusters.discriminative_features(scorecard.labeled_features)
            ),
            "heatmap_sample": OutputSpec(
                lambda: scorecard.biclusters.heatmap_sample(options.seed)
            ),
        }
        _publish_results(txn, scorecard, chart_outputs)
        return txn.read("assignments")


def behavior_analysis_run(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Profile the features, compare mini-batch k-means with co-clustering, and publish the behaviour table."""
    study = FullStudy(spark, data_dir, replace(options, mini_batch=True))
    with _segmentation_transaction(study) as (txn, scorecard):
        classified_users = behavior.classify(
            study.features, behavior.compute_thresholds(study.features)
        )
        behavior_groups = classified_users.join(scorecard.assignments, "userid").select(
            *study.features.columns, "kmeans_cluster", "behavior_group"
        )
        analysis_outputs = {
            "feature_summary": OutputSpec(
                lambda: features.summarize_features(study.features)
            ),
            "feature_correlations": OutputSpec(
                lambda: features.compute_correlations(study.features)
            ),
            "matrix_sparsity": OutputSpec(
                lambda: matrix.compute_sparsity(study.matrix.cells)
            ),
            "bicluster_top_artists": OutputSpec(
                lambda: scorecard.biclusters.top_artists(options.top_artists)
            ),
            "behavior_group_summary": OutputSpec(
                lambda: behavior.summarize_groups(classified_users)
            ),
            "behavior_groups": OutputSpec(lambda: behavior_groups, "csv"),
        }
        _publish_results(txn, scorecard, analysis_outputs)
        return txn.read("behavior_groups")


def segment_and_recommend(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit and publish both segmentations, then use them to recommend 20 songs per account and model."""
    study = FullStudy(spark, data_dir, replace(options, search_k=False))
    with _segmentation_transaction(study) as (txn, scorecard):
        recommendations = OutputSpec(
            lambda: study.recommender.from_peers(
                scorecard.assignments, list(segments.MODEL_LABEL_COLUMNS)
            )
        )
        _publish_results(txn, scorecard, {"recommendations": recommendations})
        return txn.read("recommendations")


def cluster_and_profile(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit only the k-means clusters, publish their labels, and profile each by size and feature statistics."""
    study = Study(
        spark,
        data_dir,
        replace(options, search_k=options.search_k and options.k_range is not None),
    )
    with study.publishing() as txn:
        model, labels = _fit_and_publish_clusters(study, txn)
        scorecard = Scorecard(study, labels)
        outputs = {
            "cluster_profiles": OutputSpec(lambda: scorecard.cluster_profiles(model)),
            "evaluate_clustering": OutputSpec(lambda: scorecard.cluster_scores),
            "discriminative_features": OutputSpec(
                lambda: clusters.discriminative_features(scorecard.labeled_features)
            ),
            "pca_projection": OutputSpec(scorecard.projection),
        }
        write_outputs(study, txn, outputs)
        return txn.read("cluster_profiles")


def cocluster_and_profile(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit only the biclusters, publish their labels, and profile each by its members' plays and top artists."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        scorecard = Scorecard(study, *_fit_and_publish_biclusters(study, txn))

        def build_profiles() -> DataFrame:
            top_artists = scorecard.biclusters.top_artists(options.top_artists)
            return scorecard.biclusters.member_profiles(
                txn.replace("bicluster_top_artists", top_artists)
            )

        outputs = {
            "bicluster_profiles": OutputSpec(build_profiles),
            "bicluster_stats": OutputSpec(lambda: scorecard.bicluster_stats, "csv"),
            "evaluate_biclustering": OutputSpec(lambda: scorecard.bicluster_scores),
        }
        write_outputs(study, txn, outputs)
        return txn.read("bicluster_profiles")


@contextmanager
def _segmentation_transaction(study: Study) -> Iterator[tuple[Transaction, Scorecard]]:
    """Fit both models in one transaction and yield it with a scorecard for their labels."""
    with study.publishing() as txn:
        (_, user_clusters), (user_biclusters, artist_biclusters) = run_concurrently(
            study.spark,
            lambda: _fit_and_publish_clusters(study, txn),
            lambda: _fit_and_publish_biclusters(study, txn),
        )
        assignments = materialize(user_clusters.join(user_biclusters, "userid"))
        yield txn, Scorecard(study, assignments, artist_biclusters)


def _fit_and_publish_clusters(
    study: Study, txn: Transaction
) -> tuple[ClusterModel, DataFrame]:
    """Fit and publish the clusters as configured. Full-batch k-means reuses the k search's fit for k, if any."""
    options, points = study.options, study.points
    fits_by_k = (
        kmeans.fit_for_each_k(points, options.k_candidates, options.seed)
        if options.search_k
        else {}
    )
    if options.mini_batch:
        fit = minibatch.train(
            points, options.k, options.seed, options.epochs, options.batch_size
        )
    else:
        fit = fits_by_k.get(options.k) or kmeans.fit(points, options.k, options.seed)

    model = ClusterModel(study.scaler, fit.centers)
    labels = publish_clusters(txn, model, model.predict(study.features))
    txn.replace(f"{options.scaling}_scaler", study.scaler.to_table(study.spark))
    if options.mini_batch:
        txn.replace("training_history", fit.history)
    if options.search_k:
        txn.replace(
            "k_search",
            k_search.score(
                points, fits_by_k, options.seed, options.silhouette_tolerance
            ),
        )
    return model, labels.selectExpr("userid", "cluster AS kmeans_cluster")


def _fit_and_publish_biclusters(
    study: Study, txn: Transaction
) -> spectral.CoclusterModel:
    return publish_biclusters(
        txn,
        spectral.cocluster(study.matrix, study.options.biclusters, study.options.seed),
    )


def _publish_results(
    txn: Transaction, scorecard: Scorecard, extra_outputs: dict[str, OutputSpec]
) -> None:
    """Write the standard outputs and this run's ``extra_outputs`` concurrently."""
    study = scorecard.study
    extra_outputs = {
        **extra_outputs,
        "cluster_feature_stats": OutputSpec(
            lambda: clusters.compute_feature_stats(scorecard.labeled_features)
        ),
    }

    def write_standard_outputs() -> None:
        artifacts = scorecard.artifacts()
        write_outputs(
            study,
            txn,
            {
                **artifacts,
                "comparison_summary": OutputSpec(scorecard.summary_text, "text"),
            },
        )

    run_concurrently(
        study.spark,
        write_standard_outputs,
        lambda: write_outputs(study, txn, extra_outputs),
    )
