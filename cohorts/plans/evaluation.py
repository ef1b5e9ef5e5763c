"""Jobs that profile, evaluate and compare stored segmentations on the current data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.operators import agreement, clusters, report, segments, silhouette
from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.options import DEFAULTS, Options
from cohorts.plans.fits import ARTIST_LABELS
from cohorts.plans.scorecard import OutputSpec, Scorecard, write_outputs
from cohorts.plans.study import FullStudy, Study
from cohorts.sources.artifacts import load_artifacts


def cluster_sizes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish the number and percentage of users in each cluster."""
    study = Study(spark, data_dir, options)
    with study.publishing() as transaction:
        return transaction.replace(
            "cluster_sizes", Scorecard(study).cluster_sizes(), "csv"
        )


def cluster_centers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each cluster's centroid from the current scaled features."""
    cluster_stats = Scorecard(Study(spark, data_dir, options)).geometry.clusters
    coordinates = F.explode(F.map_from_arrays(F.lit(list(NUMERIC_FEATURES)), "center"))
    return cluster_stats.select(
        "cluster",
        coordinates.alias("feature", "center"),
        F.col("size").alias("n_users"),
    )


def cluster_feature_stats(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the mean and standard deviation of each unscaled feature per cluster."""
    return clusters.compute_feature_stats(
        Scorecard(Study(spark, data_dir, options)).labeled_features
    )


def discriminative_features(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find the ten features whose means differ most between clusters, for the heatmap."""
    return clusters.discriminative_features(
        Scorecard(Study(spark, data_dir, options)).labeled_features
    )


def bicluster_stats(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish the member counts, play counts and density of each bicluster."""
    study = Study(spark, data_dir, options)
    with study.publishing() as transaction:
        return transaction.replace(
            "bicluster_stats", Scorecard(study).bicluster_stats, "csv"
        )


def bicluster_top_artists(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the most played artists in each bicluster (ten by default)."""
    return Scorecard(Study(spark, data_dir, options)).biclusters.top_artists(
        options.top_artists
    )


def bicluster_cells(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish each bicluster's submatrix of the play matrix, partitioned by bicluster."""
    study = Study(spark, data_dir, options)
    with study.publishing() as transaction:
        return transaction.replace(
            "bicluster_cells", Scorecard(study).biclusters.cells(), by=["bicluster"]
        )


def bicluster_heatmap_sample(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Sample 150 users and 150 artists from the play matrix, ordered by bicluster, for the heatmap."""
    return Scorecard(Study(spark, data_dir, options)).biclusters.heatmap_sample(
        options.seed
    )


def bicluster_blocks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Aggregate plays by user and artist bicluster, for heatmaps of matrices too sparse to sample."""
    return Scorecard(Study(spark, data_dir, options)).biclusters.blocks()


def label_coverage(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find missing and orphaned labels against the current data. Check these before relying on the metrics."""
    study = Study(spark, data_dir, options)
    return segments.find_label_mismatches(
        study.matrix, study.segmented_users(), study.artist_labels()
    )


def segment_drift(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Measure drift between the stored cluster assignments and the saved model's predictions."""
    study = Study(spark, data_dir, options)
    return agreement.compute_cluster_drift(
        Scorecard(study).cluster_labels, study.saved_model.predict(study.features)
    )


def silhouette_exact(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the exact Euclidean silhouette score. Cost is quadratic in the number of users."""
    return silhouette.compute_exact(
        Scorecard(Study(spark, data_dir, options)).labeled_points
    ).drop("labeling")


def silhouette_estimate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate the Euclidean silhouette score (default tolerance 0.01). Cost is linear in the number of users."""
    points = Scorecard(Study(spark, data_dir, options)).labeled_points
    return silhouette.compute_approximate(
        points, options.seed, tolerance=options.silhouette_tolerance
    ).drop("labeling")


def silhouette_squared(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the exact squared Euclidean silhouette score in linear time."""
    return Scorecard(Study(spark, data_dir, options)).geometry.squared_silhouette()


def cluster_separation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Score the clusters by inertia and the Davies-Bouldin and Calinski-Harabasz indices."""
    return (
        Scorecard(Study(spark, data_dir, options))
        .geometry.separation()
        .drop("labeling")
    )


def evaluate_clustering(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return all clustering metrics: separation, sizes and balance."""
    return Scorecard(Study(spark, data_dir, options)).cluster_scores


def evaluate_biclustering(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return all biclustering metrics: density, size, coverage and balance."""
    return Scorecard(Study(spark, data_dir, options)).bicluster_scores


def segmentation_agreement(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Measure agreement between users' cluster and bicluster assignments."""
    return agreement.compute_agreement_scores(
        Scorecard(Study(spark, data_dir, options)).contingency
    )


def migration_crosstab(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish a crosstab of users by cluster and bicluster, along with the per-user assignments."""
    study = Study(spark, data_dir, options)
    with study.publishing() as transaction:
        scorecard = Scorecard(study)
        transaction.replace("migration", scorecard.assignments, "csv")
        crosstab = transaction.replace(
            "crosstab", agreement.crosstab(scorecard.contingency), "csv"
        )
    return agreement.unpivot_crosstab(crosstab)


def comparison_table(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build a formatted table comparing the key metrics of both models."""
    cluster_scores, bicluster_scores, _ = Scorecard(
        Study(spark, data_dir, options)
    ).score_records
    return report.comparison_table(cluster_scores, bicluster_scores)


def comparison_report(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish a plain-text summary comparing both segmentations and return its metrics."""
    study = Study(spark, data_dir, options)
    with study.publishing() as transaction:
        metrics = transaction.replace(
            "comparison_figures",
            report.format_summary_metrics(*Scorecard(study).score_records),
        )
        transaction.replace("comparison_summary", report.summary_text(metrics), "text")
    return metrics


def publish_results(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish the six artifacts used by the app, then read them back and return a summary.

    The summary contains each table's row count and every exact numeric field in the JSON document.
    The silhouette score is written but excluded from the summary because it is an estimate.
    """
    study = FullStudy(spark, data_dir, options)
    with study.publishing() as transaction:
        scorecard = Scorecard(study)
        # Downstream jobs need artist labels from the same fit as these assignments.
        write_outputs(
            study,
            transaction,
            {
                **scorecard.artifacts(),
                ARTIST_LABELS: OutputSpec(lambda: scorecard.artist_labels),
            },
        )

    tables = load_artifacts(study.store)
    metrics = report.flatten_numeric_fields(tables.pop("analysis")).filter(
        "entry != 'kmeans_metrics.silhouette_score'"
    )
    row_counts = [
        table.selectExpr(
            f"'{name}' AS artifact", "'rows' AS entry", "double(count(*)) AS value"
        )
        for name, table in tables.items()
    ]
    return union_by_name(
        [*row_counts, metrics.withColumn("artifact", F.lit("analysis"))]
    )
