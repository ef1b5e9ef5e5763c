"""Evaluation metrics and summaries for both segmentations, using stored or newly fitted labels."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohorts.functions.frames import materialize_in_memory
from cohorts.functions.threads import run_concurrently, once
from cohorts.operators import agreement, biclusters, clusters, report, silhouette
from cohorts.operators.biclusters import Biclusters
from cohorts.operators.clusters import MAX_CLUSTERS, ClusterGeometry
from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.operators.pca import PrincipalComponents
from cohorts.operators.scaling import ClusterModel
from cohorts.plans.study import Study
from cohorts.sources.store import Transaction
from cohorts.workspace import materialize


class OutputSpec(NamedTuple):
    """A lazily computed output table and its file format."""

    rows: Callable[[], DataFrame]
    file_format: str = "parquet"


def write_outputs(
    study: Study, txn: Transaction, outputs: dict[str, OutputSpec]
) -> None:
    """Compute and write the output tables concurrently within one transaction."""

    def make_writer(name: str, output: OutputSpec) -> Callable[[], DataFrame]:
        return lambda: txn.replace(name, output.rows(), output.file_format)

    run_concurrently(
        study.spark, *(make_writer(name, output) for name, output in outputs.items())
    )


def to_single_sorted_partition(summary: DataFrame) -> DataFrame:
    """Repartition a per-segment summary for single-file output, sorted by its first column."""
    return summary.repartition(1).sortWithinPartitions(summary.columns[0])


class Scorecard:
    """Scores and summaries of labels on a study's data. Omitted labels default to the stored ones."""

    def __init__(
        self,
        study: Study,
        user_labels: DataFrame | None = None,
        artist_labels: DataFrame | None = None,
    ):
        self.study = study
        self._user_labels = user_labels
        self._artist_labels = artist_labels

    @once
    def assignments(self) -> DataFrame:
        """The labels of users with both a ``kmeans_cluster`` and a ``bicluster``."""
        return self._labels()

    @once
    def cluster_labels(self) -> DataFrame:
        """The ``cluster`` label of each assigned user."""
        return self._labels("clustering").selectExpr(
            "userid", "kmeans_cluster AS cluster"
        )

    @once
    def artist_labels(self) -> DataFrame:
        """The ``bicluster`` label of each assigned artist."""
        return (
            self.study.artist_labels()
            if self._artist_labels is None
            else self._artist_labels
        )

    def _labels(self, *models: str) -> DataFrame:
        return (
            self.study.user_labels(*models)
            if self._user_labels is None
            else self._user_labels
        )

    @once
    def labeled_features(self) -> DataFrame:
        """The unscaled features of users with a ``cluster`` label."""
        return self.study.features.join(self.cluster_labels, "userid")

    @once
    def labeled_points(self) -> DataFrame:
        """The scaled feature vectors of users with a ``cluster`` label. The scaler is fitted on all users."""
        return materialize(self.study.points.join(self.cluster_labels, "userid"))

    @once
    def geometry(self) -> ClusterGeometry:
        """The cluster geometry in the scaled feature space."""
        return ClusterGeometry(self.labeled_points, len(NUMERIC_FEATURES))

    @once
    def cluster_scores(self) -> DataFrame:
        """The clustering metrics as a single row."""
        geometry = self.geometry
        options = self.study.options
        separation, silhouette_estimate = run_concurrently(
            self.study.spark,
            geometry.separation,
            lambda: silhouette.compute_approximate(
                self.labeled_points,
                options.seed,
                tolerance=options.silhouette_tolerance,
            ),
        )
        return clusters.score_record(
            geometry.clusters, separation, silhouette_estimate, self.study.features
        )

    @once
    def biclusters(self) -> Biclusters:
        """The play matrix with its user and artist bicluster labels."""
        return Biclusters(
            self.study.matrix, self._labels("biclustering"), self.artist_labels
        )

    @once
    def bicluster_stats(self) -> DataFrame:
        """Summary statistics, one row per bicluster."""
        return materialize_in_memory(
            self.biclusters.stats(self.study.options.biclusters).sort("bicluster"),
            MAX_CLUSTERS,
            "biclusters",
        )

    @once
    def bicluster_scores(self) -> DataFrame:
        """The biclustering metrics as a single row."""
        return biclusters.summarize_scores(self.bicluster_stats)

    @once
    def contingency(self) -> DataFrame:
        """The contingency table of user counts per (cluster, bicluster) pair."""
        return agreement.contingency(self.assignments)

    @once
    def score_records(self) -> list[DataFrame]:
        """The clustering, biclustering and agreement metrics, each as a single-row DataFrame."""
        return run_concurrently(
            self.study.spark,
            lambda: materialize_in_memory(self.cluster_scores, 1, "score records"),
            lambda: materialize_in_memory(self.bicluster_scores, 1, "score records"),
            lambda: materialize_in_memory(
                agreement.compute_agreement_scores(self.contingency), 1, "score records"
            ),
        )

    def cluster_sizes(self) -> DataFrame:
        """Return the number and percentage of assigned users in each cluster."""
        return to_single_sorted_partition(
            clusters.compute_cluster_sizes(self.cluster_labels)
        )

    def cluster_profiles(self, model: ClusterModel) -> DataFrame:
        """Return the model's ``center``, unscaled statistics and cluster size for each cluster and feature."""
        centers = model.to_table(self.study.spark).selectExpr(
            "feature", "posexplode(centers) AS (cluster, center)"
        )
        stats = clusters.compute_feature_stats(self.labeled_features).join(
            centers, ["cluster", "feature"], "left"
        )
        profiles = stats.join(
            clusters.compute_cluster_sizes(self.cluster_labels), "cluster"
        )
        return profiles.select(
            "cluster", "feature", "center", "mean", "std", "n", "size", "percentage"
        )

    def projection(self) -> DataFrame:
        """Project every user onto the principal components and add their cluster label, if any."""
        points = self.study.points
        projected = PrincipalComponents.fit(
            points, NUMERIC_FEATURES, self.study.options.components
        ).project(points)
        return projected.join(
            self.cluster_labels.withColumnRenamed("cluster", "kmeans_cluster"),
            "userid",
            "left",
        )

    def summary_text(self) -> DataFrame:
        """Build a plain-text report comparing the two segmentations."""
        return report.summary_text(report.format_summary_metrics(*self.score_records))

    def artifacts(self) -> dict[str, OutputSpec]:
        """Return output specs for the six artifacts that the app reads. Their scores are computed eagerly."""
        scores, statistics = run_concurrently(
            self.study.spark, lambda: self.score_records, lambda: self.study.statistics
        )
        section_names = (
            "dataset_stats",
            "kmeans_metrics",
            "bicluster_metrics",
            "comparison_metrics",
        )
        sections = dict(zip(section_names, [statistics, *scores]))
        options = self.study.options
        return {
            "assignments": OutputSpec(lambda: self.assignments, "csv"),
            "migration": OutputSpec(lambda: self.assignments, "csv"),
            "crosstab": OutputSpec(lambda: agreement.crosstab(self.contingency), "csv"),
            "cluster_sizes": OutputSpec(self.cluster_sizes, "csv"),
            "bicluster_stats": OutputSpec(lambda: self.bicluster_stats, "csv"),
            "analysis": OutputSpec(
                lambda: report.build_analysis_document(
                    sections, options.k, options.biclusters
                ),
                "json",
            ),
        }
