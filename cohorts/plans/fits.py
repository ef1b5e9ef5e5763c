"""Publish fitted segmentations and invalidate stale tables, so an output directory never mixes two fits."""

from pyspark.sql import DataFrame

from cohorts.operators.scaling import ClusterModel
from cohorts.operators.spectral import CoclusterModel
from cohorts.sources.store import Transaction

ASSIGNMENTS = "assignments"
ARTIST_LABELS = "artist_biclusters"
CLUSTER_MODEL = "kmeans_model"
# Maps each segmentation to its (user label table, label column).
USER_LABELS = {
    "clustering": ("user_clusters", "cluster"),
    "biclustering": ("user_biclusters", "bicluster"),
}

# Downstream tables derived from the clusters, the biclusters, or both.
CLUSTER_DEPENDENT_TABLES = """
    cluster_centers cluster_feature_stats cluster_profiles cluster_separation cluster_sizes clustering_recommendations
    discriminative_features evaluate_clustering k_search kmeans_minibatch pca_projection projection refreshed_users
    segment_drift silhouette_estimate silhouette_exact silhouette_squared training_history
""".split()
BICLUSTER_DEPENDENT_TABLES = """
    artist_discovery bicluster_blocks bicluster_cells bicluster_heatmap_sample bicluster_profiles bicluster_stats
    bicluster_top_artists biclustering_recommendations cocluster_fit evaluate_biclustering heatmap_sample
""".split()
SHARED_DEPENDENT_TABLES = """
    analysis assignments comparison_figures comparison_summary comparison_table crosstab label_coverage migration
    migration_crosstab peer_top_tracks publish_results recommendation_hit_rate recommendations segment_peers
    segment_recommendations segment_top_tracks segmentation_agreement user_cards user_directory validate_user_lookups
""".split()


def publish_clusters(
    txn: Transaction, model: ClusterModel, labels: DataFrame
) -> DataFrame:
    """Write ``model`` and each user's ``cluster``, invalidate dependent tables, and return the labels."""
    txn.forget([*CLUSTER_DEPENDENT_TABLES, *SHARED_DEPENDENT_TABLES])
    # Behavior groups do not depend on the model, so keep the table and drop only the stale cluster column.
    if (
        "behavior_groups" in txn
        and "kmeans_cluster" in (groups := txn.read("behavior_groups")).columns
    ):
        txn.replace("behavior_groups", groups.drop("kmeans_cluster"), "csv")
    txn.replace(CLUSTER_MODEL, model.to_table(labels.sparkSession))
    return txn.replace("user_clusters", labels)


def publish_biclusters(txn: Transaction, model: CoclusterModel) -> CoclusterModel:
    """Write user and artist labels in one transaction, invalidate dependent tables, and return the stored model."""
    txn.forget([*BICLUSTER_DEPENDENT_TABLES, *SHARED_DEPENDENT_TABLES])
    return CoclusterModel(
        txn.replace("user_biclusters", model.users),
        txn.replace(ARTIST_LABELS, model.artists),
    )
