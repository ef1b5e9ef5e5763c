"""Summary statistics and scores for a user clustering stored in a ``cluster`` column."""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohorts.functions.frames import (
    as_struct_subquery,
    collect_bounded,
    create_local_df,
)
from cohorts.functions.ranking import top_n_overall
from cohorts.functions.vectors import squared_distance_sql
from cohorts.operators.features import NUMERIC_FEATURES, TIME_FEATURES, unpivot_features
from cohorts.operators.silhouette import point_score_sql

# Scoring compares all pairs of centres, so reject high-cardinality labels that are effectively ids.
MAX_CLUSTERS = 10_000
TOP_FEATURES = 10


def _mean_sql(column: str) -> str:
    """Build SQL for a mean that is exact when all values are equal, which some scores rely on."""
    return f"if(min({column}) = max({column}), min({column}), avg({column}))"


def sizes(labeled: DataFrame) -> DataFrame:
    """Return the ``size`` of each ``cluster``."""
    return labeled.groupBy("cluster").agg(F.count("*").alias("size"))


def compute_cluster_sizes(labeled: DataFrame) -> DataFrame:
    """Return the ``size`` of each ``cluster`` and its ``percentage`` of all rows."""
    counts = sizes(labeled)
    return counts.withColumn(
        "percentage", 100 * F.col("size") / counts.agg(F.sum("size")).scalar()
    )


def compute_feature_stats(labeled_features: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and count of each numeric and time feature per cluster."""
    values = unpivot_features(
        labeled_features, NUMERIC_FEATURES + TIME_FEATURES, keep=["cluster"]
    )
    return values.groupBy("cluster", "feature").agg(
        F.expr(f"{_mean_sql('value')} AS mean"),
        F.expr("stddev_samp(value) * int(min(value) < max(value)) AS std"),
        F.expr("count(value) AS n"),
    )


def discriminative_features(
    labeled_features: DataFrame, limit: int = TOP_FEATURES
) -> DataFrame:
    """Return the features whose cluster means have the highest variance, with the mean for each cluster."""
    values = unpivot_features(labeled_features, NUMERIC_FEATURES, keep=["cluster"])
    means = values.groupBy("feature", "cluster").agg(
        F.expr(f"{_mean_sql('value')} AS mean")
    )
    variances = (
        means.groupBy("feature")
        .agg(
            F.expr("var_samp(mean) AS variance"),
            F.expr("min(mean) < max(mean) AS varies"),
        )
        .filter("varies")
    )
    # Round before ranking: complementary features, like the two genders, have equal variances up to floating-point error.
    ranked = top_n_overall(
        variances,
        [F.expr("double(format_string('%.11e', variance))").desc(), "feature"],
        limit,
    )
    return means.join(F.broadcast(ranked), "feature").select(
        "feature", "cluster", "rank", "variance", "mean"
    )


class ClusterGeometry:
    """Cluster centres and quality metrics for ``points``, which have a ``vector`` and one or more label columns.

    Multiple labelings are evaluated in the same passes over the data. In the results, ``labeling``
    identifies the label column that each row belongs to.
    """

    def __init__(
        self,
        points: DataFrame,
        dimensions: int,
        labelings: tuple[str, ...] = ("cluster",),
    ):
        self._spark = points.sparkSession
        self._dimensions = dimensions
        self._labelings = labelings
        stack_args = ", ".join(f"'{name}', {name}" for name in labelings)
        self._members = points.selectExpr(
            "vector", f"stack({len(labelings)}, {stack_args}) AS (labeling, cluster)"
        )

    @cached_property
    def clusters(self) -> DataFrame:
        """Each cluster's ``size``, ``center`` (mean vector) and ``variance`` (mean squared distance to the centre)."""
        rows = [tuple(cluster) for cluster in self._clusters]
        return create_local_df(
            self._spark,
            rows,
            "labeling string, cluster int, size bigint, center array<double>, variance double",
        )

    def separation(self) -> DataFrame:
        """Compute inertia and the Davies-Bouldin (1979) and Calinski-Harabasz (1974) indices."""
        distance = f"sqrt({squared_distance_sql('vector', 'center', self._dimensions)})"
        mean_distances = (
            self._members.join(F.broadcast(self.clusters), ["labeling", "cluster"])
            .groupBy("labeling", "cluster")
            .agg(F.expr(f"avg({distance})"))
        )
        dispersions = {
            (labeling, cluster): dispersion
            for labeling, cluster, dispersion in mean_distances.collect()
        }
        rows = []
        for labeling in self._labelings:
            clusters = [
                cluster for cluster in self._clusters if cluster.labeling == labeling
            ]
            labeling_dispersions = np.array(
                [dispersions[labeling, cluster.cluster] for cluster in clusters]
            )
            rows.append(
                (labeling, *_compute_separation_metrics(clusters, labeling_dispersions))
            )
        return create_local_df(
            self._spark,
            rows,
            "labeling string, n_users bigint, n_clusters int, inertia double, davies_bouldin double, "
            "calinski_harabasz double",
        )

    def squared_silhouette(self, labeling: str = "cluster") -> DataFrame:
        """Compute the exact silhouette score on squared Euclidean distances in linear time.

        A point's mean squared distance to a cluster's members equals its squared distance to the centre
        plus the cluster's variance, so points only need to be compared with centres.
        """
        labeling_filter = F.col("labeling") == labeling
        clusters = self.clusters.filter(labeling_filter).selectExpr(
            "collect_list(struct(cluster, size, center, variance))"
        )
        mean_dist_sq = f"({squared_distance_sql('vector', 'c.center', self._dimensions)} + c.variance)"
        intra_cluster = f"c -> if(c.cluster = cluster, try_divide({mean_dist_sq} * c.size, c.size - 1), NULL)"
        inter_cluster = f"c -> if(c.cluster != cluster, {mean_dist_sq}, NULL)"
        mean_distances = (
            self._members.filter(labeling_filter)
            .withColumn("clusters", clusters.scalar())
            .selectExpr(
                f"array_min(transform(clusters, {intra_cluster})) AS a",
                f"array_min(transform(clusters, {inter_cluster})) AS b",
                "size(clusters) AS k",
            )
        )
        return mean_distances.selectExpr(
            "count(*) AS n_users",
            "coalesce(max(k), 0) AS n_clusters",
            f"if(max(k) BETWEEN 2 AND count(*) - 1, avg({point_score_sql('a', 'b')}), NULL) AS squared_silhouette",
        )

    @cached_property
    def _clusters(self) -> list[Row]:
        dimension_stats = (
            self._members.selectExpr(
                "labeling", "cluster", "posexplode(vector) AS (axis, value)"
            )
            .groupBy("labeling", "cluster", "axis")
            .agg(
                F.expr("count(*) AS size"),
                F.expr(f"{_mean_sql('value')} AS mean"),
                F.expr("var_pop(value) AS variance"),
            )
        )
        clusters = dimension_stats.groupBy("labeling", "cluster").agg(
            F.expr("max(size) AS size"),
            F.expr("sort_array(collect_list(struct(axis, mean))).mean AS center"),
            F.expr("sum(if(variance > pow(1e-15 * mean, 2), variance, 0)) AS variance"),
        )
        return sorted(collect_bounded(clusters, MAX_CLUSTERS, "clusters"))


def score_record(
    clusters: DataFrame,
    separation: DataFrame,
    silhouette: DataFrame,
    all_users: DataFrame,
) -> DataFrame:
    """Combine all scores for a single labeling into one row. ``all_users`` includes unlabelled users."""
    balance = clusters.selectExpr(
        "sort_array(collect_list(struct(cluster, size))) AS cluster_sizes",
        "min(size) AS min_cluster_size",
        "max(size) AS max_cluster_size",
        "stddev_pop(size) / avg(size) AS cluster_balance",
    )
    subqueries = {
        "silhouette": silhouette,
        "balance": balance,
        "users": all_users.selectExpr("count(*) AS n"),
    }
    return separation.withColumns(
        {name: as_struct_subquery(df) for name, df in subqueries.items()}
    ).selectExpr(
        "n_clusters",
        "users.n - n_users AS n_unlabelled",
        "silhouette.silhouette AS silhouette_score",
        "davies_bouldin AS davies_bouldin_score",
        "calinski_harabasz AS calinski_harabasz_score",
        "balance.*",
    )


def _compute_separation_metrics(
    clusters: list[Row], dispersions: np.ndarray
) -> tuple[int, int, float, float | None, float | None]:
    n = sum(cluster.size for cluster in clusters)
    k = len(clusters)
    inertia = float(sum(cluster.size * cluster.variance for cluster in clusters))
    if not 1 < k < n:
        return n, k, inertia, None, None

    centers = np.array([cluster.center for cluster in clusters])
    weights = np.array([cluster.size for cluster in clusters])
    max_ratios = []
    for center, dispersion in zip(centers, dispersions):
        center_distances = np.linalg.norm(centers - center, axis=1)
        is_distinct = center_distances > 1e-12 * (dispersions + dispersion)
        max_ratios.append(
            (
                (dispersions + dispersion)[is_distinct] / center_distances[is_distinct]
            ).max(initial=0)
        )
    between_sum_squares = weights @ ((centers - weights @ centers / n) ** 2).sum(axis=1)
    calinski_harabasz = (
        between_sum_squares / (k - 1) / (inertia / (n - k)) if inertia else 1
    )
    return n, k, inertia, float(np.mean(max_ratios)), float(calinski_harabasz)
