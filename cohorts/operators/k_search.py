"""Metrics for choosing the number of clusters with elbow and silhouette curves."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohorts.functions.frames import create_empty_df, create_local_df
from cohorts.functions.threads import run_concurrently
from cohorts.functions.vectors import with_nearest_center
from cohorts.operators import kmeans, silhouette
from cohorts.operators.clusters import ClusterGeometry
from cohorts.workspace import materialize

_SCHEMA = (
    "k int, inertia double, silhouette double, davies_bouldin double, calinski_harabasz double, "
    "is_best boolean, centers array<array<double>>"
)


def score(
    points: DataFrame,
    clusterings: Mapping[int, kmeans.Clustering],
    seed: int,
    tolerance: float = silhouette.TOLERANCE,
) -> DataFrame:
    """Score the clustering for each k. ``is_best`` flags the highest silhouette; ties go to the smallest k."""
    spark = points.sparkSession
    models = {f"k{k}": model for k, model in sorted(clusterings.items())}
    if not models:
        return create_empty_df(spark, _SCHEMA)

    labeled = points
    for name, model in models.items():
        labeled = (
            with_nearest_center(labeled, model.centers)
            .drop("distance")
            .withColumnRenamed("cluster", name)
        )
    labeled = materialize(labeled)
    geometry = ClusterGeometry(labeled, model.centers.shape[1], tuple(models))
    metric_dfs = run_concurrently(
        spark,
        lambda: silhouette.compute_approximate(labeled, seed, list(models), tolerance),
        geometry.separation,
    )
    silhouettes, separations = (
        {row.labeling: row for row in df.collect()} for df in metric_dfs
    )

    scored_names = [name for name in models if silhouettes[name].silhouette is not None]
    best_name = max(
        scored_names, key=lambda name: silhouettes[name].silhouette, default=None
    )
    rows = [
        (
            len(model.centers),
            model.inertia,
            silhouettes[name].silhouette,
            separations[name].davies_bouldin,
            separations[name].calinski_harabasz,
            name == best_name,
            model.centers.tolist(),
        )
        for name, model in models.items()
    ]
    return create_local_df(spark, rows, _SCHEMA)
