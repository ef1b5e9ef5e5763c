"""Load the six artifacts that the app reads."""

from pyspark.sql import DataFrame

from cohorts.sources.schemas import TABLE_SCHEMAS
from cohorts.sources.store import Store

# The minimum schema of each artifact, also used for the empty fallback when it is missing.
ARTIFACT_SCHEMAS = {
    "assignments": TABLE_SCHEMAS["user_segments"],
    "migration": TABLE_SCHEMAS["user_segments"],
    "crosstab": "kmeans_cluster string, `All` bigint",
    "cluster_sizes": "cluster int, size bigint, percentage double",
    "bicluster_stats": (
        "bicluster int, n_users bigint, n_artists bigint, total_plays bigint, "
        "avg_plays_per_user double, avg_plays_per_artist double, density double"
    ),
    "analysis": "optimal_k int, n_biclusters int",
}


def load_artifacts(store: Store) -> dict[str, DataFrame]:
    """Load all artifacts from a single snapshot. Missing artifacts load as empty DataFrames."""
    snapshot = store.snapshot()
    return {
        name: snapshot.read(name, or_empty=schema)
        for name, schema in ARTIFACT_SCHEMAS.items()
    }
