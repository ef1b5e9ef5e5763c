"""Compare two segmentations of the same users using their contingency table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import (
    collect_bounded,
    materialize_in_memory,
    create_local_df,
)
from cohorts.operators.behavior import UNKNOWN_GROUP
from cohorts.operators.clusters import MAX_CLUSTERS

TOTAL_LABEL = "All"


def contingency(assignments: DataFrame) -> DataFrame:
    """Count users per ``kmeans_cluster`` and ``bicluster``. Null labels mark the marginal totals."""
    cells = assignments.groupBy("kmeans_cluster", "bicluster").count()
    counts = cells.cube("kmeans_cluster", "bicluster").agg(
        F.expr("sum(count) AS n_users")
    )
    return materialize_in_memory(counts, (MAX_CLUSTERS + 1) ** 2, "pairs of labels")


def compute_agreement_scores(counts: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) and normalised mutual information.

    Pair counts use exact decimals because a ``bigint`` overflows at a few billion users.
    """
    total_users = counts.selectExpr("max(n_users)").scalar()
    terms = counts.withColumn("share", F.col("n_users") / total_users).selectExpr(
        "n_users",
        "cast(n_users AS decimal(15, 0)) * cast(n_users - 1 AS decimal(15, 0)) AS pairs",
        "-share * ln(share) AS entropy",
        "concat(nvl2(kmeans_cluster, 'a', ''), nvl2(bicluster, 'b', '')) AS labels",
    )
    totals = terms.selectExpr(
        "coalesce(max(n_users), 0) AS n_users",
        "max(pairs) AS pairs",
        *(
            f"sum({metric}) FILTER (WHERE labels = '{labels}') AS {metric}_{labels}"
            for metric in ("pairs", "entropy")
            for labels in ("a", "b", "ab")
        ),
    )
    # The standard ARI formula is expanded so that the denominator is exactly 0 in degenerate cases.
    ari_numerator = "2 * (double(pairs_ab) * double(pairs - pairs_b) - double(pairs_a - pairs_ab) * double(pairs_b))"
    ari_denominator = "double(pairs_a) * double(pairs - pairs_b) + double(pairs_b) * double(pairs - pairs_a)"
    mutual_info = "greatest(entropy_a + entropy_b - entropy_ab, 0)"
    return totals.selectExpr(
        "n_users",
        f"coalesce(try_divide({ari_numerator}, {ari_denominator}), 1) AS adjusted_rand_index",
        f"coalesce(try_divide({mutual_info}, (entropy_a + entropy_b) / 2), 1) AS normalized_mutual_info",
    )


def crosstab(counts: DataFrame) -> DataFrame:
    """Pivot to one row per cluster and one column per bicluster, with ``All`` totals last on both axes."""
    spark = counts.sparkSession
    biclusters = counts.filter(
        "kmeans_cluster IS NULL AND bicluster IS NOT NULL"
    ).select("bicluster")
    columns = [
        *(
            str(label)
            for (label,) in sorted(
                collect_bounded(biclusters, MAX_CLUSTERS, "biclusters")
            )
        ),
        TOTAL_LABEL,
    ]
    default_total = create_local_df(
        spark, [(None, None, 0)], "kmeans_cluster int, bicluster int, n_users bigint"
    )
    return (
        counts.unionByName(default_total)
        .withColumn(
            "bicluster", F.expr(f"coalesce(string(bicluster), '{TOTAL_LABEL}')")
        )
        .coalesce(1)
        .groupBy("kmeans_cluster")
        .pivot("bicluster", columns)
        .sum("n_users")
        .fillna(0, columns)
        .sortWithinPartitions(F.asc_nulls_last("kmeans_cluster"))
        .withColumn(
            "kmeans_cluster",
            F.expr(f"coalesce(string(kmeans_cluster), '{TOTAL_LABEL}')"),
        )
    )


def unpivot_crosstab(table: DataFrame) -> DataFrame:
    """Unpivot a ``crosstab`` to one row per cell."""
    return table.unpivot("kmeans_cluster", None, "bicluster", "n_users")


def compute_cluster_drift(stored: DataFrame, predicted: DataFrame) -> DataFrame:
    """Compute each stored cluster's user distribution over predicted clusters. Missing labels become ``N/A``."""
    stored_labels = stored.selectExpr("userid", "string(cluster) AS stored_cluster")
    predicted_labels = predicted.selectExpr(
        "userid", "string(cluster) AS predicted_cluster"
    )
    transitions = (
        stored_labels.join(predicted_labels, "userid", "full")
        .fillna(UNKNOWN_GROUP, ["stored_cluster", "predicted_cluster"])
        .groupBy("stored_cluster", "predicted_cluster")
        .agg(F.count("*").alias("n_users"))
    )
    return transitions.selectExpr(
        "*", "n_users / sum(n_users) OVER (PARTITION BY stored_cluster) AS share"
    )
