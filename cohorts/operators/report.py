"""Format both models' single-row metrics as a comparison table, a text summary and a nested document."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from cohorts.functions.frames import as_struct_subquery, create_local_df, union_by_name
from cohorts.functions.text import format_decimal

KMEANS_SECTION = "K-Means Clustering"
BICLUSTERING_SECTION = "Bi-Clustering"
AGREEMENT_SECTION = "Clustering vs Bi-Clustering Agreement"

# Text summary layout: the title, the separator and each section's metrics in display order.
TITLE = "MODEL COMPARISON SUMMARY"
SEPARATOR_LINE = "=" * 60
SECTION_METRICS = {
    KMEANS_SECTION: (
        "n_clusters",
        "silhouette_score",
        "davies_bouldin_score",
        "calinski_harabasz_score",
        "cluster_balance",
    ),
    BICLUSTERING_SECTION: (
        "n_user_clusters",
        "n_artist_clusters",
        "n_biclusters",
        "avg_bicluster_density",
        "avg_bicluster_size",
        "user_coverage",
        "artist_coverage",
        "user_cluster_balance",
    ),
    AGREEMENT_SECTION: ("adjusted_rand_index", "normalized_mutual_info"),
}
METRIC_LABELS = {
    "adjusted_rand_index": "Adjusted Rand Index",
    "normalized_mutual_info": "Normalized Mutual Info",
}


def comparison_table(
    cluster_scores: DataFrame, bicluster_scores: DataFrame
) -> DataFrame:
    """Return one row of formatted key metrics per model, with ``-`` where a metric does not apply."""
    kmeans = cluster_scores.select(
        F.lit(KMEANS_SECTION).alias("model"),
        _format_metric("silhouette_score"),
        _format_metric("davies_bouldin_score"),
        _format_metric("calinski_harabasz_score", places=1),
        _format_metric("n_clusters"),
        _format_metric("cluster_balance"),
    )
    biclustering = bicluster_scores.select(
        F.lit(BICLUSTERING_SECTION).alias("model"),
        _format_metric("avg_bicluster_density"),
        _format_metric("n_biclusters"),
        _format_percentage("user_coverage"),
        _format_percentage("artist_coverage"),
    )
    return union_by_name([kmeans, biclustering]).fillna("-")


def format_summary_metrics(
    cluster_scores: DataFrame, bicluster_scores: DataFrame, agreement: DataFrame
) -> DataFrame:
    """Return the ``position``, ``section``, ``metric`` and formatted value (``figure``) of each summary line."""
    sections, position = [], 0
    for (section, metrics), scores in zip(
        SECTION_METRICS.items(), (cluster_scores, bicluster_scores, agreement)
    ):
        lines = [
            F.struct(
                F.lit(position + offset).alias("position"),
                F.lit(section).alias("section"),
                F.lit(METRIC_LABELS.get(metric, metric)).alias("metric"),
                _format_metric(metric).alias("figure"),
            )
            for offset, metric in enumerate(metrics, start=1)
        ]
        sections.append(scores.select(F.inline(F.array(*lines))))
        position += len(metrics)
    return union_by_name(sections)


def summary_text(metrics: DataFrame) -> DataFrame:
    """Render the output of ``format_summary_metrics`` as a single text ``value``, so it is written as one file."""
    lines = [SEPARATOR_LINE, TITLE, SEPARATOR_LINE]
    for section, rows in groupby(
        sorted(metrics.collect()), key=lambda row: row.section
    ):
        lines += ["", f"{section}:", *(f"  {row.metric}: {row.figure}" for row in rows)]
    return create_local_df(
        metrics.sparkSession, [("\n".join([*lines, SEPARATOR_LINE]),)], "value string"
    )


def build_analysis_document(
    sections: dict[str, DataFrame], k: int, n_biclusters: int
) -> DataFrame:
    """Combine single-row DataFrames into one row of named structs, plus the requested cluster and bicluster counts."""
    spark = next(iter(sections.values())).sparkSession
    return spark.range(0, 1, 1, 1).select(
        *(as_struct_subquery(df).alias(name) for name, df in sections.items()),
        F.lit(k).alias("optimal_k"),
        F.lit(n_biclusters).alias("n_biclusters"),
    )


def flatten_numeric_fields(document: DataFrame) -> DataFrame:
    """Unpivot a single-row document's numeric fields into ``entry`` (dotted path) and ``value``, skipping arrays."""
    stack_args = [
        f"'{path}', double({path})" for path in _numeric_paths(document.schema)
    ]
    return document.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (entry, value)"
    )


def _numeric_paths(schema: StructType) -> list[str]:
    paths = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths += [f"{field.name}.{path}" for path in _numeric_paths(field.dataType)]
        elif isinstance(field.dataType, NumericType):
            paths.append(field.name)
    return paths


def _format_metric(metric: str, places: int = 4) -> Column:
    """Format a metric to ``places`` decimal places, or as an integer if it is a count (``n_`` prefix)."""
    return format_decimal(metric, 0 if metric.startswith("n_") else places).alias(
        metric
    )


def _format_percentage(metric: str) -> Column:
    return F.concat(format_decimal(F.col(metric) * 100, 2), F.lit("%")).alias(metric)
