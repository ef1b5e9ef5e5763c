"""Segment users into five behaviour groups by play count and artist diversity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.functions.quantiles import exact_quantiles

# The quantiles that separate low, middle and high values.
THRESHOLD_QUANTILES = (0.33, 0.66)
# Rules as (group name, plays level, diversity level). The first match takes precedence.
BEHAVIOR_GROUPS = (
    ("Power Explorers", "high", "high"),
    ("Power Focused", "high", "low"),
    ("Casual Explorers", "low", "high"),
    ("Casual Focused", "low", "low"),
)
DEFAULT_GROUP = "Balanced Listeners"
UNKNOWN_GROUP = "N/A"

_METRIC_COLUMNS = {"plays": "total_plays", "diversity": "artist_diversity"}

Thresholds = dict[str, float | None]


def compute_thresholds(features: DataFrame, approximate: bool = False) -> Thresholds:
    """Compute the ``plays_low``, ``plays_high``, ``diversity_low`` and ``diversity_high`` thresholds.

    Approximate mode takes a single pass and has a rank error of at most 0.01%.
    """
    columns = list(_METRIC_COLUMNS.values())
    if approximate:
        estimates = features.selectExpr(
            *(
                f"percentile_approx(double({name}), array{THRESHOLD_QUANTILES}, 10000)"
                for name in columns
            )
        )
        quantiles = {
            name: values or (None, None)
            for name, values in zip(columns, estimates.first())
        }
    else:
        quantiles = exact_quantiles(features, columns, THRESHOLD_QUANTILES)
    return {
        f"{metric}_{level}": threshold
        for metric, column in _METRIC_COLUMNS.items()
        for level, threshold in zip(("low", "high"), quantiles[column])
    }


def classify(features: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the four ``thresholds`` as columns and derive ``behavior_group`` from them."""

    def level_predicate(metric: str, level: str) -> str:
        return f"{_METRIC_COLUMNS[metric]} {'>=' if level == 'high' else '<='} {metric}_{level}"

    cases = " ".join(
        f"WHEN {level_predicate('plays', plays)} AND {level_predicate('diversity', diversity)} THEN '{name}'"
        for name, plays, diversity in BEHAVIOR_GROUPS
    )
    with_thresholds = features.withColumns(
        {name: F.lit(value).cast("double") for name, value in thresholds.items()}
    )
    return with_thresholds.withColumn(
        "behavior_group", F.expr(f"CASE {cases} ELSE '{DEFAULT_GROUP}' END")
    )


def summarize_groups(classified: DataFrame) -> DataFrame:
    """Return each group's user count and mean listening metrics, largest group first."""
    means = [
        F.avg(name).alias(f"avg_{name}")
        for name in ("total_plays", "unique_artists", "artist_diversity")
    ]
    groups = classified.groupBy("behavior_group").agg(
        F.count("*").alias("n_users"), *means
    )
    return groups.coalesce(1).sortWithinPartitions(F.desc("n_users"), "behavior_group")


def with_behavior_group(
    df: DataFrame, behavior: DataFrame | None, user_col: str = "userid"
) -> DataFrame:
    """Add ``behavior_group`` by joining on ``user_col``, defaulting to ``N/A`` when no group is available."""
    if behavior is None or not {"userid", "behavior_group"} <= set(behavior.columns):
        return df.withColumn("behavior_group", F.lit(UNKNOWN_GROUP))
    groups = behavior.selectExpr(f"string(userid) AS {user_col}", "behavior_group")
    joined = lookup_join(df, groups, [user_col], "left").fillna(
        UNKNOWN_GROUP, ["behavior_group"]
    )
    return joined.select(*df.columns, "behavior_group")
