"""Per-user feature engineering and feature summary statistics."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import create_local_df
from cohorts.functions.quantiles import exact_quantiles
from cohorts.functions.vectors import mean_and_covariance
from cohorts.operators import tallies
from cohorts.operators.scaling import Scaler
from cohorts.workspace import materialize

# Model input features, in feature vector order.
NUMERIC_FEATURES = (
    "total_plays",
    "unique_artists",
    "unique_tracks",
    "artist_diversity",
    "track_diversity",
    "listening_span_days",
    "plays_per_day",
    "top_artist_concentration",
    "age",
    "is_male",
    "is_female",
)
TIME_FEATURES = ("first_listen", "last_listen")

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def listening_features(name_counts: DataFrame, min_user_plays: int) -> DataFrame:
    """Compute volume, diversity, time span and concentration features for each active user.

    ``name_counts`` is the output of ``tallies.aggregate_by_name``.
    """
    per_user = name_counts.groupBy("userid").agg(
        F.sum("plays").alias("total_plays"),
        F.max("plays").alias("top_artist_plays"),
        F.count("artist_name").alias("unique_artists"),
        F.count("track_name").alias("unique_tracks"),
        *tallies.time_range_aggregates(),
    )
    plays = F.col("total_plays")
    # Count whole 24-hour periods, since calendar days would depend on the time zone.
    span_days = F.expr(
        f"(unix_micros(last_listen) - unix_micros(first_listen)) DIV {MICROS_PER_DAY}"
    )
    return per_user.filter(plays >= min_user_plays).select(
        "userid",
        "total_plays",
        "unique_artists",
        "unique_tracks",
        (F.col("unique_artists") / plays).alias("artist_diversity"),
        (F.col("unique_tracks") / plays).alias("track_diversity"),
        span_days.alias("listening_span_days"),
        *TIME_FEATURES,
        (plays / (span_days + 1)).alias("plays_per_day"),
        (F.col("top_artist_plays") / plays).alias("top_artist_concentration"),
    )


def add_demographics(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``age``, ``is_male`` and ``is_female``, imputing missing ages with the median of these users."""
    demographics = profiles.groupBy("userid").agg(
        F.expr("max(nanvl(age, NULL)) AS age"),
        F.expr("max(int(gender = 'm')) AS is_male"),
        F.expr("max(int(gender = 'f')) AS is_female"),
    )
    users = materialize(
        features.join(demographics, "userid", "left").fillna(
            0, ["is_male", "is_female"]
        )
    )
    (median_age,) = exact_quantiles(users, ["age"], [0.5])["age"]
    return users.withColumn("age", F.coalesce("age", F.lit(median_age)))


def unpivot_features(
    features: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows, casting timestamps to epoch seconds."""
    stack_args = ", ".join(f"'{column}', double({column})" for column in columns)
    return features.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    )


def summarize_features(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    quantiles = exact_quantiles(features, columns, [0.25, 0.5, 0.75])
    quartiles = create_local_df(
        features.sparkSession,
        [(column, *values) for column, values in quantiles.items()],
        "feature string, p25 double, p50 double, p75 double",
    )
    stats = (
        unpivot_features(features, columns)
        .groupBy("feature")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS std"),
            F.expr("min(value) AS min"),
            F.expr("max(value) AS max"),
        )
    )
    return quartiles.join(stats, "feature", "left").selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def compute_correlations(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations of non-null columns; null if either column is constant."""
    scaler = Scaler.fit(features, columns)
    _, covariance = mean_and_covariance(scaler.points(features), len(columns))
    coefficients = covariance.clip(-1, 1)
    np.fill_diagonal(coefficients, 1)
    rows = [
        (
            columns[i],
            columns[j],
            float(coefficient) if scaler.scales[i] and scaler.scales[j] else None,
        )
        for (i, j), coefficient in np.ndenumerate(coefficients)
    ]
    return create_local_df(
        features.sparkSession,
        rows,
        "feature_a string, feature_b string, correlation double",
    )
