"""Jobs that compute user features and assign users to behaviour groups."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohorts.operators import behavior, features
from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.operators.pca import PrincipalComponents
from cohorts.operators.scaling import Scaler
from cohorts.options import DEFAULTS, Options
from cohorts.plans.scorecard import Scorecard
from cohorts.plans.study import Study


def listening_features(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute per-user listening features: volume, diversity, time span and concentration."""
    return Study(spark, data_dir, options).listening_features


def user_features(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish the full feature table for segmentation: listening behaviour, age and gender."""
    study = Study(spark, data_dir, options)
    with study.publishing() as transaction:
        return transaction.replace("user_features", study.features)


def standard_scaled_features(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Standardise the numeric features to zero mean and unit variance, and save the scaler."""
    study = Study(spark, data_dir, replace(options, scaling="standard"))
    study.store.put("standard_scaler", study.scaler.to_table(spark))
    return study.scaler.transform(study.features)


def minmax_scaled_features(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Scale the numeric features to [0, 1], and save the scaler with each feature's minimum and maximum."""
    study = Study(spark, data_dir, options)
    scaler = Scaler.fit(study.features, NUMERIC_FEATURES, "minmax")
    scaler_params = scaler.to_table(spark).selectExpr(
        "*", "offset AS minimum", "offset + scale AS maximum"
    )
    study.store.put("minmax_scaler", scaler_params)
    return scaler.transform(study.features)


def feature_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the count, mean, standard deviation and quartiles of each numeric feature."""
    return features.summarize_features(Study(spark, data_dir, options).features)


def feature_correlations(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between the numeric features."""
    return features.compute_correlations(Study(spark, data_dir, options).features)


def pca_components(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the loadings and explained variance of the top principal components (two by default)."""
    points = Study(spark, data_dir, options).points
    return PrincipalComponents.fit(
        points, NUMERIC_FEATURES, options.components
    ).loadings(spark)


def pca_projection(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Project users onto the top principal components (two by default), with their stored cluster labels."""
    return Scorecard(Study(spark, data_dir, options)).projection()


def behavior_groups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish each user's behaviour group, based on exact quantile thresholds for plays and diversity."""
    study = Study(spark, data_dir, options)
    with study.publishing() as transaction:
        groups = study.classified().select(
            "userid", "total_plays", "artist_diversity", "behavior_group"
        )
        return transaction.replace("behavior_groups", groups)


def behavior_groups_approx(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Assign behaviour groups using a single-pass quantile sketch, and include the thresholds in the output."""
    groups = Study(spark, data_dir, options).classified(approximate=True)
    threshold_columns = ("plays_low", "plays_high", "diversity_low", "diversity_high")
    return groups.select(
        "userid",
        "total_plays",
        "artist_diversity",
        *threshold_columns,
        "behavior_group"
    )


def behavior_group_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the size and summary listening statistics of each behaviour group."""
    return behavior.summarize_groups(Study(spark, data_dir, options).classified())
