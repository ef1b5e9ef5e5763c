"""Jobs that fit, apply and refit the two segmentation models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohorts.functions.vectors import with_nearest_center
from cohorts.operators import k_search, kmeans, minibatch, spectral
from cohorts.operators.scaling import ClusterModel
from cohorts.options import DEFAULTS, Options
from cohorts.plans.fits import publish_biclusters, publish_clusters
from cohorts.plans.study import Study


def kmeans_fit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit k-means on all users' scaled features, and publish the labels, scaler and cluster centers."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        clustering = kmeans.fit(study.points, options.k, options.seed)
        model = ClusterModel(study.scaler, clustering.centers)
        return publish_clusters(
            txn, model, clustering.assign(study.points).drop("vector")
        )


def kmeans_k_search(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit and score k-means for k = 3 to 10 to produce elbow and silhouette curves, and identify the best k."""
    points = Study(spark, data_dir, options).points
    fits = kmeans.fit_for_each_k(points, options.k_candidates, options.seed)
    return k_search.score(points, fits, options.seed, options.silhouette_tolerance)


def kmeans_minibatch(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Train mini-batch k-means, publish the model and labels, and return the per-epoch training history."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        training = minibatch.train(
            study.points, options.k, options.seed, options.epochs, options.batch_size
        )
        model = ClusterModel(study.scaler, training.centers)
        publish_clusters(txn, model, model.predict(study.features))
    return training.history


def kmeans_predict(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Assign current users to clusters using the saved scaler and centers, without refitting."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        return publish_clusters(
            txn, study.saved_model, study.saved_model.predict(study.features)
        )


def kmeans_resume(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Warm-start k-means on current users from the saved centers, keeping cluster IDs stable across runs.

    The new model must be written to a different store than the saved one, so a restarted run
    initializes from the same centers and produces the same result.
    """
    study = Study(spark, data_dir, options)
    if study.builds_on_own_store:
        raise ValueError(
            "refitting would replace the old model; choose another output folder"
        )
    with study.publishing() as txn:
        model = study.saved_model
        points = model.scaler.points(study.features)
        centers = kmeans.refit(points, model.centers)
        initial_labels = with_nearest_center(points, model.centers).selectExpr(
            "userid", "vector", "cluster AS first_cluster"
        )
        return publish_clusters(
            txn,
            replace(model, centers=centers),
            with_nearest_center(initial_labels, centers).drop("vector"),
        )


def cocluster_embedding(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute a joint 2D spectral embedding of users and artists, the basis for co-clustering."""
    points = spectral.embed(Study(spark, data_dir, options).matrix, 2, options.seed)
    return points.selectExpr(
        "side", "name", "total_plays", "vector[0] AS x1", "vector[1] AS x2"
    )


def cocluster_fit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit spectral co-clustering on the user-artist matrix, and publish the user and artist labels."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        model = publish_biclusters(
            txn, spectral.cocluster(study.matrix, options.biclusters, options.seed)
        )
    return model.both_sides()
