"""Jobs that parse raw deliveries into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.functions.threads import run_concurrently
from cohorts.operators import behavior, log
from cohorts.options import DEFAULTS, Options
from cohorts.plans.fits import publish_clusters
from cohorts.plans.study import Study
from cohorts.sources.deliveries import register_delivery
from cohorts.sources.lines import LISTEN_FIELDS, parse_listens, parse_profiles
from cohorts.sources.store import Transaction
from cohorts.sources.tables import APPENDED_LOG, MERGED_PROFILES
from cohorts.workspace import materialize


def ingest_listen_files(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load the ``listen_lines`` delivery into the ``listens`` table, and quarantine invalid lines."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        accepted, rejected = parse_listens(study.table("listen_lines"))
        txn.replace("rejected_listen_lines", rejected)
        return txn.replace("listens", accepted).select(*LISTEN_FIELDS)


def rejected_listen_lines(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List a delivery's invalid lines with their rejection reasons, so they can be fixed upstream."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        return txn.replace(
            "rejected_listen_lines", parse_listens(study.table("listen_lines")).rejected
        )


def append_listen_delivery(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Append a delivery to the stored log and report the change in each user's play count.

    The first run copies the input log to the store; later runs write only their delivery. Ingested files
    are recorded in the same transaction as their rows, so no file is ingested twice.
    """
    study = Study(spark, data_dir, options)
    with study.store.transaction() as txn:
        files = _append_listens(study, txn)
        return log.compute_delivery_growth(txn.read(APPENDED_LOG), files)


def refresh_from_delivery(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Ingest new listen and profile files, label all users with the saved model, and report label changes.

    This refresh runs between model fits. It updates the stored log and profiles, and publishes each user's
    features, cluster and behavior group. The previous labels are computed from the input tables only.
    """
    study = Study(spark, data_dir, options)
    model = study.saved_model
    with study.publishing() as txn:

        def compute_previous_labels() -> DataFrame:
            groups = behavior.classify(
                study.features, behavior.compute_thresholds(study.features)
            )
            labeled = groups.join(model.predict(study.features), "userid")
            return labeled.selectExpr(
                "userid",
                "behavior_group AS previous_group",
                "cluster AS previous_cluster",
            )

        def refresh_users() -> DataFrame:
            run_concurrently(
                spark,
                lambda: _append_listens(study, txn),
                lambda: _upsert_profiles(study, txn),
            )
            listens = txn.read(APPENDED_LOG).drop("file_name")
            profiles = txn.read(MERGED_PROFILES)
            updated_study = Study(
                spark, data_dir, options, listens=listens, profiles=profiles
            )
            features = txn.replace("user_features", updated_study.features)
            groups = behavior.classify(features, behavior.compute_thresholds(features))
            txn.replace(
                "behavior_groups", groups.select(*features.columns, "behavior_group")
            )
            users = groups.select("userid", "total_plays", "age", "behavior_group")
            return users.join(
                publish_clusters(txn, model, model.predict(features)), "userid"
            )

        refreshed_users, previous_labels = run_concurrently(
            spark, refresh_users, compute_previous_labels
        )
        return txn.replace(
            "refreshed_users", refreshed_users.join(previous_labels, "userid", "left")
        )


def ingest_profile_files(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load the ``profile_lines`` exports as one profile per user, and quarantine invalid lines and files."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        accepted, rejected = parse_profiles(study.table("profile_lines"))
        txn.replace("rejected_profile_lines", rejected)
        return txn.replace("profiles", accepted)


def rejected_profile_lines(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List invalid profile export lines with their rejection reasons."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        return txn.replace(
            "rejected_profile_lines",
            parse_profiles(study.table("profile_lines")).rejected,
        )


def _append_listens(study: Study, txn: Transaction) -> DataFrame:
    """Append new listen files to the stored log, and return all files in the delivery."""
    if APPENDED_LOG not in txn:
        txn.replace(
            APPENDED_LOG,
            study.listens.withColumn("file_name", F.lit(None).cast("string")),
        )
    delivery = register_delivery(
        txn, "taken_files", study.table("listen_lines"), study.origin("listen_lines")
    )
    accepted, rejected = parse_listens(delivery.new_lines)
    txn.append(APPENDED_LOG, accepted)
    txn.append("rejected_listen_lines", rejected)
    return delivery.files


def _upsert_profiles(study: Study, txn: Transaction) -> None:
    """Upsert profiles from new files by ``userid``, replacing the entire row on a match."""
    existing = (
        txn.read(MERGED_PROFILES) if MERGED_PROFILES in txn else study.table("profiles")
    )
    lines = study.table("profile_lines")
    delivery = register_delivery(
        txn, "taken_profile_files", lines, study.origin("profile_lines")
    )
    accepted, rejected = parse_profiles(materialize(delivery.new_lines))
    accepted = materialize(accepted)
    txn.replace(
        MERGED_PROFILES, existing.join(accepted, "userid", "anti").unionByName(accepted)
    )
    txn.append("rejected_profile_lines", rejected)
