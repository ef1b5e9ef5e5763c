"""Jobs that prepare data for the app's user and account pages."""

from pyspark.sql import DataFrame, SparkSession

from cohorts.operators import accounts, segments
from cohorts.options import DEFAULTS, Options
from cohorts.plans.study import Study


def user_directory(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the first 1,500 segmented users for the user picker, falling back to the log if there are none."""
    study = Study(spark, data_dir, options)
    segmented_users = study.segmented_users(optional=True)
    if segmented_users.isEmpty():
        return accounts.build_user_directory(
            study.optional_table("listens", ["userid"]), "listens"
        )
    return accounts.build_user_directory(segmented_users, "user_segments")


def validate_user_lookups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Validate the user ID in each lookup request against the segmented users and the listening log."""
    study = Study(spark, data_dir, options)
    return accounts.validate_lookups(
        study.table("app_requests"), study.segmented_users(), study.listens
    )


def user_cards(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build each segmented user's card: cluster, bicluster, behaviour group and users in the same segments."""
    study = Study(spark, data_dir, options)
    return segments.user_cards(study.user_labels(), study.behavior)


def representative_accounts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Create five login accounts per behaviour group, plus the custom account."""
    return accounts.build_representative_accounts(
        Study(spark, data_dir, options).behavior
    )


def custom_account_ids(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Normalise login names to account IDs and count the logins that resolve to each account."""
    return accounts.resolve_custom_logins(
        Study(spark, data_dir, options).table("app_requests")
    )


def account_overview(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Summarise each account for its home page: source user, behaviour group and saved song count."""
    study = Study(spark, data_dir, options)
    return accounts.summarize_accounts(
        study.table("accounts"), study.behavior, study.saved_lists
    )


def account_listening_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the source user's behaviour group and 500 latest plays for each account's history page."""
    study = Study(spark, data_dir, options)
    return accounts.get_listening_history(
        study.table("accounts"), study.behavior, study.listens
    )
