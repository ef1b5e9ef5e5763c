"""Jobs that filter, sample and summarize the listening log."""

from pyspark.sql import DataFrame, SparkSession

from cohorts.operators import log, matrix
from cohorts.options import DEFAULTS, Options
from cohorts.plans.study import FullStudy, Study

TRIAL_ROWS = 1_000_000
TRIAL_USERS = 500


def bounded_load(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Limit the log to its first rows in export order (one million by default) for a trial run."""
    return log.get_first_rows(
        Study(spark, data_dir, options).table("listens"),
        options.row_limit or TRIAL_ROWS,
    )


def sample_users(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return all plays from a random sample of users (500 by default) for a trial run."""
    listens = Study(spark, data_dir, options).table("listens")
    return log.sample_users(listens, options.user_sample or TRIAL_USERS, options.seed)


def filtered_listens(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Filter out rare artists and inactive users, and publish the log used as input to features and models."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        return txn.replace("filtered_listens", study.filtered_listens)


def filter_funnel(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count the plays, users and artists remaining after each filter stage."""
    study = Study(spark, data_dir, options)
    return log.summarize_filter_stages(
        matrix.build_filter_stages(study.listens, *study.minimums)
    )


def dataset_statistics(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the size and time range of the filtered log."""
    return FullStudy(spark, data_dir, options).statistics


def dataset_statistics_approx(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate the size of the unfiltered log in a single scan."""
    return log.statistics(Study(spark, data_dir, options).listens, approximate=True)


def recent_listens(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List each user's 500 most recent plays for their history page."""
    return log.get_recent_listens(Study(spark, data_dir, options).listens)
