"""Structured Streaming jobs. Each watches an ``inbox`` directory and returns a writer for the caller to start.

Jobs resume from a checkpoint under ``options.out_dir``. ``reader_options`` are passed to Spark's file source;
use ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` to limit the micro-batch size.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohorts.options import Options
from cohorts.plans.study import Study
from cohorts.streaming import centers, history, ingest, plays
from cohorts.streaming.batches import read_parquet_stream


def stream_listen_ingest(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    options: Options,
    **reader_options: str | int
) -> DataStreamWriter:
    """Ingest tab-separated listening files as they arrive, quarantining invalid lines."""
    lines = ingest.read_line_stream(spark, inbox, **reader_options)
    return ingest.ingest_listens(lines, Study(spark, data_dir, options).store)


def stream_play_counts(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    options: Options,
    **reader_options: str | int
) -> DataStreamWriter:
    """Update play counts per user and artist from a Parquet stream of plays."""
    listens = read_parquet_stream(spark, inbox, "listens", **reader_options)
    return plays.count_plays(listens, Study(spark, data_dir, options).store)


def stream_listening_features(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    options: Options,
    **reader_options: str | int
) -> DataStreamWriter:
    """Update each active user's listening features from a Parquet stream of plays."""
    listens = read_parquet_stream(spark, inbox, "listens", **reader_options)
    return plays.tally_plays(listens, Study(spark, data_dir, options).store)


def stream_history_events(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    options: Options,
    **reader_options: str | int
) -> DataStreamWriter:
    """Update saved songs from a Parquet stream of commit and clear events, which may be late or duplicated."""
    study = Study(spark, data_dir, options)
    events = read_parquet_stream(spark, inbox, "history_events", **reader_options)
    return history.follow_history(events, study.saved_lists, study.store)


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    options: Options,
    **reader_options: str | int
) -> DataStreamWriter:
    """Incrementally update the saved model's centroids from a Parquet stream of user features."""
    study = Study(spark, data_dir, options)
    features = read_parquet_stream(spark, inbox, "user_features", **reader_options)
    return centers.follow_centers(features, study.saved_model, study.store)
