"""Partial play aggregates (tallies): a ``plays`` count with ``first_listen`` and ``last_listen`` timestamps.

The aggregates are mergeable, so batch and streaming jobs can share the same summaries of the listening log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import filter_by_key_frequency


def from_listens(listens: DataFrame) -> DataFrame:
    """Convert each listen to a partial aggregate with a play count of one."""
    return listens.select(
        "userid",
        "artist_name",
        "track_name",
        F.lit(1).cast("bigint").alias("plays"),
        F.col("played_at").alias("first_listen"),
        F.col("played_at").alias("last_listen"),
    )


def merge(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per user, artist and track."""
    return tallies.groupBy("userid", "artist_name", "track_name").agg(
        F.sum("plays").alias("plays"), *time_range_aggregates()
    )


def aggregate_by_name(tallies: DataFrame, min_artist_plays: int) -> DataFrame:
    """Drop artists below ``min_artist_plays``, then aggregate by (user, artist), (user, track name) and user.

    Name columns outside a grouping set are null. Only artist rows carry ``plays`` and only user-level rows
    carry the timestamps, so no metric is shuffled twice. A single aggregation computes all three grouping
    sets without requiring all of a user's plays in one task.
    """
    grouping_sets_expr = """stack(
        3,
        artist_name, NULL, plays, NULL, NULL,
        NULL, track_name, NULL, NULL, NULL,
        NULL, NULL, NULL, first_listen, last_listen
    ) AS (artist_name, track_name, plays, first_listen, last_listen)"""
    return merge(
        filter_by_key_frequency(
            tallies, "artist_name", min_artist_plays, "plays"
        ).selectExpr("userid", grouping_sets_expr)
    )


def cells(aggregates: DataFrame) -> DataFrame:
    """Extract the play matrix entries from the output of ``aggregate_by_name``."""
    return aggregates.filter("artist_name IS NOT NULL").select(
        "userid", "artist_name", F.col("plays").alias("play_count")
    )


def statistics(aggregates: DataFrame) -> DataFrame:
    """Compute the same summary as ``log.statistics`` from the output of ``aggregate_by_name``."""
    return aggregates.agg(
        F.coalesce(F.sum("plays"), F.lit(0)).alias("total_records"),
        F.count_distinct("userid").alias("unique_users"),
        F.count_distinct("artist_name").alias("unique_artists"),
        F.count_distinct("track_name").alias("unique_tracks"),
        *time_range_aggregates(),
    )


def time_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest ``first_listen`` and latest ``last_listen``."""
    return [
        F.min("first_listen").alias("first_listen"),
        F.max("last_listen").alias("last_listen"),
    ]
