"""Streaming aggregation of play counts and listening features.

There is no watermark, because plays must be counted no matter how late they arrive. State grows
with the number of distinct grouping keys, not with the number of plays.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohorts.operators import features, tallies
from cohorts.options import DEFAULTS, Options
from cohorts.sources.store import Store, Transaction
from cohorts.streaming.batches import append_changes, build_exactly_once_writer

COUNTS = "live_play_counts"
TALLIES = "live_play_tallies"
# Minimum average plays per key for pre-aggregating a batch to be worth the shuffle.
MIN_PLAYS_TO_MERGE = 2


def count_plays(listens_df: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that upserts play counts. Spark keeps the counts in its state store and emits updated rows."""
    counts_df = (
        listens_df.filter("artist_name IS NOT NULL")
        .groupBy("userid", "artist_name")
        .agg(F.count("*").alias("play_count"), F.max("played_at").alias("last_listen"))
    )

    def upsert_counts(updates_df: DataFrame, txn: Transaction) -> None:
        append_changes(txn, COUNTS, updates_df, _get_latest_counts)

    return build_exactly_once_writer(
        counts_df, store, "count_plays", upsert_counts
    ).outputMode("update")


def read_current_play_counts(store: Store) -> DataFrame:
    """Read the ``play_count`` and ``last_listen`` for each user and artist as of the last committed batch."""
    schema = (
        "userid string, artist_name string, play_count bigint, last_listen timestamp"
    )
    return _get_latest_counts(store.read(COUNTS, or_empty=schema))


def tally_plays(listens_df: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that appends the partial aggregates (tallies) used by ``read_current_features``.

    Tallies are additive, so a batch needs no state from earlier ones. A batch with few duplicate keys
    is written without pre-aggregation and is aggregated later, during compaction.
    """

    def append_tallies(batch_df: DataFrame, txn: Transaction) -> None:
        tallies_df = tallies.from_listens(batch_df.filter("artist_name IS NOT NULL"))
        play_count, distinct_key_count = tallies_df.selectExpr(
            "count(*)",
            "approx_count_distinct(xxhash64(userid, artist_name, track_name))",
        ).first()
        if play_count >= MIN_PLAYS_TO_MERGE * distinct_key_count:
            tallies_df = tallies.merge(tallies_df)
        append_changes(txn, TALLIES, tallies_df, tallies.merge)

    return build_exactly_once_writer(listens_df, store, "tally_plays", append_tallies)


def read_current_features(store: Store, options: Options = DEFAULTS) -> DataFrame:
    """Compute the listening features as of the last committed batch.

    Minimum play thresholds are applied at read time, so once an artist or user reaches the threshold,
    all of their earlier plays are included.
    """
    schema = (
        "userid string, artist_name string, track_name string, plays bigint, "
        "first_listen timestamp, last_listen timestamp"
    )
    name_tallies = tallies.aggregate_by_name(
        store.read(TALLIES, or_empty=schema), options.min_artist_plays
    )
    return features.listening_features(name_tallies, options.min_user_plays)


def _get_latest_counts(versions: DataFrame) -> DataFrame:
    """Return the latest values per user and artist. Neither column ever decreases, so the maximum is the latest."""
    return versions.groupBy("userid", "artist_name").agg(
        F.max("play_count").alias("play_count"),
        F.max("last_listen").alias("last_listen"),
    )
