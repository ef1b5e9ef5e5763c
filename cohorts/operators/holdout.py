"""Holdout evaluation of recommendations against the songs that accounts saved later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.sieve import BloomFilter
from cohorts.operators import songs
from cohorts.operators.songs import SONG_KEY_COLUMN
from cohorts.workspace import materialize


def compute_hit_rates(
    recommendations: DataFrame, holdout_events: DataFrame
) -> DataFrame:
    """Compute hit rate and precision per ``model``, matching songs to later commits case-insensitively.

    Only accounts with a valid commit are evaluated. ``hit_rate`` is the fraction of them with at least
    one hit, and ``precision`` is the fraction of their recommended songs that are hits.
    """
    commits = songs.filter_valid_songs(
        holdout_events.filter("kind = 'commit' AND account_id != ''")
    )
    committed = materialize(commits.select("account_id", songs.key()).distinct())
    flagged = BloomFilter(committed).mark(
        recommendations.select("model", "account_id", songs.key()), "may_hit"
    )
    # Group Bloom filter negatives under a null key to avoid shuffling their song names.
    counts = flagged.groupBy(
        "model",
        "account_id",
        F.when(F.col("may_hit"), F.col(SONG_KEY_COLUMN)).alias(SONG_KEY_COLUMN),
    ).count()
    per_account = (
        counts.join(
            committed.withColumn("is_hit", F.lit(True)),
            ["account_id", SONG_KEY_COLUMN],
            "left",
        )
        .groupBy("model", "account_id")
        .agg(
            F.sum("count").alias("recommended"),
            F.expr("sum(if(is_hit, count, 0)) AS hits"),
        )
        .join(committed.select("account_id").distinct(), "account_id", "semi")
    )
    return per_account.groupBy("model").agg(
        F.count("*").alias("n_accounts"),
        F.sum("hits").alias("hits"),
        (F.count_if(F.col("hits") > 0) / F.count("*")).alias("hit_rate"),
        (F.sum("hits") / F.sum("recommended")).alias("precision"),
    )
