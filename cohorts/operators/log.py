"""Filtering, sampling and summary statistics for the listening log."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.functions.joins import filter_by_key_lists, lookup_join
from cohorts.functions.ranking import draw, with_running_total, top_n_per_group
from cohorts.workspace import materialize

HISTORY_PAGE_SIZE = 500
# HLL sketches with 2^14 buckets have a standard error of 0.8%, so a 5% error is six standard errors.
HLL_LG_CONFIG_K = 14


def filter_listens(
    listens: DataFrame, min_artist_plays: int, min_user_plays: int
) -> DataFrame:
    """Drop rare artists, then the users left with too few plays. Each step runs once, in this order.

    Both filters are derived from one aggregation by user and artist, then applied to the log together.
    """
    pair_counts = materialize(listens.groupBy("userid", "artist_name").count())

    def get_frequent_keys(counts: DataFrame, key: str, min_plays: int) -> DataFrame:
        return materialize(
            counts.groupBy(key)
            .agg(F.sum("count").alias("plays"))
            .filter(F.col("plays") >= min_plays)
        )

    artists = get_frequent_keys(pair_counts, "artist_name", min_artist_plays)
    return filter_by_key_lists(
        listens,
        artists,
        get_frequent_keys(
            filter_by_key_lists(pair_counts, artists), "userid", min_user_plays
        ),
    )


def summarize_filter_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """Count the plays, users and artists in each stage's ``userid, artist_name, play_count`` DataFrame."""
    return union_by_name(
        counts.selectExpr(
            f"'{stage}' AS stage",
            "coalesce(sum(play_count), 0) AS plays",
            "count(DISTINCT userid) AS users",
            "count(DISTINCT artist_name) AS artists",
        )
        for stage, counts in stages.items()
    )


def statistics(listens: DataFrame, approximate: bool = False) -> DataFrame:
    """Return one row with the log's row count, distinct counts and time range.

    Approximate counts need only one scan and shuffle only HLL sketches.
    """
    count_distinct = _approx_count_distinct if approximate else F.count_distinct
    return listens.agg(
        F.count("*").alias("total_records"),
        count_distinct("userid").alias("unique_users"),
        count_distinct("artist_name").alias("unique_artists"),
        count_distinct("track_name").alias("unique_tracks"),
        F.min("played_at").alias("first_listen"),
        F.max("played_at").alias("last_listen"),
    )


def sample_users(listens: DataFrame, num_users: int, seed: int) -> DataFrame:
    """Return all plays for a random sample of ``num_users`` users."""
    sampled_users = draw(listens.select("userid").distinct(), "userid", num_users, seed)
    return lookup_join(listens, sampled_users, ["userid"], "semi")


def get_first_rows(listens: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in export order: by user, newest first, then by names and MBIDs.

    A sort with a limit would send ``limit`` rows from every partition to one task. Instead, running
    counts locate the cutoff user, then the cutoff timestamp within that user's plays. Rows before the
    cutoff are selected by a scan filter, and only the plays at that timestamp are ranked.
    """
    user = F.col("userid")
    time_key = -F.unix_micros("played_at")
    user_cutoff = _find_cutoff(listens, user, limit)
    if user_cutoff is None:
        return listens
    user_plays = listens.filter(user == user_cutoff.value)
    time_cutoff = _find_cutoff(user_plays, time_key, user_cutoff.room)

    tiebreakers = map(
        F.asc_nulls_last, ("artist_name", "track_name", "artist_mbid", "track_mbid")
    )
    tied = (
        user_plays.filter(time_key == time_cutoff.value)
        .groupBy(*listens.columns)
        .count()
    )
    remaining = time_cutoff.room - F.col("earlier")
    at_cutoff = (
        with_running_total(tied, list(tiebreakers), F.col("count"), "earlier")
        .filter(remaining > 0)
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("count", remaining)))
        )
    )
    before_cutoff = listens.filter(
        (user < user_cutoff.value)
        | ((user == user_cutoff.value) & (time_key < time_cutoff.value))
    )
    return before_cutoff.unionByName(at_cutoff.select(*listens.columns))


def get_recent_listens(listens: DataFrame, limit: int = HISTORY_PAGE_SIZE) -> DataFrame:
    """Return each user's ``limit`` most recent plays, with their ``position``."""
    columns = ("played_at", "artist_name", "track_name")
    order = [
        F.desc("played_at"),
        F.asc_nulls_last("artist_name"),
        F.asc_nulls_last("track_name"),
    ]
    ranked = top_n_per_group(
        listens.select("userid", *columns), ["userid"], order, limit, "position"
    )
    return ranked.select("userid", "position", *columns)


def compute_delivery_growth(log: DataFrame, delivered_files: DataFrame) -> DataFrame:
    """Count each user's plays before and after adding the rows whose ``file_name`` is in ``delivered_files``."""
    per_file = log.groupBy("userid", "file_name").agg(
        F.count("*").alias("plays"), F.max("played_at").alias("last")
    )
    flagged = lookup_join(
        per_file,
        delivered_files.withColumn("delivered", F.lit(True)),
        ["file_name"],
        "left",
    )
    plays_added = F.sum(F.when(F.col("delivered"), F.col("plays")).otherwise(0))
    return flagged.groupBy("userid").agg(
        (F.sum("plays") - plays_added).alias("plays_before"),
        plays_added.alias("plays_added"),
        F.sum("plays").alias("plays_after"),
        F.max("last").alias("last_listen"),
    )


def _find_cutoff(df: DataFrame, key: Column, limit: int) -> Row | None:
    """Find the first ``key`` whose running row count exceeds ``limit``, or ``None`` if all rows fit.

    The result holds the key's ``value`` and the number of its rows within the limit, ``room``.
    """
    running_counts = with_running_total(
        df.groupBy(key.alias("value")).count(), ["value"], F.col("count"), "earlier"
    )
    return (
        running_counts.withColumn("room", limit - F.col("earlier"))
        .filter("room BETWEEN 0 AND count - 1")
        .first()
    )


def _approx_count_distinct(column: str) -> Column:
    """Estimate the distinct count. Values are hashed first because the sketch skips empty strings like nulls."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_CONFIG_K))
