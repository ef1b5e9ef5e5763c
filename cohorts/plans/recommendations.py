"""Jobs that rank, search and recommend songs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.functions.threads import run_concurrently
from cohorts.operators import holdout, peers, search, segments, songs
from cohorts.options import DEFAULTS, Options
from cohorts.plans.scorecard import Scorecard
from cohorts.plans.study import Study

POPULAR_TRACKS = 100


def song_search(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run all song searches in one batch, returning the 300 most recent matching plays per search term."""
    study = Study(spark, data_dir, options)
    return search.find_latest_matches(
        study.listens, search.extract_search_terms(study.table("app_requests"))
    )


def popular_tracks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the 100 most played songs overall, the final fallback for recommendations."""
    return songs.rank_top_songs(
        songs.count_song_plays(Study(spark, data_dir, options).listens), POPULAR_TRACKS
    )


def user_top_tracks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List each user's 20 most played songs."""
    play_counts = songs.count_song_plays(
        Study(spark, data_dir, options).listens, per=["userid"]
    )
    return songs.rank_top_songs(play_counts, options.recommendations, per=["userid"])


def saved_artist_tracks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the 20 most played songs matching each saved artist, using the artist name as a search term."""
    study = Study(spark, data_dir, options)
    artists = study.saved_lists.selectExpr("lower(artist_name) AS term")
    matches = songs.match_search_terms(
        songs.count_song_plays(study.listens), artists
    ).withColumnRenamed("term", "saved_artist")
    return songs.rank_top_songs(matches, options.recommendations, per=["saved_artist"])


def segment_peers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """For each user and model, list the eight peers whose plays are used for recommendations."""
    return peers.list_peers(
        segments.unpivot_assignments(
            Study(spark, data_dir, options).table("user_segments")
        )
    )


def peer_top_tracks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """For each user and model, list the top 120 songs in their peers' recent plays."""
    study = Study(spark, data_dir, options)
    return peers.PeerCharts(
        segments.unpivot_assignments(study.user_labels()), study.listens
    ).rows()


def segment_top_tracks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """For each model and segment, list the 120 most played songs across all of the segment's users."""
    study = Study(spark, data_dir, options)
    play_counts = segments.aggregate_song_plays(
        segments.unpivot_assignments(study.user_labels()), study.listens
    )
    return songs.rank_top_songs(
        play_counts, segments.TOP_TRACKS_LIMIT, per=segments.SEGMENT_KEYS
    )


def recommend_from_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish 20 unsaved songs per account from its user's top tracks, then saved artists, then popular songs."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        return txn.replace("history_recommendations", study.recommender.from_history())


def recommend_by_cluster(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish 20 unsaved songs per account from peers in its user's cluster, with fallbacks."""
    return _recommend_by_peers(Study(spark, data_dir, options), "clustering")


def recommend_by_bicluster(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish 20 unsaved songs per account from peers in its user's bicluster, with fallbacks."""
    return _recommend_by_peers(Study(spark, data_dir, options), "biclustering")


def recommend_from_whole_segment(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish 20 unsaved songs per account and model from all plays in its user's segment."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        recommendations = study.recommender.from_whole_segments(study.user_labels())
        return txn.replace("segment_recommendations", recommendations)


def artist_discovery(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Recommend the ten most played artists in each user's bicluster that the user has never played."""
    return Scorecard(Study(spark, data_dir, options)).biclusters.unplayed_artists(
        options.top_artists
    )


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compare the hit rates of both segmentations and the history-only baseline on songs that accounts later saved.

    The commits in ``history_events`` are the holdout set, so they must not have been applied to the saved songs.
    """
    study = Study(spark, data_dir, options)
    recommendations = run_concurrently(
        spark,
        lambda: study.recommender.from_peers(
            study.user_labels(), list(segments.MODEL_LABEL_COLUMNS)
        ),
        lambda: study.recommender.from_history().withColumn("model", F.lit("history")),
    )
    return holdout.compute_hit_rates(
        union_by_name(recommendations), study.table("history_events")
    )


def _recommend_by_peers(study: Study, model_name: str) -> DataFrame:
    """Publish peer recommendations. Missing or incomplete assignments are treated as empty, so only fallbacks apply."""
    with study.publishing() as txn:
        recommendations = study.recommender.from_peers(
            study.user_labels(model_name, optional=True), [model_name]
        )
        return txn.replace(
            f"{model_name}_recommendations", recommendations.drop("model")
        )
