"""Per-segment song aggregates and user cards.

``assignments`` has one row per ``userid`` with its ``kmeans_cluster`` and ``bicluster``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.functions.ranking import collect_smallest_values
from cohorts.operators import songs
from cohorts.operators.behavior import with_behavior_group
from cohorts.operators.matrix import PlayMatrix

# Maps each segmentation model to its label column in ``assignments``.
MODEL_LABEL_COLUMNS = {"clustering": "kmeans_cluster", "biclustering": "bicluster"}
SEGMENT_KEYS = ("model", "segment")

TOP_TRACKS_LIMIT = 120
SEGMENT_MEMBERS_LIMIT = 20


def unpivot_assignments(
    assignments: DataFrame, models: Sequence[str] = tuple(MODEL_LABEL_COLUMNS)
) -> DataFrame:
    """Unpivot assignments into one row of ``userid``, ``model`` and ``segment`` per user and model."""
    unknown_models = set(models) - set(MODEL_LABEL_COLUMNS)
    if unknown_models:
        raise ValueError(
            f"unknown models {sorted(unknown_models)}; use {' or '.join(MODEL_LABEL_COLUMNS)}"
        )
    return assignments.unpivot(
        "userid",
        [F.col(MODEL_LABEL_COLUMNS[model]).alias(model) for model in models],
        *SEGMENT_KEYS,
    )


def aggregate_song_plays(members: DataFrame, listens: DataFrame) -> DataFrame:
    """Count ``plays`` and distinct ``listeners`` per segment and song."""
    user_play_counts = songs.count_song_plays(listens, ["userid"])
    return (
        lookup_join(user_play_counts, members, ["userid"])
        .groupBy(*SEGMENT_KEYS, *songs.SONG_NAME_COLUMNS)
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("listeners"))
    )


def user_cards(assignments: DataFrame, behavior: DataFrame | None) -> DataFrame:
    """Return each assigned user's labels, behavior group and the smallest member IDs of both their segments."""
    cards = with_behavior_group(assignments, behavior)
    member_list_labels = {
        "same_cluster": "kmeans_cluster",
        "same_bicluster": "bicluster",
    }
    for list_column, label_column in member_list_labels.items():
        cards = lookup_join(
            cards,
            collect_smallest_values(
                assignments,
                [label_column],
                "userid",
                SEGMENT_MEMBERS_LIMIT,
                list_column,
            ),
            [label_column],
        )
    return cards.select(
        "userid", *member_list_labels.values(), "behavior_group", *member_list_labels
    )


def find_label_mismatches(
    matrix: PlayMatrix, user_labels: DataFrame, artist_labels: DataFrame
) -> DataFrame:
    """Return users and artists found only in the matrix (``unlabelled``) or only in the labels (``not_in_log``)."""

    def find_unmatched(
        side: str, join_key: str, play_totals: DataFrame, labels: DataFrame
    ) -> DataFrame:
        joined = play_totals.join(
            labels.selectExpr(join_key, "true AS labelled"), join_key, "full"
        )
        return joined.filter("labelled IS NULL OR total_plays IS NULL").selectExpr(
            f"'{side}' AS side",
            f"{join_key} AS name",
            "if(labelled, 'not_in_log', 'unlabelled') AS problem",
            "coalesce(total_plays, 0) AS plays",
        )

    unmatched_users = find_unmatched("user", "userid", matrix.users, user_labels)
    return unmatched_users.unionByName(
        find_unmatched("artist", "artist_name", matrix.artists, artist_labels)
    )
