"""Test jobs on a four-listener dataset against hand-computed expected rows.

            A   B   C   D    cluster   bicluster
    ann     3   .   1   .       0          0
    bob     1   1   .   .       0          0
    cy      .   .   6   2       1          1
    dee     1   .   .   .    no labels

Artists A and B are in bicluster 0 and C is in 1. D has no label. The user eve and the artist E have
labels but no plays.
"""

import pytest

from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.options import Options
from cohorts.plans import accounts, evaluation, recommendations
from tests.support import assert_rows, at, make_listen, write_inputs

PLAYS_BY_USER = {"ann": "AAAC", "bob": "AB", "cy": "CCCCCCDD", "dee": "A"}
UNFILTERED = Options(min_artist_plays=1, min_user_plays=1)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_inputs(
        spark,
        tmp_path_factory.mktemp("world"),
        listens=[
            make_listen(user, artist, "song", second)
            for user in PLAYS_BY_USER
            for second, artist in enumerate(PLAYS_BY_USER[user])
        ],
        profiles=[],
        user_segments=[("ann", 0, 0), ("bob", 0, 0), ("cy", 1, 1), ("eve", 1, 1)],
        artist_segments=[("A", 0), ("B", 0), ("C", 1), ("E", 1)],
        # Cluster assignment depends only on total_plays, with centers at 1 and 6.
        saved_model=[
            (name, 0.0, 1.0, [1.0, 6.0 if name == "total_plays" else 1.0])
            for name in NUMERIC_FEATURES
        ],
        accounts=[("bob's", "bob", False), ("guest", "", True)],
        saved_songs=[("bob's", " a", "SONG", at())],
    )
    return lambda job: job(spark, data_dir, UNFILTERED)


def test_bicluster_blocks(run):
    expected = [(0, 0, 5, 5 / 6, 3 / 4), (0, 1, 1, 1 / 6, 1 / 2), (1, 1, 6, 1.0, 1.0)]
    assert_rows(run(evaluation.bicluster_blocks), expected)


def test_top_artists_count_only_plays_within_bicluster(run):
    assert_rows(
        run(evaluation.bicluster_top_artists),
        [(0, 1, "A", 4), (0, 2, "B", 1), (1, 1, "C", 6)],
    )


def test_artist_discovery_recommends_only_unplayed_artists(run):
    assert_rows(run(recommendations.artist_discovery), [("ann", 1, 0, "B", 1)])


def test_segment_drift(run):
    transitions = [
        ("0", "0", 1, 0.5),
        ("0", "1", 1, 0.5),
        ("1", "1", 1, 0.5),
        ("1", "N/A", 1, 0.5),
        ("N/A", "0", 1, 1.0),
    ]
    assert_rows(run(evaluation.segment_drift), transitions)


def test_label_coverage(run):
    users = [("user", "dee", "unlabelled", 1), ("user", "eve", "not_in_log", 0)]
    artists = [("artist", "D", "unlabelled", 2), ("artist", "E", "not_in_log", 0)]
    assert_rows(run(evaluation.label_coverage), users + artists)


def test_representative_accounts(run):
    # The thresholds are 1.99 and 3.96 for play count, and 0.4975 and 0.99 for artists per play.
    actual = run(accounts.representative_accounts)
    balanced_df = actual.filter("behavior_group LIKE 'Balanced%'").selectExpr(
        "right(account_id, 1)", "source_userid"
    )
    assert_rows(balanced_df, zip("12345", ["ann", "bob", "ann", "bob", "ann"]))
    other_counts_df = (
        actual.filter("behavior_group NOT LIKE 'Balanced%'")
        .groupBy("behavior_group", "source_userid")
        .count()
    )
    assert_rows(
        other_counts_df,
        [("Power Focused", "cy", 5), ("Casual Explorers", "dee", 5), ("Custom", "", 1)],
    )


def test_listening_history(run):
    actual = run(accounts.account_listening_history).drop("behavior_group")
    assert_rows(
        actual,
        [
            ("bob's", "bob", 1, at(1), "B", "song"),
            ("bob's", "bob", 2, at(0), "A", "song"),
        ],
    )


def test_whole_segment_recommendations_exclude_saved_songs(run):
    recommended_songs = [("bob's", 1, "B", "song", 1), ("bob's", 2, "C", "song", 1)]
    expected = [
        (model, *song)
        for model in ("clustering", "biclustering")
        for song in recommended_songs
    ]
    assert_rows(run(recommendations.recommend_from_whole_segment), expected)
