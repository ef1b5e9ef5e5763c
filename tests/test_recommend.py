"""Tests for recommendations, search and the app's pages, using inputs small enough to verify by hand."""

import random
from collections import Counter

import pytest

from cohorts.operators import history, holdout, search, segments
from cohorts.operators.peers import PeerCharts
from cohorts.operators.recommend import Recommender
from cohorts.options import Options
from cohorts.plans import accounts, recommendations
from tests.support import assert_rows, at, make_listen, rows, table, write_inputs


def recommender(spark, listens, saved_songs, limit):
    saved_lists = history.saved_lists(
        table(spark, "saved_songs", [("a", *song, at()) for song in saved_songs])
    )
    return Recommender(
        table(spark, "accounts", [("a", "me", False)]),
        table(spark, "listens", listens),
        saved_lists,
        limit,
    )


def test_recommendations_follow_tier_order_and_exclude_saved_and_duplicate_songs(spark):
    listens = [make_listen("me", "Own", "saved", 9)] * 400 + [
        make_listen("me", "Old", "favourite"),
        make_listen("peer", "Peer", "pick"),
    ]
    listens += (
        [make_listen("x", "PEER", "PICK")] * 9
        + [make_listen("x", "Hit", "single")] * 5
        + [make_listen("x", "Cover", "uptown")]
    )
    assignments = table(
        spark, "user_segments", [("me", 0, 0), ("peer", 0, 1), ("x", 1, 1)]
    )
    actual = recommender(spark, listens, [(" OWN", "Saved")], limit=9).from_peers(
        assignments, ["clustering"]
    )
    assert [row[2:] for row in rows(actual)] == [
        (1, "Peer", "pick", 0),
        (2, "Old", "favourite", 1),
        (3, "Cover", "uptown", 2),
        (4, "Hit", "single", 3),
    ]


@pytest.mark.parametrize(("listener", "tier"), [("me", 1), ("stranger", 2)])
def test_recommends_lower_ranked_songs_when_top_songs_are_all_saved(
    spark, listener, tier
):
    listens = [
        make_listen(listener, artist, f"{i:04d}")
        for i in range(1030)
        for artist in ("A", "a")
    ]
    actual = recommender(
        spark, listens, [("a", f"{i:04d}") for i in range(1000)], limit=20
    ).from_history()
    assert rows(actual) == [
        ("a", rank, "A", str(999 + rank), tier) for rank in range(1, 21)
    ]


def test_skips_remaining_saved_artists_once_one_fills_the_limit(spark, either_join):
    track_counts = {"A": 2, "B": 3, "C": 9}
    listens = [
        make_listen("x", artist, str(i))
        for artist, count in track_counts.items()
        for i in range(count)
    ]
    engine = recommender(
        spark, listens, [(artist, "0") for artist in track_counts], limit=2
    )
    assert rows(
        engine._saved_artists(engine._accounts).select("offers.song.artist_name")
    ) == [(["A"],), (["B", "B"],)]
    assert rows(engine.from_history()) == [("a", 1, "A", "1", 2), ("a", 2, "B", "1", 2)]


def test_fallbacks_apply_independently_per_model(spark):
    listens = [
        make_listen("me", "A", "own"),
        make_listen("peer", "B", "peer"),
        *[make_listen("x", "C", "hit")] * 2,
    ]
    assignments = table(spark, "user_segments", [("me", 0, 0), ("peer", 0, 1)])
    actual = recommender(spark, listens, [], limit=2).from_peers(
        assignments, list(segments.MODEL_LABEL_COLUMNS)
    )
    assert rows(actual.select("model", "rank", "track_name", "tier")) == [
        ("biclustering", 1, "own", 0),
        ("biclustering", 2, "hit", 3),
        ("clustering", 1, "own", 0),
        ("clustering", 2, "peer", 0),
    ]


@pytest.mark.parametrize("columns", [None, "userid string, kmeans_cluster int"])
def test_missing_or_invalid_assignments_use_fallbacks(spark, tmp_path, columns):
    data_dir = write_inputs(
        spark,
        tmp_path,
        listens=[make_listen("me", "A")],
        accounts=[("a", "me", False)],
        saved_songs=[],
    )
    if columns:
        table(spark, columns, [("me", 0)]).write.parquet(
            f"{data_dir}/user_segments.parquet"
        )
    assert rows(recommendations.recommend_by_cluster(spark, data_dir)) == [
        ("a", 1, "A", "track", 1)
    ]
    assert rows(accounts.user_directory(spark, data_dir)) == [
        (1, "me", "user_segments" if columns else "listens")
    ]


@pytest.mark.parametrize("limit", [1, 4, 50])
def test_peer_charts_match_brute_force(spark, limit):
    rng = random.Random(limit)
    groups = [[f"{size:02d}-{i:02d}" for i in range(size)] for size in (1, 7, 8, 12)]
    user_tracks = {
        user: rng.choices("abcdefghijkl", k=rng.randrange(6))
        for group in groups
        for user in group
    }
    expected = []
    for group in groups:
        for user in group:
            peers = [user, *(other for other in group if other != user)][:8]
            top_tracks = Counter(
                sorted(track for peer in peers for track in user_tracks[peer])
            ).most_common(limit)
            expected += [
                ("model", user, rank, "A", *song)
                for rank, song in enumerate(top_tracks, start=1)
            ]

    members = [(user, "model", len(group)) for group in groups for user in group]
    listens = table(
        spark,
        "listens",
        [
            make_listen(user, "A", track)
            for user in user_tracks
            for track in user_tracks[user]
        ],
    )
    charts = PeerCharts(
        table(spark, "userid string, model string, segment int", members),
        listens,
        limit=limit,
    )
    assert_rows(charts.rows(), expected)


def test_hit_rates_deduplicate_holdout_songs_and_exclude_accounts_without_saves(spark):
    recommended_rows = [
        ("model", account, "A", track)
        for account in ("hit", "miss", "idle")
        for track in "xy"
    ]
    commits = [
        ("hit", " a", "X"),
        ("hit", "A", "x"),
        ("miss", "A", "z"),
        ("idle", "A", " "),
    ]
    events = [
        (event_id, account, "commit", *song, at())
        for event_id, (account, *song) in enumerate(commits)
    ]
    recommended = table(
        spark,
        "model string, account_id string, artist_name string, track_name string",
        recommended_rows,
    )
    assert rows(
        holdout.compute_hit_rates(recommended, table(spark, "history_events", events))
    ) == [("model", 2, 1, 0.5, 0.25)]


def test_unknown_model_raises(spark):
    with pytest.raises(ValueError, match="unknown models"):
        segments.unpivot_assignments(table(spark, "user_segments", []), ["astrology"])


def test_user_cards_handle_missing_behavior_table(spark, tmp_path, store):
    store.put("assignments", table(spark, "user_segments", [("u", 1, 2)]), "csv")
    cards = accounts.user_cards(spark, str(tmp_path), Options(results_dir=store.path))
    assert rows(cards) == [("u", 1, 2, "N/A", ["u"], ["u"])]


@pytest.mark.parametrize("limit", [1, 3, 7])
def test_search_applies_exact_limit_with_ties_and_duplicates(spark, either_join, limit):
    songs = [
        (artist, track)
        for artist in ("Ab", "b", "c", None)
        for track in ("B", "x", None)
    ]
    listens = [
        make_listen(user, *song, seconds=(i * step) % 3)
        for i, song in enumerate(songs)
        for user, step in zip("uuv", (1, 1, 2))
    ]
    sorted_listens = sorted(
        listens,
        key=lambda row: (-row[1].timestamp(), row[3] or "~", row[5] or "~", row[0]),
    )
    terms = ["", "b", "ab", "bx", "absent"]

    def find_matches(term):
        return [
            row
            for row in sorted_listens
            if term in f"{row[3] or ''}|{row[5] or ''}".lower()
        ]

    expected = [
        (term, position, row[0], row[1], row[3], row[5])
        for term in terms
        for position, row in enumerate(find_matches(term)[:limit], start=1)
    ]
    actual = search.find_latest_matches(
        table(spark, "listens", listens), table(spark, "term string", zip(terms)), limit
    )
    assert_rows(actual, expected)
