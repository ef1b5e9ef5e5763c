"""Tests for saved-song history: event replay, idempotency, and JSON import/export."""

import json
import random
import shutil
from collections import ChainMap
from dataclasses import replace
from pathlib import Path

import pytest

from cohorts.operators import eviction, history
from cohorts.plans import history as jobs
from cohorts.sources import histories
from cohorts.sources.json_walk import InvalidDocumentError, iter_list_entries
from tests import awkward_data
from tests.brute_force import replay_history_events
from tests.support import assert_rows, at, rows, table, write_inputs

SAVED_LISTS_SCHEMA = "account_id string, position int, artist_name string, track_name string, committed_at timestamp"


def commit(event_id: int, track: str, account: str = "a") -> tuple:
    return event_id, account, "commit", "Artist", track, at(event_id)


def clear(event_id: int, account: str = "a") -> tuple:
    return event_id, account, "clear", None, None, at(event_id)


def tracks(lists_df) -> list[str]:
    return [
        track
        for *_, track in rows(lists_df.select("account_id", "position", "track_name"))
    ]


def test_evicted_song_can_be_saved_again(spark):
    events = [
        commit(event_id, track)
        for event_id, track in enumerate(["x", "y", "X", "z", "X", "z"])
    ]
    lists_df = history.replay(
        table(spark, SAVED_LISTS_SCHEMA, []),
        table(spark, "history_events", events),
        limit=2,
    )
    assert tracks(lists_df) == ["X", "z"]


@pytest.mark.parametrize("chunk_rows", [70, 10_000])
@pytest.mark.parametrize("songs", [6, 40])
def test_replay_matches_sequential_reference(spark, monkeypatch, chunk_rows, songs):
    monkeypatch.setattr(eviction, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(songs)
    initial_rows = [
        (account, index + 1, "A", f"t{index}", at(999))
        for account in ("hot", "b", "idle")
        for index in range(5)
    ]
    events = []
    for event_id in range(400):
        account = rng.choice(["hot"] * 8 + ["b", "c", "d", "", None])
        event_type = "clear" if account != "hot" and rng.random() < 0.05 else "commit"
        artist = rng.choice(["A", "A", " a", "a　", "A", "A", " ", None])
        events.append(
            (
                event_id,
                account,
                event_type,
                artist,
                f"t{rng.randrange(songs)}",
                at(rng.randrange(50)),
            )
        )
    actual_df = history.replay(
        table(spark, SAVED_LISTS_SCHEMA, initial_rows),
        table(spark, "history_events", events + events[::9]),
        limit=5,
    )
    assert_rows(actual_df, replay_history_events(initial_rows, events, limit=5))


def test_merge_truncates_once_and_does_not_reinsert_existing_songs(spark):
    lists_df = table(
        spark,
        SAVED_LISTS_SCHEMA,
        [("a", 1, "Artist", "kept", at()), ("a", 2, "Artist", "cut", at())],
    )
    events = [
        commit(1, "x"),
        commit(2, "y"),
        commit(3, "CUT"),
        commit(4, "X"),
        clear(5),
    ]
    merged_df = history.merge_commits(
        lists_df, table(spark, "history_events", events), limit=3
    )
    actual_rows = rows(merged_df.select("position", "track_name", "is_new"))
    assert actual_rows == [(1, "y", True), (2, "x", True), (3, "kept", False)]


def test_overlapping_batches_apply_each_event_exactly_once(spark, tmp_path, options):
    saved_songs = [("a", "Artist", "old", at()), ("b", "Artist", "other", at())]
    first_batch_dir = write_inputs(
        spark,
        tmp_path / "1",
        saved_songs=saved_songs,
        history_events=[clear(1), commit(2, "x")],
    )
    second_batch_dir = write_inputs(
        spark, tmp_path / "2", history_events=[clear(1), commit(3, "y"), commit(4, " ")]
    )
    assert tracks(jobs.history_replay(spark, first_batch_dir, options)) == [
        "x",
        "other",
    ]
    for job in (
        jobs.history_commit_merge,
        jobs.history_commit_merge,
        jobs.history_clear,
        jobs.history_replay,
    ):
        assert tracks(job(spark, second_batch_dir, options)) == ["y", "x", "other"]
    stored_df = jobs.saved_song_lists(
        spark, first_batch_dir, replace(options, results_dir=options.out_dir)
    )
    assert tracks(stored_df) == ["y", "x", "other"]


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_replay_matches_full_replay(spark, tmp_path, options, seed):
    rng = random.Random(seed)
    saved_songs = [(account, "Artist", "old", at()) for account in "abcdef"]
    events = [
        (
            clear(event_id, account)
            if rng.random() < 0.1
            else commit(event_id, rng.choice(["old", *"vwxyz"]), account)
        )
        for event_id, account in enumerate(rng.choices("aaaabbbcdefgh", k=60))
    ]
    rng.shuffle(events)
    for start in range(0, 60, 20):
        data_dir = write_inputs(
            spark,
            tmp_path / str(start),
            saved_songs=saved_songs,
            history_events=events[start : start + 24],
        )
        actual_df = jobs.history_replay(spark, data_dir, options)
    assert_rows(
        actual_df,
        replay_history_events(
            [(account, 1, *song) for account, *song in saved_songs], events, limit=1000
        ),
    )


def test_merge_is_idempotent_and_later_replay_loses_no_events(
    spark, tmp_path, store, options
):
    events = [commit(1, "cleared"), clear(5), commit(9, "kept")]
    data_dir = write_inputs(
        spark,
        tmp_path,
        saved_songs=[("a", "Artist", "old", at())],
        history_events=events,
    )
    for _ in range(2):
        merged_df = jobs.history_commit_merge(spark, data_dir, options)
        assert rows(merged_df.select("track_name", "is_new")) == [
            ("cleared", True),
            ("kept", True),
            ("old", False),
        ]
    assert tracks(jobs.history_replay(spark, data_dir, options)) == ["kept"]
    assert rows(store.read(jobs.JOURNAL).select("event_id", "track_name")) == [
        (9, "kept"),
        (1, None),
        (5, None),
    ]
    assert store.read(jobs.STARTING_LISTS).isEmpty()


def test_hot_account_chunks_are_replayed_at_most_three_times(spark, monkeypatch):
    original_play = eviction._play
    replayed_chunks = []

    def play_spy(saves, limit):
        replayed_chunks.extend(rows(saves.select("chunk").distinct()))
        return original_play(saves, limit)

    monkeypatch.setattr(eviction, "CHUNK_ROWS", 100)
    monkeypatch.setattr(eviction, "_play", play_spy)
    songs = random.Random(0).choices(
        range(40), [1 / rank for rank in range(1, 41)], k=800
    )
    events = [commit(event_id, str(song)) for event_id, song in enumerate(songs)]
    actual_df = history.replay(
        table(spark, SAVED_LISTS_SCHEMA, []),
        table(spark, "history_events", events),
        limit=25,
    )
    assert_rows(actual_df, replay_history_events([], events, limit=25))
    assert (
        len(set(replayed_chunks)) == 8
        and max(map(replayed_chunks.count, replayed_chunks)) == 3
    )


def test_failed_merge_is_applied_on_retry(spark, tmp_path, store, options, monkeypatch):
    data_dir = write_inputs(
        spark, tmp_path, saved_songs=[], history_events=[commit(1, "x"), commit(2, "")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history, "merge_commits", lambda *_: 1 / 0)
        jobs.history_commit_merge(spark, data_dir, options)
    assert tracks(jobs.history_commit_merge(spark, data_dir, options)) == ["x"]
    assert rows(store.read("rejected_commits").select("event_id", "reason")) == [
        (2, "missing_track")
    ]


def test_export_import_round_trip(spark, tmp_path, store, options, monkeypatch):
    monkeypatch.setattr(histories, "EXPORT_FILE_BYTES", 300)
    data_dir = write_inputs(
        spark, tmp_path, saved_songs=awkward_data.tables()["saved_songs"]
    )
    exported_rows = jobs.history_export(spark, data_dir, options).collect()
    assert any("É" in row.document for row in exported_rows)
    for account, song_count, document in exported_rows:
        fields = [list(song) for song in json.loads(document)[account]]
        assert fields == [["artist_name", "track_name", "committed_at"]] * song_count

    import_dir = shutil.copytree(
        *store.snapshot().folders("history_export"), tmp_path / "history_files"
    )
    documents = [json.loads(path.read_bytes()) for path in import_dir.glob("part-*")]
    assert len(documents) > 1
    assert ChainMap(*documents) == ChainMap(
        *(json.loads(row.document) for row in exported_rows)
    )

    # Add a synthetic truncated JSON file.
    (import_dir / "cut.json").write_text('{"a": [{"artist_name": "lost"}')
    assert_rows(
        jobs.history_import(spark, data_dir, options).drop("file_id"),
        jobs.saved_song_lists(spark, data_dir),
    )
    assert rows(
        store.read("unreadable_history_files").select("file_name", "reason")
    ) == [("cut.json", "invalid_json")]


def test_empty_export_is_valid_json(spark, tmp_path, store, options):
    jobs.history_export(spark, write_inputs(spark, tmp_path, saved_songs=[]), options)
    assert [
        path.read_text()
        for path in Path(*store.snapshot().folders("history_export")).glob("part-*")
    ] == ["{}\n"]


def test_imports_all_records_from_200_mb_file(spark, tmp_path):
    song_json = json.dumps(
        {
            "artist_name": "A" * 1000,
            "track_name": "t" * 1000,
            "committed_at": "2024-01-01T00:00:00",
        }
    )
    (tmp_path / "history_files").mkdir()
    (tmp_path / "history_files" / "all.json").write_text(
        f'{{"hot": [{",".join([song_json] * 100_000)}], "b": [{song_json}]}}'
    )
    imported_df = jobs.history_import(spark, str(tmp_path))
    assert rows(imported_df.groupBy("account_id").count()) == [
        ("b", 1),
        ("hot", 100_000),
    ]


def test_same_filename_in_different_directories_gets_distinct_file_ids(spark, tmp_path):
    for subdir in ("site=0", "site=1", "plain/deeper"):
        (tmp_path / "history_files" / subdir).mkdir(parents=True)
        (tmp_path / "history_files" / subdir / "h.json").write_text(
            '{"a": [{"artist_name": "\\ud800"}]}'
        )
    assert (
        jobs.history_import(spark, str(tmp_path)).select("file_id").distinct().count()
        == 3
    )


# Synthetic documents, each intentionally invalid.
@pytest.mark.parametrize(
    ("body", "reason"),
    [
        *(
            (body, "invalid_json")
            for body in [
                "",
                "{",
                '{"a": [],}',
                '{"a": [1,]}',
                "{1: []}",
                '{"a": NaN}',
                "{} {}",
            ]
        ),
        ("[]", "not_an_object"),
        ('{"a": [], "a": []}', "repeated_key"),
        pytest.param('{"a": ' + "[" * 100_000, "nested_too_deeply", id="deep"),
    ],
)
def test_invalid_document_raises_with_reason(body, reason):
    with pytest.raises(InvalidDocumentError, match=reason):
        list(iter_list_entries(body))


def test_missing_directory_imports_as_empty(spark, tmp_path):
    assert jobs.history_import(spark, str(tmp_path / "absent")).isEmpty()
