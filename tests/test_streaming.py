"""Verify that streaming results match the batch jobs regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohorts import cli
from cohorts.operators import features, tallies
from cohorts.operators import history as lists
from cohorts.operators.scaling import ClusterModel, Scaler
from cohorts.options import Options
from cohorts.plans import history as history_jobs
from cohorts.plans import streams
from cohorts.session import CLUSTER_SETTINGS
from cohorts.sources.files import Folder
from cohorts.streaming import batches, centers, history, plays
from cohorts.streaming.batches import run_available_now
from tests.support import (
    assert_rows,
    at,
    make_listen,
    rows,
    settings,
    table,
    write_inputs,
)
from tests.test_history import clear, commit, tracks

DELIVERIES = [
    [
        make_listen("u", "A", "x", 500),
        make_listen("u", "A", "x", 500),
        make_listen("v", "B"),
        make_listen("u", None),
    ],
    [make_listen("u", "A", "y", -(10**8)), make_listen("u", "B", "x")],
    [make_listen("v", "B", None, 7), make_listen("w", "C")],
]


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(batches, "PARTS_PER_TIER", 2)


def write_delivery(spark, input_dir: str, schema: str, records: list[tuple]) -> None:
    table(spark, schema, records).write.mode("append").parquet(input_dir)


def run_with_simulated_crash(writer, published: bool) -> None:
    """Run a stream that fails just before or after committing a micro-batch, so Spark replays it on restart."""
    original_create = Folder.create

    def failing_create(*args):
        if published:
            original_create(*args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Folder, "create", failing_create)
        run_available_now(writer)


@pytest.mark.parametrize("published", [False, True])
def test_files_are_ingested_exactly_once_after_crash(
    spark, tmp_path, inbox, store, options, published
):
    for name in "abc":
        # Synthetic records; the last line is intentionally malformed.
        Path(inbox, f"{name}.tsv").write_bytes(
            f"{name}\t2024-01-01T00:00:00Z\r\n".encode() * 2 + b"\nbad\n"
        )
    run_with_simulated_crash(
        streams.stream_listen_ingest(
            spark, str(tmp_path), inbox, options, maxFilesPerTrigger=1
        ),
        published,
    )
    run_available_now(
        streams.stream_listen_ingest(
            spark, str(tmp_path), inbox, options, maxFilesPerTrigger=1
        )
    )
    assert rows(store.read("listens").select("userid", "played_at")) == [
        (name, at()) for name in "aabbcc"
    ]
    rejected_df = store.read("rejected_listen_lines").select("file_name", "reason")
    assert rows(rejected_df) == [(f"{name}.tsv", "bad_timestamp") for name in "abc"]


@pytest.mark.parametrize("published", [False, True])
def test_late_and_repeated_plays_are_each_counted_exactly_once(
    spark, tmp_path, inbox, store, options, published
):
    assert plays.read_current_play_counts(store).isEmpty()
    for batch in DELIVERIES:
        write_delivery(spark, inbox, "listens", batch)
        if batch is DELIVERIES[1]:
            run_with_simulated_crash(
                streams.stream_play_counts(spark, str(tmp_path), inbox, options),
                published,
            )
        run_available_now(
            streams.stream_play_counts(spark, str(tmp_path), inbox, options)
        )
    expected = [
        ("u", "A", 3, at(500)),
        ("u", "B", 1, at()),
        ("v", "B", 2, at(7)),
        ("w", "C", 1, at()),
    ]
    assert rows(plays.read_current_play_counts(store)) == expected


def test_play_counts_resume_from_state_store_with_cluster_settings(
    spark, tmp_path, inbox, store, options
):
    with settings(spark, CLUSTER_SETTINGS):
        for _ in range(2):
            write_delivery(spark, inbox, "listens", [make_listen("u", "A")])
            run_available_now(
                streams.stream_play_counts(spark, str(tmp_path), inbox, options)
            )
    assert rows(plays.read_current_play_counts(store)) == [("u", "A", 2, at())]


def test_features_match_batch_job_after_each_micro_batch(
    spark, tmp_path, inbox, store, options
):
    thresholds = Options(min_artist_plays=3, min_user_plays=2)
    ingested_rows = []
    for batch in DELIVERIES:
        write_delivery(spark, inbox, "listens", batch)
        run_available_now(
            streams.stream_listening_features(spark, str(tmp_path), inbox, options)
        )
        ingested_rows += batch
        name_counts = tallies.aggregate_by_name(
            tallies.from_listens(table(spark, "listens", ingested_rows)), 3
        )
        expected = features.listening_features(name_counts, 2)
        assert_rows(plays.read_current_features(store, thresholds), expected)
    assert rows(expected.select("userid", "total_plays")) == [("u", 4), ("v", 2)]


@pytest.mark.parametrize(("tracks", "stored"), [(90, 100), (10, 10)])
def test_micro_batch_is_preaggregated_only_with_many_duplicate_keys(
    spark, tmp_path, inbox, store, options, tracks, stored
):
    write_delivery(
        spark,
        inbox,
        "listens",
        [make_listen("u", "A", str(i % tracks), i) for i in range(100)],
    )
    run_available_now(
        streams.stream_listening_features(spark, str(tmp_path), inbox, options)
    )
    assert store.read(plays.TALLIES).count() == stored
    actual = plays.read_current_features(store).select(
        "total_plays", "unique_tracks", "first_listen", "last_listen"
    )
    assert rows(actual) == [(100, tracks, at(), at(99))]


def test_history_applies_events_in_event_time_order(
    spark, tmp_path, inbox, store, options
):
    data_dir = write_inputs(
        spark,
        tmp_path,
        saved_songs=[(account, "Artist", f"old {account}", at()) for account in "abc"],
    )
    steps = [
        (
            [commit(2, "early"), commit(8, "after")],
            ["after", "early", "old a", "old b", "old c"],
        ),
        ([clear(5), clear(6, "b")], ["after", "old c"]),
        (
            [commit(3, "too late"), commit(8, "after"), commit(7, "between"), clear(5)],
            ["after", "between", "old c"],
        ),
    ]
    for batch, expected in steps:
        write_delivery(spark, inbox, "history_events", batch)
        checkpoints_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
        run_available_now(
            streams.stream_history_events(spark, data_dir, inbox, options)
        )
        assert (
            set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
            == checkpoints_before
        )
        assert tracks(history.read_current_lists(store)) == expected
    assert (
        tracks(
            history_jobs.saved_song_lists(
                spark, data_dir, Options(results_dir=store.path)
            )
        )
        == expected
    )


def test_compaction_removes_cleared_songs_from_active_parts(
    spark, tmp_path, inbox, store, options
):
    def read_active_parts() -> str:
        superseded = store.superseded_parts()
        files = [
            file
            for file in Path(store.path).rglob("*.parquet")
            if str(file.parent) not in superseded
        ]
        return str([pq.read_table(file).to_pylist() for file in files])

    data_dir = write_inputs(
        spark,
        tmp_path,
        saved_songs=[("a", "Artist", "erased", at()), ("b", "Artist", "old", at())],
    )
    write_delivery(
        spark,
        inbox,
        "history_events",
        [commit(2, "erased too"), clear(5), commit(8, "after")],
    )
    run_available_now(streams.stream_history_events(spark, data_dir, inbox, options))
    assert "erased" in read_active_parts()

    cli.main(["compact_history", "--out", store.path])
    assert "erased" not in read_active_parts()
    assert tracks(history.read_current_lists(store)) == ["after", "old"]

    write_delivery(
        spark,
        inbox,
        "history_events",
        [commit(3, "too late"), commit(7, "between"), commit(9, "new", "b")],
    )
    run_available_now(streams.stream_history_events(spark, data_dir, inbox, options))
    assert tracks(history.read_current_lists(store)) == [
        "after",
        "between",
        "new",
        "old",
    ]


def test_compaction_requires_history_stream_output(store):
    with pytest.raises(FileNotFoundError, match=history.INITIAL_LISTS):
        history.compact_history(store)
    assert not Path(store.path).exists()


def test_centers_are_running_means_and_replay_is_idempotent(spark, inbox, store):
    model = ClusterModel(
        Scaler(("x",), (10.0,), (2.0,)), np.array([[0.0], [10.0], [99.0]])
    )
    schema = "userid string, x double"

    def make_writer():
        return centers.follow_centers(
            spark.readStream.schema(schema).parquet(inbox), model, store
        )

    write_delivery(spark, inbox, schema, [("a", 16.0), ("tied", 20.0), ("c", 34.0)])
    run_with_simulated_crash(make_writer(), published=True)
    write_delivery(spark, inbox, schema, [("nearer to the moved centre", 24.0)])
    run_available_now(make_writer())
    run_available_now(make_writer())
    assert_rows(
        centers.read_current_centers(store),
        [(0, "x", 5.0, 3), (1, "x", 12.0, 1), (2, "x", 99.0, 0)],
    )


def test_replays_old_events_only_for_accounts_with_late_events(
    spark, tmp_path, inbox, options, monkeypatch
):
    data_dir = write_inputs(spark, tmp_path, saved_songs=[])
    original_replay = lists.replay
    replayed_ids = []

    def spy_replay(initial_lists, events):
        replayed_ids.append(
            [event_id for (event_id,) in rows(events.select("event_id"))]
        )
        return original_replay(initial_lists, events)

    monkeypatch.setattr(lists, "replay", spy_replay)
    for event_ids in [(2, 3), (4, 5), (6, 1)]:
        write_delivery(
            spark,
            inbox,
            "history_events",
            [commit(n, f"song {n}", account) for n, account in zip(event_ids, "ab")],
        )
        run_available_now(
            streams.stream_history_events(spark, data_dir, inbox, options)
        )
    assert replayed_ids == [[2, 3], [4, 5], [1, 3, 5, 6]]


def test_parts_are_compacted_in_tiers(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "PARTS_PER_TIER", 3)
    for i in range(14):
        with store.transaction() as txn:
            batches.append_changes(txn, "numbers", spark.range(i, i + 1))
    parts = [
        rows(spark.read.parquet(folder))
        for folder in store.snapshot().folders("numbers")
    ]
    assert list(map(len, parts)) == [9, 3, 1, 1]
    assert sum(parts, []) == [(i,) for i in range(14)]


def test_ingests_files_from_subdirectories(spark, tmp_path, inbox, store, options):
    for subdir in ("day=1", "other"):
        Path(inbox, subdir).mkdir()
        Path(inbox, subdir, "plays.tsv").write_text("u\t2024-01-01T00:00:00Z\n")
    run_available_now(
        streams.stream_listen_ingest(spark, str(tmp_path), inbox, options)
    )
    assert rows(store.read("listens").select("file_name")) == [
        ("day=1/plays.tsv",),
        ("other/plays.tsv",),
    ]
