"""Tests for the table store: atomic commits, file formats and read/write round trips."""

from pathlib import Path

import pytest

from cohorts import cli
from cohorts.sources.artifacts import load_artifacts
from tests.support import assert_rows, at, rows, table


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_table_round_trip_preserves_values(spark, store, file_format):
    names = [
        None,
        "",
        " padded ",
        'a "quote',
        "com,ma",
        "two\nlines",
        "back\\slash",
        "None",
        "\\N",
        "#1",
        "🎵",
        "cr\r",
    ]
    input_rows = [
        (name, at(i + 0.25), i / 3 if i % 2 else None) for i, name in enumerate(names)
    ]
    store.put(
        "things",
        table(spark, "name string, time timestamp, share double", input_rows),
        file_format,
    )
    assert_rows(store.read("things"), input_rows, tolerance=0)


def test_transactions_replace_and_append(spark, store):
    for i in range(6):
        with store.transaction() as txn:
            txn.replace("last", spark.range(i, i + 1))
            txn.append("all", spark.range(i, i + 1))
        assert rows(store.read("last")) == [(i,)]
    assert store.read("all").count() == 6


def test_failed_transaction_rolls_back(spark, store):
    store.put("first", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.replace("first", spark.range(5))
        txn.replace("second", spark.range(5))
        raise KeyboardInterrupt
    assert store.read("first").count() == 1
    assert "second" not in store.snapshot()


def test_snapshot_is_isolated_from_later_writes(spark, store):
    store.put("numbers", spark.range(1))
    snapshot = store.snapshot()
    store.put("numbers", spark.range(5))
    assert snapshot.read("numbers").count() == 1


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace("numbers", spark.range(5))
        store.put("numbers", spark.range(1))
    assert store.read("numbers").count() == 1


def test_single_partition_can_be_read_directly(spark, store):
    written_df = store.put(
        "numbers", spark.range(6).selectExpr("int(id % 2) AS odd", "id"), by=["odd"]
    )
    (folder,) = store.snapshot().folders("numbers")
    assert written_df.columns == ["odd", "id"]
    assert rows(spark.read.parquet(str(Path(folder, "odd=1")))) == [(1,), (3,), (5,)]


def test_superseded_parts_are_listed_but_not_deleted(spark, store, capsys):
    store.put("numbers", spark.range(1))
    old_snapshot = store.snapshot()
    store.put("numbers", spark.range(5))
    Path(store.path, "numbers", "notes").mkdir()
    cli.main(["superseded_parts", "--out", store.path])
    assert capsys.readouterr().out.split() == old_snapshot.folders("numbers")
    assert old_snapshot.read("numbers").count() == 1


def test_missing_tables(store):
    with pytest.raises(FileNotFoundError, match="no table absent"):
        store.read("absent")
    assert [artifact.count() for artifact in load_artifacts(store).values()] == [0] * 6
