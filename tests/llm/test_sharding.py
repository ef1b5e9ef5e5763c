"""Test that shards are balanced, contiguous, deterministic and stratified by source."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohorts.llm.queries import shard_assignments
from cohorts.llm.sharding import plan_shards, shard_documents, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def assert_balanced_and_contiguous(assignments: list, num_shards: int) -> None:
    sizes = [
        sum(row.shard == shard for row in assignments) for shard in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert_rows([(row.shard, row.slot) for row in assignments], expected_slots)


def test_each_shard_and_its_first_half_preserve_source_distribution(spark, either_join):
    sources = ["hot"] * 1201 + ["mid"] * 400 + [None] * 160 + ["rare"] * 33
    assignments = plan_shards(
        documents(spark, [(n, "text", source) for n, source in enumerate(sources)]), 8
    ).collect()
    assert_balanced_and_contiguous(assignments, 8)
    shard_counts = Counter((row.shard, row.source) for row in assignments)
    first_half_counts = Counter(
        (row.shard, row.source) for row in assignments if row.slot < len(sources) / 16
    )
    for source, num_docs in Counter(sources).items():
        assert all(
            abs(shard_counts[shard, source] - num_docs / 8) <= 2 for shard in range(8)
        )
        assert all(
            abs(first_half_counts[shard, source] - num_docs / 16) <= 2
            for shard in range(8)
        )


def test_single_document_sources_are_distributed_across_shards(spark):
    docs = documents(
        spark, [(n, "text", "large" if n % 2 else f"own{n}") for n in range(1600)]
    )
    large_source_counts = Counter(
        row.shard for row in plan_shards(docs, 4).collect() if row.source == "large"
    )
    assert all(160 < large_source_counts[shard] < 240 for shard in range(4))


def test_assignments_depend_on_seed_not_partitioning(spark):
    docs = documents(spark, [(n, "same", f"s{n % 3}") for n in range(90)])

    def get_assignments(df, seed):
        return rows(plan_shards(df, 4, seed).select("doc_id", "shard", "slot"))

    assert (
        get_assignments(docs.coalesce(1), 1)
        == get_assignments(docs.repartition(7), 1)
        != get_assignments(docs, 2)
    )


@pytest.mark.parametrize("shards", [3, 16])
def test_handles_edge_case_rows(spark, shards):
    sharded_rows = shard_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), shards
    ).collect()
    assert_balanced_and_contiguous(sharded_rows, shards)
    assert_rows(
        [(row.doc_id, row.text, row.source, row.lang) for row in sharded_rows],
        EDGE_CASE_ROWS,
    )


def test_handles_empty_input(spark):
    assert rows(shard_documents(documents(spark, []), 4)) == []


def test_writes_documents_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, f"text {n}", f"s{n % 3}") for n in range(40)]),
        str(tmp_path / "shards"),
        4,
    )
    docs_per_file = [
        pq.read_table(path).to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert [[doc["slot"] for doc in docs] for docs in docs_per_file] == [
        list(range(10))
    ] * 4
    assert {doc["text"] for docs in docs_per_file for doc in docs} == {
        f"text {n}" for n in range(40)
    }


def test_query_assigns_all_sample_documents_to_balanced_shards(spark, medium_data):
    assignments = shard_assignments(spark, medium_data).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_rows(medium_data)
    }
    assert_balanced_and_contiguous(assignments, 16)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in assignments], expected)
