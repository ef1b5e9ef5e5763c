"""Test that each pipeline stage's output propagates downstream, using injected documents and edge cases."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from cohorts.llm.queries import read_corpus_table
from cohorts.llm.secret_scan import find_secrets
from cohorts.workspace import materialize, shared_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    write_data_folder,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def test_pipeline_processes_injected_documents_end_to_end(spark, small_data, tmp_path):
    english_texts = [
        doc["text"] for doc in read_sample_rows(small_data) if doc["lang"] == "en"
    ]
    original = " ".join(text[:300] for text in english_texts)
    # This is a fake password used only for testing.
    secret_text = (
        " ".join(text[-200:] for text in english_texts[:9]) + " password: hunter22"
    )
    injected = [
        (1000, original),
        (1001, original),
        (1002, original.upper()),
        (1003, "12 34 !!"),
        (1004, secret_text),
    ]
    docs = read_corpus_table(spark, small_data).unionByName(documents(spark, injected))
    data_dir = write_data_folder(docs, tmp_path)

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    identified, deduped, redacted, mixed = (
        Counter(row.doc_id for row in result.collect()) for result in results[:4]
    )

    assert all(
        result.columns == corpus_pipeline.DOCUMENT_COLUMNS for result in results[:4]
    )
    assert {n for n in identified if n >= 1000} == {1000, 1001, 1002, 1004} and len(
        identified
    ) > 195
    assert (
        {n for n in deduped if n >= 1000} == {1000, 1004}
        and deduped < identified
        and redacted == deduped
    )
    assert results[2].filter("doc_id = 1004").first().text == secret_text.replace(
        "hunter22", "[REDACTED]"
    )
    assert (
        find_secrets(results[3])
        .filter("size(secrets) > 0 OR n_chars != length(text)")
        .isEmpty()
    )
    assert set(mixed) < set(deduped) and set(mixed.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in results[4].filter("piece = 0").collect()) == mixed
    )

    existing_paths = set(Path(shared_folder(spark)).iterdir())
    assert_rows(corpus_pipeline.run(spark, data_dir), results[4])
    assert len(set(Path(shared_folder(spark)).iterdir()) - existing_paths) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, name, stage):
    result = stage(
        spark, with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), ""
    )
    assert name == "packing" or result.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert {None, 2, 6} <= {row.doc_id for row in result.collect()}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_data_folder(documents(spark, []), tmp_path)
            )
        )
        == []
    )
