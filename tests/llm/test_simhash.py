"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from cohorts.llm.byte_index import link_similar_fingerprints
from cohorts.llm.queries import simhash_components
from cohorts.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    write_data_folder,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows, settings, table


def reference_fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def all_pairs_components(fingerprints, max_distance: int) -> dict:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def expected_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    groups = all_pairs_components({fp for _, fp in fingerprints}, 2)
    return [
        (
            doc_id,
            f"{doc_fp:016x}",
            min(
                (n for n, fp in fingerprints if fp in groups[doc_fp] and n is not None),
                default=None,
            ),
        )
        for doc_id, doc_fp in fingerprints
    ]


@pytest.mark.parametrize(
    "max_distance, crowded_bucket", [(0, 512), (1, 4), (2, 512), (2, 4), (3, 4)]
)
def test_index_components_match_brute_force(spark, max_distance, crowded_bucket):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = {fp - (fp >> 63 << 64) for fp in fingerprints}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = rows(
            link_similar_fingerprints(
                table(spark, "fingerprint long", zip(signed)),
                max_distance,
                crowded_bucket,
            )
        )
    assert reference_connected_components(signed, edges) == all_pairs_components(
        signed, max_distance
    )


def test_dense_cluster_edge_count_is_linear_in_size(spark):
    bits = [1, 3, 10, 12, 19, 28, 33, 35, 42, 51, 60, 62]
    fingerprints = [
        sum(1 << bit for i, bit in enumerate(bits) if mask >> i & 1)
        for mask in range(4096)
    ]
    edges = rows(
        link_similar_fingerprints(
            table(spark, "fingerprint long", zip(fingerprints)), 2
        )
    )
    assert len(edges) < 6 * len(fingerprints)
    assert reference_connected_components(fingerprints, edges)[0] == set(fingerprints)


def test_query_matches_reference_on_sample_data(spark, medium_data):
    expected = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(medium_data)]
    )
    assert_rows(simhash_components(spark, medium_data), expected)


def test_groups_edge_case_rows_and_transitive_near_duplicates(
    spark, tmp_path, either_join
):
    tokens = generate_text(9, 1200).split()
    overlapping_docs = [
        (100 + offset, " ".join(tokens[offset : offset + 1000])) for offset in range(60)
    ]
    input_rows = [
        *EDGE_CASE_ROWS,
        *overlapping_docs,
        (20, "Two WORDS"),
        (21, "two\twords\n"),
        (22, "ÉA"),
        (23, "éa"),
    ]
    data_dir = write_data_folder(
        with_conflicting_columns(documents(spark, input_rows)), tmp_path
    )
    assert_rows(simhash_components(spark, data_dir), expected_groups(input_rows))


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[10]])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[i][:2] for i in (2, 3, 4, 7, 8, 9, 10, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(group_near_duplicates(documents(spark, [])))
        == rows(drop_near_duplicates(documents(spark, [])))
        == []
    )
