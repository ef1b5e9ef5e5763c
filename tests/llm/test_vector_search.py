"""Test top-k vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from cohorts.llm.impact_index import ImpactIndex
from cohorts.llm.queries import nearest_vectors
from cohorts.llm.queries_sql import NEAREST_VECTORS_SQL
from cohorts.llm.vector_search import quantize, top_inner_products
from tests.llm.support import (
    write_data_folder,
    query_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows, table

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(
    ids: np.ndarray, vectors: np.ndarray, query_indices: np.ndarray, k: int
) -> list[tuple]:
    top_k = []
    for i in query_indices:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids.tolist(), (vectors @ vectors[i]).tolist())
        )
        top_k += [
            (int(ids[i]), vec_id, -neg_score)
            for neg_score, vec_id in ranked
            if vec_id != ids[i]
        ][:k]
    return top_k


@pytest.mark.parametrize(
    "shape", ["dense", "sparse", "ties", "opposed", "huge", "lopsided", "zero"]
)
def test_index_search_matches_brute_force(shape):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(1500, 24))
    vectors = {
        "dense": normal * 40,
        "sparse": np.abs(normal) * 90 * (rng.random(normal.shape) < 0.1),
        "ties": np.sign(normal[:, :3]),
        "opposed": np.abs(normal) * np.where(np.arange(1500) == 0, -50, 50)[:, None],
        "huge": 2**28 + normal * 3,
        "lopsided": normal * 10 ** rng.uniform(0, 7, (1500, 1)),
        "zero": normal * 0,
    }[shape].astype(np.int64)
    ids = rng.permutation(1500)
    query_indices = np.arange(40)
    actual = ImpactIndex(ids, vectors).search(
        ids[query_indices], vectors[query_indices], 5
    )
    assert list(map(tuple, actual.tolist())) == brute_force_top_k(
        ids, vectors, query_indices, 5
    )


def test_index_prunes_most_candidates_before_rescoring():
    vectors = (np.random.default_rng(1).normal(size=(4096, 64)) * 32).astype(np.int64)
    candidates_by_query = ImpactIndex(np.arange(4096), vectors).possible_members(
        np.arange(30), vectors[:30], 5
    )
    assert max(len(candidates) for _, candidates in candidates_by_query) < 0.05 * len(
        vectors
    )


@pytest.mark.parametrize("block_components", [500, 2**22])
def test_result_is_independent_of_block_size(spark, block_components):
    vectors = np.random.default_rng(2).integers(-9, 9, (5000, 4))
    vectors[::3] = vectors[0]
    quantized_df = quantize(table(spark, SCHEMA, enumerate((vectors / 256).tolist())))
    result_df = top_inner_products(
        quantized_df.filter("vec_id % 25 = 0"), quantized_df, 3, block_components
    )
    expected = brute_force_top_k(np.arange(5000), vectors, np.arange(0, 5000, 25), 3)
    assert [
        (query_id, vec_id, score) for query_id, _, vec_id, score in rows(result_df)
    ] == expected


def test_handles_edge_case_rows_and_skips_invalid_vectors(spark, tmp_path):
    valid = [
        (0, [1.0, 0.5]),
        (1, [-0.001, 0.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 1.0, 9.0]),
    ]
    invalid = [
        (50, None),
        (100, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    data_dir = write_data_folder(
        with_conflicting_columns(table(spark, SCHEMA, valid + invalid)),
        tmp_path,
        "embeddings",
    )
    assert rows(nearest_vectors(spark, data_dir)) == [
        (0, 1, 2, 32768),
        (0, 2, 4, 32768),
        (0, 3, 3, 0),
        (0, 4, 1, -256),
    ]


def test_large_magnitude_vectors_are_ranked_with_scores_clamped_to_int64(
    spark, tmp_path
):
    input_rows = [
        (0, [2.0**30, 0.0]),
        (1, [1.0, 1e30]),
        (2, [1e30, 0.0]),
        (3, [-1e30, 0.0]),
        (4, [0.5, 0.0]),
    ]
    result_df = nearest_vectors(
        spark,
        write_data_folder(table(spark, SCHEMA, input_rows), tmp_path, "embeddings"),
    )
    assert rows(result_df) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**46),
        (0, 3, 4, 2**45),
        (0, 4, 3, 1 - 2**63),
    ]


@pytest.mark.parametrize("given", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, given):
    assert (
        rows(
            nearest_vectors(
                spark,
                write_data_folder(table(spark, SCHEMA, given), tmp_path, "embeddings"),
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_rows(
        nearest_vectors(spark, medium_data),
        query_sample_table(medium_data, "embeddings", NEAREST_VECTORS_SQL),
    )
