"""Exact top-k search by integer inner product, for any number of queries and vectors.

Vectors and queries are each hash-partitioned into blocks of bounded size. A task takes one block of each,
searches an ``ImpactIndex`` of the vectors, and returns only k rows per query, which Spark then merges. Neither
side is broadcast, and a query-vector pair is materialized as a row only if it is in its block's top k.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.ranking import top_n_per_group
from cohorts.llm.impact_index import ImpactIndex
from cohorts.workspace import materialize

QUANTIZATION_SCALE = 256
BLOCK_COMPONENTS = 2**22
# Sized so that the scores for one index and one query batch fit in the CPU cache.
INDEX_ROWS = 4096
QUERY_BATCH_SIZE = 256


def quantize(embeddings: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), and materialize ``vec_id`` and ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components are
    clamped to the 64-bit range. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda component: F.abs(component) < math.inf)
    valid = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform(components, lambda component: F.floor(component * scale))
    return materialize(
        valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.max(vector).alias("vector")
        )
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. The vector with the query's own id is excluded, ties are broken
    by the smaller id, and a query with fewer than ``k`` candidates returns them all. Shorter vectors, including
    empty ones, are zero-padded. Scores are clamped to the 64-bit range. If either input is empty, the
    result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    (n_queries, query_dim), (n_vectors, vector_dim) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(vectors)
    dim = max(query_dim, vector_dim, 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(1, math.ceil(n_queries * dim / block_components))
    n_vector_blocks = max(
        1,
        math.ceil(n_vectors * dim / block_components),
        min(parallelism, n_vectors // INDEX_ROWS),
    )

    def search_cell(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        top_k = _search_block(
            *_as_arrays(query_block, dim), *_as_arrays(vector_block, dim), k
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), top_k.T.copy())))

    def replicate_to_cells(
        df: DataFrame,
        n_blocks: int,
        stride: int,
        n_other_blocks: int,
        other_stride: int,
    ) -> DataFrame:
        first_cell = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) * stride
        cells = F.sequence(
            first_cell,
            first_cell + (n_other_blocks - 1) * other_stride,
            F.lit(other_stride).cast("long"),
        )
        return df.select(
            F.explode(cells).alias("cell"),
            F.col("vec_id").alias("id"),
            F.col("vector").alias("values"),
        )

    query_groups = replicate_to_cells(
        queries, n_query_blocks, n_vector_blocks, n_vector_blocks, 1
    ).groupBy("cell")
    vector_groups = replicate_to_cells(
        vectors, n_vector_blocks, 1, n_query_blocks, n_vector_blocks
    ).groupBy("cell")
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search_cell, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
    )


def _as_arrays(block: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = block["values"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return block["id"].to_numpy(), matrix


def _search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the highest-scoring (query id, vector id, score) rows, at most ``k`` per query."""
    top_k = np.empty((0, 3), np.int64)
    for row_slice in _batch_slices(len(vector_ids), INDEX_ROWS):
        index = ImpactIndex(vector_ids[row_slice], vectors[row_slice])
        hits = [
            index.search(query_ids[batch], queries[batch], k)
            for batch in _batch_slices(len(queries), QUERY_BATCH_SIZE)
        ]
        top_k = np.concatenate([top_k, *hits])
        top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
        top_k = top_k[
            np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0]) < k
        ]
    return top_k


def _batch_slices(n_rows: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]
