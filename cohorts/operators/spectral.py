"""Spectral co-clustering of users and artists (Dhillon, 2001).

Let W be the play matrix with each entry divided by the square root of its row and column totals.
Its leading singular vectors embed users and artists in a shared space, where k-means clusters them
jointly. The first singular vector is trivial (the square root of the totals) and is skipped.

The vectors are computed with a restarted block Krylov method and stored as DataFrames. Multiplying
by W takes a join and an aggregation. The entries are partitioned once per direction, with skewed
user and artist keys salted, so each multiplication shuffles only vectors and their partial sums.
Only the Gram matrix of a few dozen vectors is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.functions.joins import lookup_join
from cohorts.functions.passes import sum_batches
from cohorts.functions.ranking import uniform
from cohorts.functions.threads import run_concurrently
from cohorts.functions.vectors import dot, with_nearest_center
from cohorts.operators import kmeans
from cohorts.operators.matrix import PlayMatrix
from cohorts.workspace import materialize

# Maximum norm of the residual W^T u - s v for a singular triplet (s, u, v).
TOLERANCE = 1e-3
# Check convergence after these numbers of multiplications by W^T W. Restart after the last check.
CONVERGENCE_CHECK_DEPTHS = (7, 9)
MAX_RESTARTS = 40
OVERSAMPLING_VECTORS = 2
MIN_CELLS_PER_TASK = 50_000
# Also bounds each task's join hash table, which holds one vector per node in its partition.
MAX_CELLS_PER_TASK = 1_000_000
# Directions whose squared norm relative to the basis vectors is below this are treated as rounding error.
_EPSILON = 1e-12


class _RitzApproximation(NamedTuple):
    """Rayleigh-Ritz result. Each column of ``mixes`` holds the basis coefficients of one Ritz vector."""

    values: np.ndarray
    mixes: np.ndarray
    residuals: np.ndarray


class CoclusterModel(NamedTuple):
    """Fitted co-clustering model with a ``bicluster`` label for each ``userid`` and ``artist_name``."""

    users: DataFrame
    artists: DataFrame

    def both_sides(self) -> DataFrame:
        """Union the user and artist labels into one DataFrame of ``side``, ``name`` and ``bicluster``."""
        users = self.users.selectExpr("'user' AS side", "userid AS name", "bicluster")
        return users.union(
            self.artists.selectExpr("'artist'", "artist_name", "bicluster")
        )


def cocluster(matrix: PlayMatrix, n_clusters: int, seed: int) -> CoclusterModel:
    """Cluster users and artists jointly into ``n_clusters`` biclusters."""
    dimensions = max(1, math.ceil(math.log2(n_clusters)))
    embeddings = materialize(embed(matrix, dimensions, seed, min_users=n_clusters))
    clustering = kmeans.fit(
        embeddings.selectExpr("concat(side, ':', name) AS id", "vector"),
        n_clusters,
        seed,
        key="id",
    )
    labeled = with_nearest_center(embeddings, clustering.centers)
    return CoclusterModel(
        labeled.filter("side = 'user'").selectExpr(
            "name AS userid", "cluster AS bicluster"
        ),
        labeled.filter("side = 'artist'").selectExpr(
            "name AS artist_name", "cluster AS bicluster"
        ),
    )


def embed(
    matrix: PlayMatrix, dimensions: int, seed: int, min_users: int = 0
) -> DataFrame:
    """Return ``side``, ``name``, ``total_plays`` and the spectral embedding ``vector`` of each user and artist."""
    spark = matrix.cells.sparkSession
    n_cells = matrix.cells.count()
    # Each task shuffles one partial sum per target node, so use only as many tasks as memory and cores require.
    cores = spark.sparkContext.defaultParallelism
    tasks = max(
        1,
        math.ceil(n_cells / MAX_CELLS_PER_TASK),
        min(cores, n_cells // MIN_CELLS_PER_TASK),
    )
    (users, n_users), (artists, n_artists) = run_concurrently(
        spark,
        lambda: _index_nodes(matrix.users, "userid", n_cells / tasks),
        lambda: _index_nodes(matrix.artists, "artist_name", n_cells / tasks),
    )
    required_users = max(min_users, dimensions + 1)
    if n_users < required_users or n_artists <= dimensions:
        raise ValueError(
            f"co-clustering needs at least {required_users} users and {dimensions + 1} artists, "
            f"but there are {n_users} and {n_artists}"
        )

    with _cache_directed_edges(matrix, users, artists, tasks) as (to_users, to_artists):
        singular_values, right_vectors = _compute_right_singular_vectors(
            to_users, to_artists, artists, dimensions, seed
        )
        left_vectors = materialize(_multiply(to_users, right_vectors, dimensions))
    nodes_by_side = {
        "user": _normalize_left_vectors(
            users.join(left_vectors.drop("salts"), "node"), singular_values, seed
        ),
        "artist": artists.join(right_vectors.drop("salts"), "node"),
    }
    coordinates = ", ".join(
        f"vector[{axis}] / sqrt(total_plays)" for axis in range(dimensions)
    )
    return union_by_name(
        nodes.selectExpr(
            f"'{side}' AS side",
            "name",
            "total_plays",
            f"array({coordinates}) AS vector",
        )
        for side, nodes in nodes_by_side.items()
    )


def _index_nodes(
    marginals: DataFrame, key_column: str, cells_per_task: float
) -> tuple[DataFrame, int]:
    """Assign node IDs to users or artists and count them. ``salts`` is each node's number of salt buckets."""
    nodes = materialize(
        marginals.select(
            F.col(key_column).alias("name"),
            "total_plays",
            F.monotonically_increasing_id().alias("node"),
            F.ceil(F.col("degree") / cells_per_task).cast("int").alias("salts"),
        )
    )
    return nodes, nodes.count()


@contextmanager
def _cache_directed_edges(
    matrix: PlayMatrix, users: DataFrame, artists: DataFrame, tasks: int
) -> Iterator[list[DataFrame]]:
    """Yield W as two cached edge lists, artist-to-user and user-to-artist, and unpersist them on exit."""
    cells = matrix.cells
    for side, join_key, nodes in (
        ("user", "userid", users),
        ("artist", "artist_name", artists),
    ):
        node_lookup = nodes.selectExpr(
            f"name AS {join_key}",
            f"node AS {side}_node",
            f"salts AS {side}_salts",
            f"total_plays AS {side}_plays",
        )
        cells = lookup_join(cells, node_lookup, [join_key], source=matrix.cells)
    weight_expr = "play_count / sqrt(double(user_plays) * artist_plays) AS weight"
    cells = materialize(
        cells.selectExpr(
            "user_node", "user_salts", "artist_node", "artist_salts", weight_expr
        )
    )

    def persist_edges(source: str, target: str) -> DataFrame:
        edges = cells.selectExpr(
            f"{source}_node AS node",
            f"pmod(hash({target}_node), {source}_salts) AS salt",
            f"{target}_node AS target",
            f"{target}_salts AS target_salts",
            "weight",
        )
        return edges.repartition(tasks, "node", "salt").persist()

    edge_dfs = [persist_edges("artist", "user"), persist_edges("user", "artist")]
    try:
        run_concurrently(cells.sparkSession, *(edges.count for edges in edge_dfs))
        yield edge_dfs
    finally:
        for edges in edge_dfs:
            edges.unpersist()


def _multiply(edges: DataFrame, block: DataFrame, block_size: int) -> DataFrame:
    """Multiply the sparse matrix ``edges`` by ``block``, using the first ``block_size`` entries of each ``vector``."""
    salted_block = block.selectExpr(
        "node", "vector", "explode(sequence(0, salts - 1)) AS salt"
    )
    weighted_sums = ", ".join(
        f"sum(weight * vector[{axis}])" for axis in range(block_size)
    )
    return (
        edges.join(salted_block.hint("shuffle_hash"), ["node", "salt"])
        .groupBy("target", "target_salts")
        .agg(F.expr(f"array({weighted_sums})"))
        .toDF("node", "salts", "vector")
    )


def _compute_right_singular_vectors(
    to_users: DataFrame,
    to_artists: DataFrame,
    artists: DataFrame,
    n_components: int,
    seed: int,
) -> tuple[np.ndarray, DataFrame]:
    """Compute the top ``n_components`` non-trivial singular values and their right (artist) singular vectors."""
    block_size = n_components + OVERSAMPLING_VECTORS
    block = artists.select(
        "node", "salts", F.array(*_random_entries(block_size, seed)).alias("vector")
    )
    for _ in range(MAX_RESTARTS):
        krylov_blocks = [
            artists.selectExpr("node", "salts", "array(sqrt(total_plays)) AS vector"),
            block,
        ]
        for depth in range(1, max(CONVERGENCE_CHECK_DEPTHS) + 1):
            krylov_blocks.append(
                materialize(
                    _multiply(
                        to_artists,
                        _multiply(to_users, krylov_blocks[-1], block_size),
                        block_size,
                    )
                )
            )
            if depth not in CONVERGENCE_CHECK_DEPTHS:
                continue
            basis = materialize(_concat_blocks(krylov_blocks))
            ritz = _rayleigh_ritz(_compute_gram_matrix(basis), block_size)
            block = basis.withColumn("vector", F.array(*map(dot, ritz.mixes.T)))
            if (
                ritz.residuals[:n_components]
                <= TOLERANCE * np.maximum(ritz.values[:n_components], TOLERANCE)
            ).all():
                return ritz.values[:n_components], block
        block_size = len(ritz.values)
    raise RuntimeError(
        f"the singular vectors did not converge in {MAX_RESTARTS} restarts"
    )


def _rayleigh_ritz(gram: np.ndarray, block_size: int) -> _RitzApproximation:
    """Approximate the leading eigenvectors of A = W^T W in the Krylov subspace spanned by X, AX, A^2 X, etc.

    ``gram`` is the Gram matrix of the trivial singular vector followed by those blocks. Since A maps
    each block to the next, it is also sufficient to project A onto the subspace.
    """
    n_vectors = len(gram)
    norms = np.sqrt(gram.diagonal()[1 : n_vectors - block_size])
    deflation = np.eye(n_vectors) - np.outer(np.eye(n_vectors)[0], gram[0] / gram[0, 0])
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    basis = deflation[:, 1 : n_vectors - block_size] * scale
    image = deflation[:, 1 + block_size :] * scale

    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis.T @ gram @ basis)
    whitening = gram_eigvecs[:, gram_eigvals > _EPSILON] / np.sqrt(
        gram_eigvals[gram_eigvals > _EPSILON]
    )
    basis = basis @ whitening
    image = image @ whitening

    projected = basis.T @ gram @ image
    eigvals, eigvecs = np.linalg.eigh((projected + projected.T) / 2)
    eigvals = eigvals[::-1][:block_size]
    eigvecs = eigvecs[:, ::-1][:, :block_size]
    eigvecs = eigvecs * np.where(gram[1] @ basis @ eigvecs < 0, -1, 1)
    residuals = image @ eigvecs - basis @ eigvecs * eigvals
    residual_norms = np.sqrt(np.einsum("ij,ij->j", residuals, gram @ residuals).clip(0))
    return _RitzApproximation(np.sqrt(eigvals.clip(0)), basis @ eigvecs, residual_norms)


def _normalize_left_vectors(
    users: DataFrame, singular_values: np.ndarray, seed: int
) -> DataFrame:
    """Scale each W v to unit norm. If it is near zero, use a random unit vector orthogonal to the others."""
    zero_mask = singular_values < TOLERANCE**2
    entries = [
        random_entry if is_zero else F.col("vector")[axis] / float(value)
        for axis, (value, is_zero, random_entry) in enumerate(
            zip(singular_values, zero_mask, _random_entries(len(singular_values), seed))
        )
    ]
    if singular_values.min() >= TOLERANCE:
        return users.withColumn("vector", F.array(*entries))
    raw_basis = users.withColumn("vector", F.array(F.sqrt("total_plays"), *entries))
    gram_schmidt = np.linalg.inv(np.linalg.cholesky(_compute_gram_matrix(raw_basis)))
    return raw_basis.withColumn("vector", F.array(*map(dot, gram_schmidt[1:])))


def _random_entries(block_size: int, seed: int) -> list[Column]:
    return [
        (uniform(seed, F.lit(axis), "name") - 0.5) * F.sqrt("total_plays")
        for axis in range(block_size)
    ]


def _concat_blocks(blocks: Sequence[DataFrame]) -> DataFrame:
    """Concatenate each node's vectors in block order."""
    indexed_blocks = union_by_name(
        block.withColumn("place", F.lit(index)) for index, block in enumerate(blocks)
    )
    return indexed_blocks.groupBy("node", "salts").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(place, vector))).vector) AS vector"
        )
    )


def _compute_gram_matrix(block: DataFrame) -> np.ndarray:
    flat_gram = sum_batches(block, lambda vectors: vectors.T @ vectors)
    return flat_gram.reshape(math.isqrt(len(flat_gram)), -1)
