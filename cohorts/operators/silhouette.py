"""Exact and approximate Euclidean silhouette scores (Rousseeuw, 1987).

Scoring a point requires its distance to every point. Query points (those being scored) and reference points
are split into blocks of bounded size, and each pair of blocks forms a tile. A task holds a query block in memory,
streams the reference block in batches and emits only a sum per query point and cluster, never a row per pair.

Scoring every point is exact and inherently quadratic. Because distances are symmetric, each pair of blocks
is processed once and each distance is added to both points. Scoring a random sample against all points gives
an unbiased estimate whose cost is linear in the number of users.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import create_local_df, get_shuffle_partitions
from cohorts.functions.joins import lookup_join
from cohorts.functions.passes import as_matrix
from cohorts.functions.ranking import uniform

# A query block of this size takes about 70 MB. Shuffle volume is inversely proportional to block size.
MAX_BLOCK = 262_144
MIN_BLOCK = 512
FIRST_SAMPLE = 10_000
TOLERANCE = 0.01
# The tolerance must be at least this many standard errors of the estimate.
STANDARD_ERRORS = 4

# Tiles are processed in square chunks of this side length, which fit in the CPU cache.
_SQUARE = 256
# Up to this block size, computing each distance twice is cheaper than emitting more partial sums.
_SMALL_TRIANGLE = 8 * _SQUARE
_SUMS = (
    "userid string, labeling int, own int, cluster int, total double, members bigint"
)
_SCORES = "labeling string, n_users bigint, n_clusters int, silhouette double"


def compute_exact(
    points: DataFrame, label_columns: Sequence[str] = ("cluster",)
) -> DataFrame:
    """Return one row of ``labeling, n_users, n_clusters, silhouette`` per label column of ``points``."""
    return _compute_silhouette(points, label_columns, tolerance=0, seed=0)


def compute_approximate(
    points: DataFrame,
    seed: int,
    label_columns: Sequence[str] = ("cluster",),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Estimate the result of ``compute_exact`` to within ``tolerance`` by sampling.

    The sample starts at ``FIRST_SAMPLE`` points and grows until the standard error is small enough. The
    final sample size and standard error are logged.
    """
    return _compute_silhouette(points, label_columns, tolerance, seed)


def point_score_sql(intra_cluster_mean: str, nearest_cluster_mean: str) -> str:
    """Build the SQL for a point's silhouette score, which is 0 for a singleton cluster or if both means are 0."""
    return f"coalesce(try_divide({nearest_cluster_mean} - {intra_cluster_mean}, greatest({intra_cluster_mean}, {nearest_cluster_mean})), 0)"


def _compute_silhouette(
    points: DataFrame, label_columns: Sequence[str], tolerance: float, seed: int
) -> DataFrame:
    spark = points.sparkSession
    n_points = points.count()
    if not n_points:
        return create_local_df(
            spark, [(name, 0, 0, None) for name in label_columns], _SCORES
        )

    labeled_points = points.select(
        "userid", "vector", F.array(*label_columns).alias("labels")
    )
    sample_size = min(FIRST_SAMPLE, n_points) if tolerance else n_points
    while True:
        query_points = labeled_points.filter(
            uniform(seed, F.lit("silhouette"), "userid") < sample_size / n_points
        )
        results = _mean_scores(
            _compute_distance_sums(
                query_points,
                sample_size,
                labeled_points,
                n_points,
                both_ways=not tolerance,
            )
        ).collect()
        max_stddev = max(result.deviation for result in results)
        standard_error = max_stddev * math.sqrt(1 / sample_size - 1 / n_points)
        if STANDARD_ERRORS * standard_error <= tolerance:
            break
        required_size = 1 / (
            (tolerance / STANDARD_ERRORS / max_stddev) ** 2 + 1 / n_points
        )
        sample_size = min(math.ceil(1.2 * required_size), n_points)
    logging.getLogger(__name__).info(
        "scored %d of %d users, standard error %.5f",
        results[0].scored,
        n_points,
        standard_error,
    )
    rows = [
        (
            label_columns[result.labeling],
            n_points,
            result.n_clusters,
            result.mean if 1 < result.n_clusters < n_points else None,
        )
        for result in results
    ]
    return create_local_df(spark, rows, _SCORES)


def _compute_distance_sums(
    query_points: DataFrame,
    n_queries: float,
    points: DataFrame,
    n_points: int,
    both_ways: bool,
) -> DataFrame:
    """Sum the distances from each query point to each cluster's members, per block of ``points``.

    When all points are scored, ``both_ways`` uses symmetry to skip half of the tile grid.
    """
    spark = points.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if both_ways:
        blocks, _ = _choose_grid_shape(n_queries, n_points, 2 * cores)
        tiles = _build_triangular_tiles(points, n_points, blocks)
        n_tiles = blocks * (blocks + 1) // 2
        diagonal = {block * (block + 1) // 2 + block for block in range(blocks)}
    else:
        rows, columns = _choose_grid_shape(n_queries, n_points, cores)
        tiles = _build_rectangular_tiles(query_points, points, rows, columns)
        n_tiles = rows * columns
        diagonal = ()
    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce the partitions.
    n_partitions = min(n_tiles, 4 * get_shuffle_partitions(spark))
    tiles = tiles.withColumn("task", (F.col("tile") % n_partitions).cast("int"))
    sorted_tiles = tiles.repartitionById(n_partitions, "task").sortWithinPartitions(
        "tile", F.desc("is_scored")
    )
    return sorted_tiles.mapInArrow(
        partial(_sum_tile_distances, both_ways=both_ways, diagonal=diagonal), _SUMS
    )


def _build_rectangular_tiles(
    query_points: DataFrame, points: DataFrame, rows: int, columns: int
) -> DataFrame:
    """Build one tile for each combination of a ``query_points`` block and a ``points`` block."""
    row_tiles = query_points.selectExpr(
        "*", f"explode(sequence(0, {columns - 1})) AS column"
    ).selectExpr(
        *points.columns,
        "true AS is_scored",
        f"pmod(xxhash64(userid), {rows}) * {columns} + column AS tile",
    )
    column_tiles = points.selectExpr(
        "*", f"explode(sequence(0L, {rows - 1})) AS row"
    ).selectExpr(
        *points.columns,
        "false AS is_scored",
        f"row * {columns} + pmod(xxhash64(userid), {columns}) AS tile",
    )
    return row_tiles.unionByName(column_tiles)


def _build_triangular_tiles(points: DataFrame, n_points: int, blocks: int) -> DataFrame:
    """Build one tile per unordered pair of blocks, plus one diagonal tile per block.

    Points are ordered by cluster and split into evenly sized blocks. A large cluster spans many blocks,
    but each block contains few clusters and so produces few partial sums per point.
    """
    cluster_sizes = points.groupBy("labels").agg(F.count("*").alias("size"))
    cluster_offsets = cluster_sizes.selectExpr(
        "*", "sum(size) OVER (ORDER BY labels) - size AS start"
    )
    replicated_points = lookup_join(points, cluster_offsets, ["labels"]).selectExpr(
        *points.columns,
        f"(start + pmod(xxhash64(userid), size)) * {blocks} DIV {n_points} AS block",
        f"explode(sequence(0L, {blocks - 1})) AS partner",
    )
    tile_id_sql = "greatest(block, partner) * (greatest(block, partner) + 1) DIV 2 + least(block, partner) AS tile"
    return replicated_points.selectExpr(
        *points.columns, "block <= partner AS is_scored", tile_id_sql
    )


def _choose_grid_shape(n_queries: float, n_points: int, cores: int) -> tuple[int, int]:
    """Return the numbers of query and reference blocks, targeting about two or more tiles per core.

    Each side is replicated once per block of the other side, so a small sample is split into few blocks.
    """
    target_tiles = 2 * cores
    balanced_rows = math.sqrt(target_tiles * n_queries / n_points)
    rows = math.ceil(
        max(n_queries / MAX_BLOCK, min(n_queries / MIN_BLOCK, balanced_rows))
    )
    return rows, math.ceil(
        max(n_points / MAX_BLOCK, min(n_points / MIN_BLOCK, target_tiles / rows))
    )


def _mean_scores(sums: DataFrame) -> DataFrame:
    mean_distances = sums.groupBy("labeling", "userid", "own", "cluster").agg(
        F.expr("try_divide(sum(total), sum(members) - int(own = cluster)) AS distance")
    )
    per_point = mean_distances.groupBy("labeling", "userid").agg(
        F.expr("min(distance) FILTER (WHERE own = cluster) AS a"),
        F.expr("min(distance) FILTER (WHERE own != cluster) AS b"),
        F.expr("count(*) AS n_clusters"),
    )
    return per_point.groupBy("labeling").agg(
        F.expr(f"avg({point_score_sql('a', 'b')}) AS mean"),
        F.expr(f"stddev_pop({point_score_sql('a', 'b')}) AS deviation"),
        F.expr("max(n_clusters) AS n_clusters"),
        F.expr("count(*) AS scored"),
    )


def _sum_tile_distances(
    batches: Iterable[pa.RecordBatch],
    both_ways: bool = False,
    diagonal: Collection[int] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield distance sums for a partition's tiles. The input must be sorted by tile, with query points first."""
    query_tile, query_points = None, None
    for (tile, is_scored), block_batches in groupby(
        _split_at_block_boundaries(batches), key=_get_block_key
    ):
        if is_scored:
            query_tile = tile
            query_points = pa.Table.from_batches(block_batches)
            if tile in diagonal:
                yield from _sum_intra_block_distances(query_points)
        elif tile == query_tile:
            yield from _sum_tile(query_points, block_batches, both_ways)


def _split_at_block_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = 2 * batch["tile"].to_numpy() + batch["is_scored"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _get_block_key(part: pa.RecordBatch) -> tuple[int, bool]:
    return part["tile"][0].as_py(), part["is_scored"][0].as_py()


def _sum_intra_block_distances(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield distance sums within a block: first between its halves, then recursively within each half."""
    if len(block) <= _SMALL_TRIANGLE:
        yield from _sum_tile(block, block.to_batches(), both_ways=False)
        return
    first_half = block[: len(block) // 2]
    second_half = block[len(block) // 2 :]
    yield from _sum_tile(first_half, second_half.to_batches(), both_ways=True)
    yield from _sum_intra_block_distances(first_half)
    yield from _sum_intra_block_distances(second_half)


def _sum_tile(
    query_points: pa.Table, reference_batches: Iterable[pa.RecordBatch], both_ways: bool
) -> Iterator[pa.RecordBatch]:
    """Yield distance sums for query points, and reference points if ``both_ways``, loading one reference batch at a time."""
    query_vectors = as_matrix(query_points["vector"])
    totals = defaultdict(float)
    member_counts = Counter()
    query_groups, query_membership = (
        _build_membership_matrix(query_points)
        if both_ways
        else ([], np.zeros((len(query_points), 0), bool))
    )
    query_member_counts = query_membership.sum(axis=0)
    for batch in reference_batches:
        groups, membership = _build_membership_matrix(batch)
        sums, reverse_sums = _sum_distances_by_cluster(
            query_vectors, as_matrix(batch["vector"]), membership, query_membership
        )
        for group, total, size in zip(groups, sums.T, membership.sum(axis=0)):
            totals[group] += total
            member_counts[group] += int(size)
        if both_ways:
            yield from _to_sum_batches(
                pa.Table.from_batches([batch]),
                zip(query_groups, reverse_sums.T, query_member_counts),
            )
    yield from _to_sum_batches(
        query_points,
        ((group, total, member_counts[group]) for group, total in totals.items()),
    )


def _build_membership_matrix(
    points: pa.Table | pa.RecordBatch,
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return the distinct (labeling, cluster) pairs and a boolean membership matrix with one column per pair."""
    labels = as_matrix(points["labels"])
    groups = [
        (index, int(label))
        for index, column in enumerate(labels.T)
        for label in np.unique(column)
    ]
    labeling, cluster = np.array(groups).T
    return groups, labels[:, labeling] == cluster


def _to_sum_batches(
    points: pa.Table, sums: Iterable[tuple[tuple[int, int], np.ndarray, int]]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per cluster, with each point's distance sum and the number of members it covers."""
    user_ids = points["userid"].combine_chunks()
    labels = as_matrix(points["labels"])
    for (labeling, cluster), total, n_members in sums:
        yield pa.record_batch(
            {
                "userid": user_ids,
                "labeling": np.full(len(points), labeling, np.int32),
                "own": labels[:, labeling].astype(np.int32),
                "cluster": np.full(len(points), cluster, np.int32),
                "total": total,
                "members": np.full(len(points), n_members, np.int64),
            }
        )


def _sum_distances_by_cluster(
    queries: np.ndarray,
    references: np.ndarray,
    reference_membership: np.ndarray,
    query_membership: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each query vector's distances to ``references``, per cluster column of ``reference_membership``.

    Also return the sums in the reverse direction, using ``query_membership``, which may have no columns.
    """
    right = np.column_stack(
        [np.ones(len(references)), references, (references**2).sum(axis=1)]
    )
    reference_weights = reference_membership.astype(float, order="C")
    totals = np.zeros((len(queries), reference_membership.shape[1]))
    reverse_totals = np.zeros((len(references), query_membership.shape[1]))
    for rows in _block_slices(len(queries)):
        chunk = queries[rows]
        query_weights = query_membership[rows].astype(float, order="C")
        # One matrix product computes |x|^2 - 2xy + |y|^2. Scaling |x|^2 down slightly makes the rounding error
        # for identical vectors negative, so it is clipped to zero instead of being amplified by the square root.
        left = np.column_stack(
            [(chunk**2).sum(axis=1) * (1 - 1e-14), -2 * chunk, np.ones(len(chunk))]
        )
        for columns in _block_slices(len(references)):
            squared_distances = left @ right[columns].T
            squared_distances[squared_distances < 0] = 0
            distances = np.sqrt(squared_distances, out=squared_distances)
            totals[rows] += distances @ reference_weights[columns]
            if query_weights.size:
                reverse_totals[columns] += distances.T @ query_weights
    return totals, reverse_totals


def _block_slices(size: int) -> list[slice]:
    return [slice(start, start + _SQUARE) for start in range(0, size, _SQUARE)]
