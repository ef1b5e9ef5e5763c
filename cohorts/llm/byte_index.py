"""Find near-duplicate 64-bit fingerprints using an inverted index on (position, byte) and a count filter.

Fingerprints within Hamming distance d have at least 8 - d matching bytes. Scanning the posting lists
counts the matching bytes of each pair; pairs that reach the threshold are verified by exact distance.

A single index would have only 2,048 posting lists, each a fixed share of the corpus, so the number of
pairs would grow quadratically. The index is therefore partitioned. Near-duplicates share at least 4 - d
of their four two-byte blocks. Each choice of 4 - d blocks is a blocking scheme (``route``), fingerprints
that match on those blocks form a bucket, and a bucket indexes the remaining 2d positions. A hot bucket is
split again by each choice of d of those positions, which limits it to 256 ** d fingerprints.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join

FINGERPRINT_BYTES = 8
HOT_BUCKET_THRESHOLD = 512
PAIR_COUNT_BATCH_SIZE = 2**21


def link_similar_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting exactly the distinct fingerprints that are transitively near-duplicates.

    Each bucket emits a spanning forest instead of all its pairs, so the edge count is linear in the input.
    ``hot_bucket_threshold`` affects only how the work is distributed, never the connected components.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(f"max_distance must be from 0 to 3, not {max_distance}")
    indexed_positions = [
        [2 * block + offset for block in blocks for offset in (0, 1)]
        for blocks in combinations(range(4), max_distance)
    ]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for route_ids, bucket_ids, fingerprints in _rebatch_by_bucket(batches):
            positions = np.array(indexed_positions, np.int64)[route_ids]
            roots = np.arange(len(fingerprints))
            for left, right, match_counts in _count_shared_postings(
                bucket_ids, fingerprints[:, None] >> 8 * positions & 0xFF
            ):
                is_candidate = (
                    FINGERPRINT_BYTES - positions.shape[1] + match_counts
                    >= FINGERPRINT_BYTES - max_distance
                )
                left = left[is_candidate]
                right = right[is_candidate]
                is_similar = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                roots = _union_sets(roots, left[is_similar], right[is_similar])
            has_edge = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[roots][has_edge], "b": fingerprints[has_edge]}
            )

    buckets_df = _assign_buckets(
        fingerprints_df, indexed_positions, max_distance, hot_bucket_threshold
    ).repartition("route", "bucket")
    return buckets_df.sortWithinPartitions("route", "bucket", "fingerprint").mapInArrow(
        build_edges, "a long, b long"
    )


def _assign_buckets(
    fingerprints_df: DataFrame,
    indexed_positions: list[list[int]],
    max_distance: int,
    hot_bucket_threshold: int,
) -> DataFrame:
    """Return ``route``, ``bucket`` and ``fingerprint``, where route r indexes the bytes at ``indexed_positions[r]``."""
    masks = F.array(
        *(
            F.lit(_mask_excluding_bytes(positions)).cast("long")
            for positions in indexed_positions
        )
    )
    sub_bucket_masks = F.array(
        *(
            F.array(
                *(
                    F.lit(_mask_excluding_bytes(excluded)).cast("long")
                    for excluded in combinations(positions, max_distance)
                )
            )
            for positions in indexed_positions
        )
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )

    buckets_df = fingerprints_df.select(
        "fingerprint", F.posexplode(masks).alias("route", "mask")
    ).select("*", bucket)
    hot_buckets_df = (
        buckets_df.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > hot_bucket_threshold)
    )
    row_masks = F.when(F.col("crowd").isNull(), F.array("mask")).otherwise(
        sub_bucket_masks[F.col("route")]
    )
    split_df = lookup_join(buckets_df, hot_buckets_df, ["bucket"], "left").withColumn(
        "mask", F.explode(row_masks)
    )
    return split_df.select("route", bucket, "fingerprint")


def _mask_excluding_bytes(positions: Iterable[int]) -> int:
    """Return a signed 64-bit mask that selects all bytes except those at ``positions``."""
    return int.from_bytes(
        bytes(
            0 if position in positions else 0xFF
            for position in range(FINGERPRINT_BYTES)
        ),
        "little",
        signed=True,
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, yielding route IDs, zero-based bucket IDs and fingerprints."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([column.to_numpy() for column in batch.columns])]
        )
        bucket_ids = np.diff(buffer[:2], prepend=buffer[:2, :1]).any(axis=0).cumsum()
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield buffer[0, :last_bucket_start], bucket_ids[:last_bucket_start], buffer[
            2, :last_bucket_start
        ]
        buffer = buffer[:, last_bucket_start:]
    yield buffer[0], np.zeros_like(buffer[0]), buffer[2]


def _count_shared_postings(
    bucket_ids: np.ndarray, indexed_bytes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that share posting lists, with the number shared, in batches of bounded size."""
    num_rows, num_positions = indexed_bytes.shape
    terms = (
        bucket_ids[:, None] * FINGERPRINT_BYTES + np.arange(num_positions)
    ) * 256 + indexed_bytes
    order = np.argsort(terms, axis=None, kind="stable")
    postings = order // max(num_positions, 1)

    # Posting lists are sorted by row, so a row's candidates are the entries after its own in each list.
    candidate_starts = np.argsort(order).reshape(terms.shape) + 1
    candidate_counts = (
        np.searchsorted(terms.ravel()[order], terms, side="right") - candidate_starts
    )
    pairs_per_row = candidate_counts.sum(axis=1)
    for probe_rows in np.split(
        np.arange(num_rows),
        np.flatnonzero(np.diff(pairs_per_row.cumsum() // PAIR_COUNT_BATCH_SIZE)) + 1,
    ):
        starts = candidate_starts[probe_rows].ravel()
        counts = candidate_counts[probe_rows].ravel()
        offsets = np.arange(counts.sum()) + np.repeat(
            starts - counts.cumsum() + counts, counts
        )
        pair_ids, match_counts = np.unique(
            np.repeat(probe_rows, pairs_per_row[probe_rows]) * num_rows
            + postings[offsets],
            return_counts=True,
        )
        yield *np.divmod(pair_ids, max(num_rows, 1)), match_counts


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each row pair using union-find. ``roots`` maps each row to the lowest row index in its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
