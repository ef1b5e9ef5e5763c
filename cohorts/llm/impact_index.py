"""An impact-ordered index over a block of integer vectors, searched score-at-a-time (Anh and Moffat 2006).

A posting records that a row has a nonzero component in some dimension, and its impact is that component
quantized to a few significant bits. Postings with the same dimension and impact form a segment. A search
accumulates segments in descending order of impact, and terminates early once the score bounds leave only
a few top-k candidates. Those are rescored exactly, so quantization and early termination never change
the result.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

IMPACT_BITS = 4
MAX_SCORE = 2**63 - 1
# A search terminates once at most this many candidates remain per requested result.
RESCORES_PER_RESULT = 32


class _Segment(NamedTuple):
    dimension: int
    impact: float
    rows: np.ndarray


class _Tier(NamedTuple):
    """The segments with impacts in one power-of-two range, and each row's residual norm after they are scored."""

    segments: list[_Segment]
    remainder: np.ndarray


class ImpactIndex:
    """An index over the rows of the integer matrix ``vectors``, identified by unique ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        self._ids = ids
        self._vectors = vectors
        self._longest = norms.max()
        mantissa, exponent = np.frexp(vectors)
        impacts = np.ldexp(np.round(mantissa * 2**IMPACT_BITS), exponent - IMPACT_BITS)
        # Scores are summed in single precision; adding the worst-case error to the residual keeps the bounds valid.
        rounding_error = 2 * (vectors.shape[1] + 8) * np.finfo(np.float32).eps * norms

        self._tiers = []
        for bits, segments in groupby(
            _build_segments(impacts),
            lambda segment: int(abs(segment.impact)).bit_length(),
        ):
            residuals = vectors - np.where(
                np.abs(impacts) >= 2 ** (bits - 1), impacts, 0
            )
            self._tiers.append(
                _Tier(
                    list(segments),
                    (np.linalg.norm(residuals, axis=1) + rounding_error).astype(
                        np.float32
                    ),
                )
            )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return (query id, id, score) rows for each query's top ``k``, excluding itself. Ties go to the smaller id."""
        # Scores that might overflow 64 bits have no usable bounds. Substituting a zero query disables pruning.
        may_overflow = np.linalg.norm(queries, axis=1) * self._longest >= MAX_SCORE / 2
        results = {}
        for query_idx, rows in self.possible_members(
            query_ids, np.where(may_overflow[:, None], 0, queries), k
        ):
            scores = self._vectors[rows] @ queries[query_idx].astype(
                object if may_overflow[query_idx] else np.int64
            )
            scores = scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
            top_k = np.lexsort((self._ids[rows], -scores))[:k]
            results[query_idx] = np.stack(
                [
                    np.full(len(top_k), query_ids[query_idx]),
                    self._ids[rows[top_k]],
                    scores[top_k],
                ],
                axis=1,
            )
        return np.concatenate([results[query_idx] for query_idx in range(len(queries))])

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index in the batch and the candidate rows for its top ``k``.

        By the Cauchy-Schwarz inequality, the unscored residual changes a score by at most the query norm times
        the row's residual norm. A row is pruned when ``k`` other rows have lower bounds above its upper bound.
        """
        active = np.arange(len(queries))
        weights, query_norms = queries.T.astype(np.float32), np.linalg.norm(
            queries, axis=1
        ).astype(np.float32)
        is_candidate = self._ids[:, None] != query_ids
        scores = np.where(is_candidate, np.float32(0), np.float32(-np.inf))
        kth_idx = max(len(scores) - k, 0)

        for segments, residual_norms in self._tiers:
            for dimension, impact, rows in segments:
                scores[rows] += impact * weights[dimension]
            error_bound = residual_norms[:, None] * query_norms[active]
            is_candidate &= (
                scores + error_bound
                >= np.partition(scores - error_bound, kth_idx, axis=0)[kth_idx]
            )

            is_active = is_candidate.sum(axis=0) > RESCORES_PER_RESULT * k
            yield from zip(
                active[~is_active], map(np.flatnonzero, is_candidate.T[~is_active])
            )
            if not is_active.any():
                return
            active = active[is_active]
            scores, weights, is_candidate = (
                matrix.compress(is_active, axis=1)
                for matrix in (scores, weights, is_candidate)
            )
        yield from zip(active, map(np.flatnonzero, is_candidate.T))


def _build_segments(impacts: np.ndarray) -> Iterator[_Segment]:
    """Group the postings of an impact matrix into segments, in descending order of absolute impact."""
    rows, dimensions = np.nonzero(impacts)
    values = impacts[rows, dimensions]
    order = np.lexsort((dimensions, values, -np.abs(values)))
    rows = rows[order]
    dimensions = dimensions[order]
    values = values[order]
    starts = np.flatnonzero(
        (np.diff(values, prepend=0) != 0) | (np.diff(dimensions, prepend=0) != 0)
    )
    return map(
        _Segment,
        dimensions[starts].tolist(),
        values[starts].tolist(),
        np.split(rows, starts[1:]),
    )
