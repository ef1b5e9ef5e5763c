"""Plan which piece lengths are packed into the same sequence, using only the length histogram.

Pieces of equal length are interchangeable, so a plan is a list of patterns, each used many times. Its
size and cost depend on the sequence capacity and not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import count
from math import comb
from typing import NamedTuple

import numpy as np

MAX_FILL_PIECES = 3


class PackingPattern(NamedTuple):
    """A sequence layout with ``lengths[n]`` pieces of length n, repeated ``sequences`` times."""

    lengths: Counter[int]
    sequences: int


class SumIndex:
    """Counts of unassigned pieces, with lookup tables of the sums reachable with one, two or three of their lengths.

    ``ways[n][total]`` counts the ordered choices of n available lengths that sum to ``total``, so a single
    lookup detects a gap that cannot be filled. The tables are updated as lengths are exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.stock = np.zeros(capacity + 1, np.int64)
        self.stock[list(counts)] = list(counts.values())
        self.ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_FILL_PIECES):
            self.ways.append(np.convolve(self.ways[-1], self.stock > 0)[: capacity + 1])

    def complete(
        self, selected: Counter[int], gap: int, num_pieces: int
    ) -> Counter[int] | None:
        """Return ``selected`` plus exactly ``num_pieces`` available pieces that sum to ``gap``, or None if impossible."""
        if not self.ways[num_pieces][gap]:
            return None
        if not num_pieces:
            return selected
        lengths = np.flatnonzero(
            (self.stock[: gap + 1] > 0) & (self.ways[num_pieces - 1][gap::-1] > 0)
        )
        # Try the most even splits first to save the short pieces, which are needed to fill the last gaps.
        for length in map(int, lengths[lengths * num_pieces <= gap][::-1]):
            if self.stock[length] > selected[length]:
                if combination := self.complete(
                    selected + Counter([length]), gap - length, num_pieces - 1
                ):
                    return combination
        return None

    def consume(self, lengths: Counter[int]) -> PackingPattern:
        """Allocate the combination as many times as the remaining pieces allow, and return the resulting pattern."""
        num_sequences = int(
            min(
                self.stock[length] // num_pieces
                for length, num_pieces in lengths.items()
            )
        )
        for length, num_pieces in lengths.items():
            self.stock[length] -= num_pieces * num_sequences
            if not self.stock[length]:
                self._withdraw(length)
        return PackingPattern(lengths, num_sequences)

    def _withdraw(self, length: int) -> None:
        """Subtract the choices that include ``length`` from the lookup tables, using the binomial theorem."""
        for num_pieces, ways in enumerate(self.ways):
            for multiplicity in range(1, num_pieces + 1):
                tail = ways[multiplicity * length :]
                tail -= (
                    comb(num_pieces, multiplicity)
                    * self.ways[num_pieces - multiplicity][: len(tail)]
                )


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[n]`` pieces of each length n into few sequences of ``capacity``.

    In descending order of length, the gap left by a piece is filled exactly: first with zero or one extra
    piece, which never increases the sequence count, then with pairs and triples. The remaining pieces are
    packed with best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"the lengths of pieces must be from 1 to {capacity}")
    index = SumIndex(counts, capacity)
    exact_fills = [
        fill
        for num_pieces in range(MAX_FILL_PIECES + 1)
        for fill in _find_exact_fills(index, capacity, num_pieces)
    ]
    remaining_counts = {
        length: num_pieces
        for length, num_pieces in enumerate(index.stock.tolist())
        if num_pieces
    }
    return exact_fills + _best_fit_decreasing(remaining_counts, capacity)


def _find_exact_fills(
    index: SumIndex, capacity: int, num_pieces: int
) -> Iterator[PackingPattern]:
    """Yield patterns in which ``num_pieces`` pieces exactly fill the gap left by an initial piece.

    When ``num_pieces`` is ``MAX_FILL_PIECES``, a short initial length is repeated several times.
    """
    for length in range(capacity, 0, -1):
        copies = max(1, capacity // length - 2) if num_pieces == MAX_FILL_PIECES else 1
        initial = Counter({length: copies})
        gap = capacity - copies * length
        while index.stock[length] >= copies and (
            combination := index.complete(initial, gap, num_pieces)
        ):
            yield index.consume(combination)


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, filling sequences with identical contents as a batch."""
    by_gap: list[tuple[int, int, PackingPattern]] = []
    tiebreaker = count()
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect_left(by_gap, (length,))
            is_new = best_fit_idx == len(by_gap)
            gap, _, (contents, num_available) = (
                (capacity, 0, (Counter(), remaining))
                if is_new
                else by_gap.pop(best_fit_idx)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_available, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                by_gap,
                (
                    gap - per_sequence * length,
                    next(tiebreaker),
                    PackingPattern(
                        contents + Counter({length: per_sequence}), num_filled
                    ),
                ),
            )
            if not is_new and num_filled < num_available:
                insort(
                    by_gap,
                    (
                        gap,
                        next(tiebreaker),
                        PackingPattern(contents, num_available - num_filled),
                    ),
                )
    return [pattern for _, _, pattern in by_gap]
