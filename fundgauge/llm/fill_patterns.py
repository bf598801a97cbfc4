"""Compute bin-packing patterns for fixed-length sequences from a histogram of piece lengths.

The histogram has at most one entry per possible length, and each pattern is repeated as often as
the counts allow. Runtime and output size therefore depend on sequence length, not corpus size.

A greedy exact fill can be suboptimal: it may consume short pieces that several other sequences
need. Fills are therefore made in rounds, and a round is accepted only if it does not increase the
total sequence count, including the sequences needed for the remaining pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

ROUNDS = 64


class PackingPattern(NamedTuple):
    """The piece ``lengths`` packed into one sequence, and how many ``sequences`` use that layout."""

    lengths: tuple[int, ...]
    sequences: int


class SumIndex:
    """Count the ways to form each sum from one, two or three of the available lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        singles = (self.counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def take(self, length: int, num_pieces: int) -> None:
        """Consume ``num_pieces`` of ``length``, removing its sums from the index once none remain."""
        self.counts[length] -= num_pieces
        if self.counts[length]:
            return
        singles, pairs, triples = self._ways.values()
        end = len(singles) - length
        # Subtract each sum once, split by whether this length first occurs as term 1, 2 or 3.
        old_singles = singles[:end].copy()
        old_pairs = pairs[:end].copy()
        singles[length] = 0
        pairs[length:] -= old_singles
        triples[length:] -= old_pairs + pairs[:end]
        pairs[length:] -= singles[:end]
        triples[length:] -= pairs[:end]

    def complement(self, gap: int, reserved: Counter) -> Counter | None:
        """Return the fewest unreserved pieces (up to three) that fill ``gap`` exactly, or None."""
        if gap == 0:
            return Counter()
        for num_terms in self._ways:
            for lengths in map(Counter, self._sums(gap, num_terms, gap)):
                if all(
                    self.counts[length] >= count + reserved[length]
                    for length, count in lengths.items()
                ):
                    return lengths
        return None

    def _sums(
        self, total: int, num_terms: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield tuples of lengths, in descending order, that sum to ``total``.

        The most balanced tuples come first, to conserve short pieces.
        """
        if not self._ways[num_terms][total]:
            return
        if num_terms == 1:
            yield (total,)
            return
        first_terms = np.arange(-(-total // num_terms), min(max_length, total) + 1)
        is_feasible = (self._ways[1][first_terms] > 0) & (
            self._ways[num_terms - 1][total - first_terms] > 0
        )
        for first_term in first_terms[is_feasible].tolist():
            for other_terms in self._sums(
                total - first_term, num_terms - 1, first_term
            ):
                yield first_term, *other_terms


def build_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack every piece exactly once, using exact fills first and best fit for the remainder.

    The result never needs more sequences than :func:`best_fit_decreasing` alone. All fills are
    first tried in a single round, since some only help in combination. Smaller rounds are also
    tried unless that already reaches the lower bound on the sequence count.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    single_round = _pack_in_rounds(Counter(histogram), capacity, 1)
    if sequence_count(single_round) == -(-total_tokens // capacity):
        return single_round
    return min(
        single_round,
        _pack_in_rounds(Counter(histogram), capacity, ROUNDS),
        key=sequence_count,
    )


def sequence_count(patterns: Iterable[PackingPattern]) -> int:
    """Return the total number of sequences the patterns produce."""
    return sum(pattern.sequences for pattern in patterns)


def _pack_in_rounds(
    remaining: Counter, capacity: int, num_rounds: int
) -> list[PackingPattern]:
    exact_fills = []
    residual = best_fit_decreasing(remaining, capacity)
    for seed_lengths in batched(
        sorted(remaining, reverse=True), len(remaining) // num_rounds + 1
    ):
        fills, next_remaining = _find_exact_fills(remaining, seed_lengths, capacity)
        next_residual = (
            best_fit_decreasing(next_remaining, capacity) if fills else residual
        )
        if sequence_count(fills + next_residual) <= sequence_count(residual):
            exact_fills = exact_fills + fills
            remaining = next_remaining
            residual = next_residual
    return exact_fills + residual


def _find_exact_fills(
    histogram: Counter, seed_lengths: Sequence[int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Return exact fills whose longest piece is in ``seed_lengths``, and the remaining pieces."""
    index = SumIndex(
        {
            length: histogram[length]
            for length in histogram
            if length <= seed_lengths[0]
        },
        capacity,
    )
    patterns, remaining = [], histogram.copy()
    for seed_length in seed_lengths:
        while index.counts[seed_length]:
            fill = _find_exact_fill(index, seed_length, capacity)
            if fill is None:
                index.take(seed_length, index.counts[seed_length])
                break
            num_sequences = int(
                min(index.counts[length] // count for length, count in fill.items())
            )
            for length, count in fill.items():
                index.take(length, count * num_sequences)
                remaining[length] -= count * num_sequences
            patterns.append(PackingPattern(tuple(fill.elements()), num_sequences))
    return patterns, +remaining


def _find_exact_fill(
    index: SumIndex, seed_length: int, capacity: int
) -> Counter | None:
    """Find an exact fill that includes a piece of ``seed_length``, or return None.

    While the gap has no exact complement, greedily add the longest available piece that fits.
    """
    fill = Counter([seed_length])
    gap = capacity - seed_length
    while (complement := index.complement(gap, fill)) is None:
        candidates = np.flatnonzero(index.counts[: gap + 1])[::-1].tolist()
        length = next(
            (
                candidate
                for candidate in candidates
                if index.counts[candidate] > fill[candidate]
            ),
            None,
        )
        if length is None:
            return None
        fill[length] += 1
        gap -= length
    return fill + complement


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    patterns_by_gap = {capacity: [PackingPattern((), sum(histogram.values()))]}
    gaps = [capacity]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap_index = bisect_left(gaps, length)
            gap = gaps[gap_index]
            lengths, num_sequences = patterns_by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            if num_filled < num_sequences:
                patterns_by_gap[gap].append(
                    PackingPattern(lengths, num_sequences - num_filled)
                )
            elif not patterns_by_gap[gap]:
                del patterns_by_gap[gap], gaps[gap_index]
            if (new_gap := gap - per_sequence * length) not in patterns_by_gap:
                insort(gaps, new_gap)
            patterns_by_gap.setdefault(new_gap, []).append(
                PackingPattern(lengths + (length,) * per_sequence, num_filled)
            )
            remaining -= per_sequence * num_filled
    return [
        pattern
        for patterns in patterns_by_gap.values()
        for pattern in patterns
        if pattern.lengths
    ]
