"""Plan sequence packing from a piece length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces into groups of equal cardinality and round each length up to its group's maximum.
2. Solve a linear program (LP) over those few sizes to decide how often to use each configuration.
3. Replace the rounded lengths with the actual ones, which frees some capacity.
4. Use best fit to pack the small pieces and any large ones left over from rounding the LP solution down.

Identical sequences are stored as one pattern with a count, so the cost depends on capacity rather than corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

LENGTH_GROUPS = 128
# A piece is large if at most this many of its length fit in a sequence. A lower value reduces rounding loss, while
# a higher one relies less on the best-fit heuristic. Both are tried and the better plan is kept.
LARGE_PER_SEQUENCE = (2, 3)

_PIVOTS_PER_SIZE = 40
_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` identical sequences, with ordered (length, piece count) pairs in `slots`."""

    room: int
    sequences: int
    slots: tuple[tuple[int, int], ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, num_groups: int = LENGTH_GROUPS
) -> list[PackingPattern]:
    """Return packing patterns with exactly one position per piece, given the piece count for each length."""
    plans = (
        _plan(histogram, capacity, num_groups, max_large_pieces)
        for max_large_pieces in LARGE_PER_SEQUENCE
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _plan(
    histogram: Mapping[int, int], capacity: int, num_groups: int, max_large_pieces: int
) -> list[PackingPattern]:
    large_counts = {
        length: count
        for length, count in histogram.items()
        if capacity // (max_large_pieces + 1) < length < capacity
    }
    patterns = (
        sorted(_pack_large_pieces(large_counts, capacity, num_groups, max_large_pieces))
        if large_counts
        else []
    )
    remaining_counts = Counter(histogram)
    for pattern in patterns:
        for length, pieces_per_sequence in pattern.slots:
            remaining_counts[length] -= pattern.sequences * pieces_per_sequence
    for length in sorted(remaining_counts, reverse=True):
        _pack_best_fit(patterns, length, remaining_counts[length], capacity)
    return [pattern for pattern in patterns if pattern.slots]


def _pack_large_pieces(
    histogram: Mapping[int, int], capacity: int, num_groups: int, max_large_pieces: int
) -> Iterator[PackingPattern]:
    lengths = np.array(sorted(histogram))
    end_ranks = np.cumsum([histogram[length] for length in lengths])

    def get_length_at_rank(rank: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(end_ranks, rank, "right")]

    # Keep pieces of equal length in the same group, since splitting them would round some up unnecessarily.
    group_bounds = np.union1d(
        0,
        end_ranks[
            np.searchsorted(
                end_ranks, np.arange(1, num_groups + 1) * end_ranks[-1] // num_groups
            )
        ],
    )
    next_rank = group_bounds[:-1].copy()
    group_ends = group_bounds[1:]
    for configuration, num_sequences in _solve_cutting_stock(
        get_length_at_rank(group_ends - 1),
        np.diff(group_bounds),
        capacity,
        max_large_pieces,
    ):
        num_sequences = min(
            num_sequences,
            *(
                (group_ends[group] - next_rank[group]) // configuration.count(group)
                for group in configuration
            ),
        )
        first_ranks = []
        for group in configuration:
            first_ranks.append(next_rank[group])
            next_rank[group] += num_sequences
        # Sequences with the same configuration are identical until one of its positions advances to the next length.
        breakpoints = np.unique(
            np.clip(
                np.append(np.subtract.outer(end_ranks, first_ranks), 0),
                0,
                num_sequences,
            )
        ).tolist()
        for start, stop in zip(breakpoints, breakpoints[1:]):
            piece_lengths = sorted(
                get_length_at_rank(np.add(first_ranks, start)).tolist(), reverse=True
            )
            yield PackingPattern(
                capacity - sum(piece_lengths),
                stop - start,
                tuple(Counter(piece_lengths).items()),
            )


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, max_pieces: int
) -> Iterator[tuple[list, int]]:
    """Solve the cutting stock LP for ascending `sizes`, returning (size indices, sequence count rounded down) pairs.

    Minimizes the sequence count using the revised simplex method with column generation. A configuration is any
    prefix of sizes that fits, completed with the most valuable size that still fits. Index -1 marks an empty position.
    """
    num_sizes = len(sizes)
    prefixes = np.array(
        list(combinations_with_replacement(range(-1, num_sizes), max_pieces - 1))
    )
    free_space = capacity - np.append(sizes, 0)[prefixes].sum(axis=1)
    prefixes, num_feasible = prefixes[free_space >= 0].T, np.searchsorted(
        sizes, free_space[free_space >= 0], "right"
    )

    basis = [[size_idx] for size_idx in range(num_sizes)]
    basis_inv = np.eye(num_sizes)
    # Perturb the demands slightly, since ties cause degenerate pivots that stall the simplex method.
    solution = demand + np.random.default_rng(0).random(num_sizes) / (100 * num_sizes)
    for _ in range(_PIVOTS_PER_SIZE * num_sizes):
        duals = np.append(basis_inv.sum(axis=0), 0)
        best_last_dual = np.maximum.accumulate(np.roll(duals, 1))
        prefix_idx = np.argmax(
            duals[prefixes].sum(axis=0) + best_last_dual[num_feasible]
        )
        last_idx = np.argmax(np.roll(duals, 1)[: num_feasible[prefix_idx] + 1]) - 1
        configuration = [
            int(size_idx)
            for size_idx in (*prefixes[:, prefix_idx], last_idx)
            if size_idx >= 0
        ]
        if duals[configuration].sum() <= 1 + _TOLERANCE:
            break
        direction = basis_inv[:, configuration].sum(axis=1)
        ratios = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving = np.argmin(ratios)
        pivot_row = basis_inv[leaving] / direction[leaving]
        solution = solution - ratios[leaving] * direction
        basis_inv = basis_inv - np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], basis_inv[leaving] = (
            configuration,
            ratios[leaving],
            pivot_row,
        )
    return zip(
        basis, np.maximum(basis_inv @ demand + 1e-6, 0).astype(np.int64).tolist()
    )


def _pack_best_fit(
    patterns: list[PackingPattern], length: int, num_pieces: int, capacity: int
) -> None:
    """Add each piece to the fullest sequence it fits in, or to a new one. Keeps `patterns` sorted by free space."""
    while num_pieces:
        pattern_idx = bisect_left(patterns, (length,))
        best_fit = (
            patterns.pop(pattern_idx)
            if pattern_idx < len(patterns)
            else PackingPattern(capacity, num_pieces, ())
        )
        pieces_per_sequence = min(best_fit.room // length, num_pieces)
        num_filled = min(best_fit.sequences, num_pieces // pieces_per_sequence)
        insort(
            patterns,
            PackingPattern(
                best_fit.room - pieces_per_sequence * length,
                num_filled,
                (*best_fit.slots, (length, pieces_per_sequence)),
            ),
        )
        if num_filled < best_fit.sequences:
            insort(
                patterns, best_fit._replace(sequences=best_fit.sequences - num_filled)
            )
        num_pieces -= num_filled * pieces_per_sequence
