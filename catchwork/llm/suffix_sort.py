"""Task-level routines for suffix-array deduplication: minimizer seed selection and bucket-pointer suffix sorting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from catchwork.llm.arrays import concat_ranges, find_run_offsets, mix_bits

Q_GRAM_BYTES = 8
BLOCK_WINDOWS = 1 << 16
# The seed never changes in periodic text, so runs are split after roughly this many windows.
RUN_WINDOWS = 256


def _encode_q_grams(data: np.ndarray, q: int) -> np.ndarray:
    """Encode the `q` bytes at each position as an order-preserving integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64) >> 8 * (
        8 - q
    )


def _rolling_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def iter_seed_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, seed_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of consecutive windows that share a seed.

    Each item holds arrays of text index, seed, first window, window count and seed position count. A window's seed is
    the minimum hash of its substrings of length `seed_bytes`, so identical windows have the same seed.
    """
    q = min(Q_GRAM_BYTES, seed_bytes)
    position_mask = np.uint64((1 << (BLOCK_WINDOWS + window).bit_length()) - 1)
    for block_start in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        block = data[block_start : block_start + BLOCK_WINDOWS + window - 1]
        q_grams = _encode_q_grams(block, q)[: len(block) - q + 1]
        hashes = mix_bits(
            _rolling_reduce(
                mix_bits(q_grams),
                q,
                seed_bytes,
                lambda left, right: mix_bits(left) + right,
            )
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        seed_positions = (
            _rolling_reduce(packed_keys, 1, window - seed_bytes + 1, np.minimum)
            & position_mask
        )

        text_bounds = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + len(block) + 1]
                    )
                )
            ]
            - block_start
        )
        bounds = np.union1d(
            find_run_offsets(seed_positions),
            np.clip([text_bounds, text_bounds - window + 1], 0, len(seed_positions)),
        )
        text_ids = np.searchsorted(offsets, block_start + bounds[:-1], "right") - 1
        within_text = block_start + bounds[:-1] + window <= offsets[text_ids + 1]
        text_ids = text_ids[within_text]
        first_windows = bounds[:-1][within_text]
        window_counts = np.diff(bounds)[within_text]
        seeds = hashes[seed_positions[first_windows]].view(np.int64)
        starts = block_start + first_windows - offsets[text_ids]

        run_offsets = find_run_offsets(text_ids, seeds, starts // RUN_WINDOWS)
        run_starts = run_offsets[:-1]
        yield text_ids[run_starts], seeds[run_starts], starts[
            run_starts
        ], np.add.reduceat(window_counts, run_starts), np.diff(run_offsets)


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first `depth` bytes, and each suffix's pointer to the start of its bucket.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by their leading q-gram.
    Each bucket with multiple suffixes is then sorted by the pointers of the suffixes a fixed offset later, and split
    where those differ. The next pass reads the updated pointers, so the offset can double each time.
    """
    size = len(data)
    suffixes = np.arange(size)
    pointers = np.full(size + depth, -1)
    unsorted_indices = np.arange(size)
    sorted_depth = min(Q_GRAM_BYTES, depth)
    keys = _encode_q_grams(data, sorted_depth)
    while True:
        order = np.argsort(keys, kind="stable")
        active_suffixes = suffixes[unsorted_indices][order]
        bucket_offsets = find_run_offsets(keys[order])
        bucket_sizes = np.diff(bucket_offsets)
        suffixes[unsorted_indices] = active_suffixes
        pointers[active_suffixes] = np.repeat(
            unsorted_indices[bucket_offsets[:-1]], bucket_sizes
        )

        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        if sorted_depth == depth or not is_tied.any():
            return suffixes, pointers[:size]
        unsorted_indices = unsorted_indices[is_tied]
        active_suffixes = active_suffixes[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = (
            pointers[active_suffixes] * (size + 1) + pointers[active_suffixes + offset]
        )
        sorted_depth += offset


def find_repeated_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return runs of windows that occur more than once, as arrays of text index, first window and window count."""
    _, pointers = sort_suffixes(data, window)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    buckets = pointers[starts]
    is_repeated = np.bincount(buckets)[buckets] > 1
    starts = starts[is_repeated]
    text_ids = text_ids[is_repeated]
    run_offsets = find_run_offsets(text_ids, starts - np.arange(len(starts)))
    run_starts = run_offsets[:-1]
    return (
        text_ids[run_starts],
        starts[run_starts] - offsets[text_ids[run_starts]],
        np.diff(run_offsets),
    )
