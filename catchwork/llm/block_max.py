"""Exact top-k dot-product search using a block-max inverted index (Ding and Suel, 2011).

Entries are partitioned into blocks, and each block stores the maximum weight of every term. These maxima give an upper
bound on the block's scores, so a search skips blocks that cannot reach its k-th best score. Queries are processed
in batches, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from catchwork.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets
from catchwork.llm.terms import SparseRows

BLOCK_ENTRIES = 256
# A term with at least this many postings in a block is faster to multiply as a dense row than as a posting list.
DENSE_ROW_POSTINGS = 20
# Round scores to this precision so that floating-point summation order cannot break a tie.
SCORE_DIGITS = 12


class PostingBlock(NamedTuple):
    """Posting lists for a block of entries. `places` and `weights` are grouped by term, with group lengths `sizes`."""

    entries: np.ndarray
    terms: np.ndarray
    maxima: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    weights: np.ndarray


def invert(entry_ids: np.ndarray, vectors: SparseRows) -> PostingBlock:
    """Build a posting block from entry IDs and their sparse vectors. Weights must be positive."""
    positions, terms, weights = vectors.where(np.argsort(vectors.term, kind="stable"))
    offsets = find_run_offsets(terms)
    maxima = np.maximum.reduceat(weights, offsets[:-1])
    return PostingBlock(
        entry_ids,
        terms[offsets[:-1]],
        maxima,
        np.diff(offsets).astype("i2"),
        positions.astype("i2"),
        weights,
    )


class _SearchableBlock:
    """A posting block optimized for scoring, with frequent terms stored as dense rows."""

    def __init__(self, block: PostingBlock, terms: int):
        self.entries = block.entries
        self._places = block.places
        self._weights = block.weights
        longest_first = np.argsort(-block.sizes, kind="stable")
        # Terms missing from the block map to a trailing sentinel slot with no postings.
        self._slots = np.full(terms, len(block.terms), np.int32)
        self._slots[block.terms[longest_first]] = np.arange(len(block.terms))
        self._starts, self._sizes, self._maxima = (
            np.append(column[longest_first], 0)
            for column in (sizes_to_offsets(block.sizes), block.sizes, block.maxima)
        )
        dense_slots = np.flatnonzero(self._sizes >= DENSE_ROW_POSTINGS)
        postings = concat_ranges(self._starts[dense_slots], self._sizes[dense_slots])
        self._rows = np.zeros((len(dense_slots) + 1, len(self.entries)))
        self._rows[
            np.repeat(dense_slots, self._sizes[dense_slots]), self._places[postings]
        ] = self._weights[postings]
        self._sizes[dense_slots] = 0

    def ceilings(self, queries: SparseRows, offsets: np.ndarray) -> np.ndarray:
        """Return an upper bound on this block's scores for each query delimited by `offsets`."""
        upper_bounds = np.zeros(len(offsets) - 1)
        non_empty = np.flatnonzero(np.diff(offsets))
        max_weights = self._maxima.take(self._slots.take(queries.term))
        upper_bounds[non_empty] = np.add.reduceat(
            np.multiply(max_weights, queries.value, out=max_weights), offsets[non_empty]
        )
        return upper_bounds

    def scores(self, queries: SparseRows, num_queries: int) -> np.ndarray:
        """Compute the dot product of each query with each entry."""
        slots = self._slots.take(queries.term).astype(np.intp)
        num_entries = len(self.entries)
        dense_queries = np.zeros((num_queries, len(self._rows)))
        dense_queries.ravel()[
            queries.text * len(self._rows) + np.minimum(slots, len(self._rows) - 1)
        ] = queries.value
        query_indices, slots, values = queries._replace(term=slots).where(
            np.flatnonzero(self._sizes.take(slots) > 0)
        )
        sizes = self._sizes[slots]
        postings = concat_ranges(self._starts[slots], sizes)
        flat_indices = (
            np.repeat(query_indices * num_entries, sizes) + self._places[postings]
        )
        sparse_scores = np.bincount(
            flat_indices,
            np.repeat(values, sizes) * self._weights[postings],
            num_queries * num_entries,
        )
        return dense_queries @ self._rows + sparse_scores.reshape(
            num_queries, num_entries
        )


class BlockMaxIndex:
    """An index over blocks whose term IDs are all below `terms`. `blocks_read` counts reads across all queries."""

    def __init__(self, blocks: Iterable[PostingBlock], terms: int):
        self._blocks = [_SearchableBlock(block, terms) for block in blocks]
        self.blocks_read = 0

    def nearest(
        self, queries: SparseRows, num_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k entry IDs and scores for each unit-length query, breaking ties by lowest entry ID.

        If fewer than k entries share a term with a query, its remaining scores are 0.
        """
        top_ids = np.zeros((num_queries, k), np.int64)
        top_scores = np.zeros((num_queries, k))
        offsets = queries.bounds(num_queries)

        def scan_block(block: _SearchableBlock, query_indices: np.ndarray) -> None:
            self.blocks_read += len(query_indices)
            sizes = offsets[query_indices + 1] - offsets[query_indices]
            value_indices = concat_ranges(offsets[query_indices], sizes)
            query_batch = SparseRows(
                np.repeat(np.arange(len(query_indices)), sizes),
                queries.term[value_indices],
                queries.value[value_indices],
            )
            block_scores = block.scores(query_batch, len(query_indices)).round(
                SCORE_DIGITS
            )
            top_ids[query_indices], top_scores[query_indices] = _merge_top_k(
                top_ids[query_indices],
                top_scores[query_indices],
                block.entries,
                block_scores,
            )

        upper_bounds = np.array(
            [
                np.zeros(num_queries),
                *(block.ceilings(queries, offsets) for block in self._blocks),
            ]
        )
        # Each query scans the block with its highest upper bound first, to set an initial pruning threshold.
        first_block = upper_bounds.argmax(axis=0)
        for block_number, block in enumerate(self._blocks, 1):
            scan_block(block, np.flatnonzero(first_block == block_number))
        for block_number, block in enumerate(self._blocks, 1):
            can_reach_top_k = (upper_bounds[block_number] > 0) & (
                upper_bounds[block_number] + 10.0**-SCORE_DIGITS >= top_scores[:, -1]
            )
            scan_block(
                block, np.flatnonzero(can_reach_top_k & (first_block != block_number))
            )
        return top_ids, top_scores


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_scores: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge scored candidates into each row's current top k and return the new IDs and scores."""
    k = top_scores.shape[1]
    combined_scores = np.hstack([top_scores, candidate_scores])
    row, column = np.nonzero(
        combined_scores >= np.partition(combined_scores, -k, axis=1)[:, -k, None]
    )
    entry_ids = np.where(
        column < k, top_ids[row, column % k], candidate_ids[np.maximum(column - k, 0)]
    )
    scores = combined_scores[row, column]
    top_indices = np.lexsort((entry_ids, -scores, row))[
        np.searchsorted(row, np.arange(len(top_scores)))[:, None] + np.arange(k)
    ]
    return entry_ids[top_indices], scores[top_indices]
