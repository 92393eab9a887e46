"""Vectorised byte-pair encoding (BPE) of words, split into fragments at boundaries that no token can span."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from catchwork.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_groups,
    flat,
    map_distinct_values,
)

TOKEN_ID = "<u4"
# Fragments up to this length are merged as a batch, one merge each per pass. Longer ones would need too many passes.
SHORT_FRAGMENT_BYTES = 96

_END_OF_WORD = 256
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Byte-level vocabularies map printable bytes to themselves and all other bytes to characters starting at U+0100.
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_TO_LATIN_1 = str.maketrans(CHAR_TO_BYTE)


def spelled_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


class MergeTable:
    """Ranked BPE merge rules for a byte-level vocabulary, where `suffix` marks end-of-word tokens."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._first_ids = np.array(
            [
                vocabulary[character + end]
                for end in ("", suffix)
                for character in alphabet
            ]
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

        tokens = [left + right for left, right in merges]
        data, offsets = flat(
            pa.array(
                [spelled_bytes(token.removesuffix(suffix)) for token in tokens],
                pa.binary(),
            )
        )
        inner_positions = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        self._in_some_token = np.zeros((256, 256), bool)
        self._in_some_token[data[inner_positions - 1], data[inner_positions]] = True

    def fragment_bounds(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the safe split offsets: between words, and between bytes that are never adjacent in a token."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._in_some_token[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word. Fragments are deduplicated across words before merging."""
        data, word_offsets = flat(words)
        symbols = data.astype(np.uint16)
        symbols[word_offsets[1:] - 1] |= _END_OF_WORD
        offsets = self.fragment_bounds(data, word_offsets)
        encoded = map_distinct_values(self._merge, to_binary_array(symbols, offsets))
        return concat_groups(encoded, np.searchsorted(offsets, word_offsets))

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Apply BPE to each fragment. A merge replaces the left token with the merged ID and the right with -1."""
        symbols, offsets = flat(fragments, "u2")
        ids = self._first_ids[symbols]
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_FRAGMENT_BYTES
        self._merge_side_by_side(
            ids, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        if not is_short.all():
            pair_ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
                ids[start:stop] = self._merge_by_queue(
                    ids[start:stop].tolist(), pair_ranks
                )
        return to_binary_array(
            ids[ids >= 0].astype(TOKEN_ID), sizes_to_offsets(ids >= 0)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_side_by_side(
        self, ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge a batch in place. Each pass merges the leftmost lowest-rank pair of every unfinished fragment."""
        no_merge_rank = len(self._pairs)
        ranks = self._ranks(ids[positions], np.roll(ids[positions], -1))
        while len(lengths):
            offsets = sizes_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 < no_merge_rank
            merge_idx = best[can_merge] & 0xFFFFFFFF
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                self._merged_ids[ranks[merge_idx]],
                -1,
            )

            is_active = np.repeat(can_merge, lengths)
            is_active[merge_idx + 1] = False
            positions, ranks, lengths = (
                positions[is_active],
                ranks[is_active],
                lengths[can_merge] - 1,
            )
            merge_idx += sizes_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            prev_ids, merged_ids, next_ids = (
                ids[positions.take(merge_idx + step, mode="wrap")]
                for step in (-1, 0, 1)
            )
            ranks[merge_idx - 1], ranks[merge_idx] = self._ranks(
                prev_ids, merged_ids
            ), self._ranks(merged_ids, next_ids)

    def _merge_by_queue(self, ids: list[int], pair_ranks: dict[int, int]) -> list[int]:
        """Merge one long fragment using a priority queue, in the same order as the batched implementation."""
        ids.append(-1)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return (
                pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])
                if ids[pos] >= 0
                else None
            )

        queue = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        )
        while queue:
            rank, pos = heapq.heappop(queue)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(queue, (rank, changed_pos))
        return ids[:-1]
