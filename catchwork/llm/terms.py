"""Term extraction for text classification. Terms are words and their stems, identified by 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catchwork.llm.arrays import (
    sizes_to_offsets,
    flat,
    concat_ranges,
    find_run_offsets,
    mix_bits,
)

# Word prefixes of these lengths also count as terms, to match inflections not seen in the examples.
STEM_LENGTHS = (3, 5)
# Terms and postings need far more memory than the source text, so tasks use this fraction of the default batch size.
BATCH_SIZE_FRACTION = 1 / 3


class SparseRows(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format, sorted by text index and then term index."""

    text: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def where(self, mask: np.ndarray) -> SparseRows:
        """Return the entries selected by `mask`."""
        return SparseRows(*(column[mask] for column in self))

    def bounds(self, num_texts: int) -> np.ndarray:
        """Return the start offset of each text, followed by the end offset of the last one."""
        return np.searchsorted(self.text, np.arange(num_texts + 1))


def _terms(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source token index and hash of each lowercased alphanumeric word and each of its stems.

    A term's hash is the sum of the hashes of its (position, byte) pairs, so prefix sums also give the stem hashes.
    """
    words = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    (data, offsets), token_ids = (
        flat(words.values),
        words.value_parent_indices().to_numpy(),
    )
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    prefix_sums = sizes_to_offsets(
        mix_bits(mix_bits((positions << 8 | data).view(np.uint64))).view(np.int64)
    )[char_starts]
    word_lengths = pc.utf8_length(words.values).to_numpy()
    word_starts = sizes_to_offsets(word_lengths)[:-1]

    parent_ids, hashes = [], []
    for stem_length in (0, *STEM_LENGTHS):
        word_ids = np.flatnonzero(word_lengths >= max(stem_length, 1))
        parent_ids.append(token_ids[word_ids])
        hashes.append(
            prefix_sums[word_starts[word_ids] + (stem_length or word_lengths[word_ids])]
            - prefix_sums[word_starts[word_ids]]
            + stem_length
        )
    return np.concatenate(parent_ids), np.concatenate(hashes)


def count_terms(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return the term counts of each text, and the sorted hashes that the term indices refer to."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = pc.dictionary_encode(tokens.values)
    parent_ids, term_hashes = _terms(encoded_tokens.dictionary)
    unique_hashes, term_ids = np.unique(term_hashes, return_inverse=True)

    terms_per_token = np.bincount(parent_ids, minlength=len(encoded_tokens.dictionary))
    token_ids = encoded_tokens.indices.to_numpy()
    pairs = np.repeat(
        tokens.value_parent_indices().to_numpy() << 32, terms_per_token[token_ids]
    )
    pairs |= term_ids[np.argsort(parent_ids, kind="stable")][
        concat_ranges(
            sizes_to_offsets(terms_per_token)[token_ids], terms_per_token[token_ids]
        )
    ]
    pairs.sort()
    run_offsets = find_run_offsets(pairs)
    unique_pairs = pairs[run_offsets[:-1]]
    return (
        SparseRows(unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, np.diff(run_offsets)),
        unique_hashes,
    )


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending array `sorted_values`, or -1 if it is absent."""
    indices = np.searchsorted(sorted_values, values)
    return np.where(
        np.searchsorted(sorted_values, values, "right") > indices, indices, -1
    )
