"""Build word shingle sets for the Jaccard join and partition them into segments."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from catchwork.llm.arrays import (
    sizes_to_offsets,
    map_distinct_values,
    rebatch_by_bytes,
    mix_bits,
)

# One row per full segment of a set, and one per 1-deletion variant (the segment with one shingle removed). Each
# segment provides two probe steps, and `spare_steps` of the band's steps can be skipped without missing a match.
SIGNATURE_COLUMN_TYPES = {
    "band": "bigint",
    "is_own_band": "boolean",
    "spare_steps": "bigint",
    "segment": "bigint",
    "signature": "bigint",
    "is_whole": "boolean",
}

_PARTS_PER_BATCH = 256
# The minimum set size of each band.
_BAND_STARTS = sorted({int(1.5**band) for band in range(56)})


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(
        map(
            xxhash.xxh3_64_intdigest,
            words.cast("binary").to_numpy(zero_copy_only=False),
        ),
        "uint64",
    )


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over shingles of `words` words. Two texts match if it is at least `percent` percent.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words forms a single shingle.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be from 1 to 100 percent"
            )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the text's set of unhashed shingles."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check each pair against the Jaccard threshold exactly, comparing words rather than hashes."""
        pairs = (
            map(self.shingles, (left.as_py(), right.as_py()))
            for left, right in zip(left_texts, right_texts)
        )
        return pa.array(
            [
                (100 + self.percent) * len(a & b) >= self.percent * (len(a) + len(b))
                for a, b in pairs
            ]
        )

    def hashed(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct 64-bit shingle hashes in ascending order."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        word_hashes = map_distinct_values(_hash_words, tokens.values).to_numpy()[
            is_word
        ]
        offsets = sizes_to_offsets(is_word)[tokens.offsets]
        # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], self.words - 1), 0)
        hashes = padded
        for shift in range(1, self.words):
            hashes = mix_bits(hashes[:-1]) + padded[shift:]
        starts = offsets[:-1] + np.arange(len(texts)) * (self.words - 1)
        for start, word_count in zip(starts.tolist(), np.diff(offsets).tolist()):
            sorted_hashes = np.sort(
                hashes[
                    start : start + max(word_count - self.words + 1, min(word_count, 1))
                ]
            )
            yield np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )

    def lowest_hashes(self, fraction: float, texts: pa.Array) -> pa.Array:
        """Return each shingle set's `size` and its `hashes` in the lowest `fraction` of the hash range."""
        hash_sets = list(self.hashed(texts))
        samples = [
            hashes[hashes <= int(min(fraction, 1) * 2**64) - 1] for hashes in hash_sets
        ]
        sample_array = pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, samples))),
            np.concatenate(samples).view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, hash_sets), "int64"), sample_array], ["size", "hashes"]
        )

    def _partition(
        self, hashes: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment ID and each segment's signature.

        Signatures are sums, so a shingle can be removed by subtracting its hash. The segment count slightly exceeds
        the number of shingles by which a set in this band can differ from a matching set.
        """
        num_segments = _BAND_STARTS[band + 1] * (100 - self.percent) // self.percent + 3
        segment_ids = (hashes % num_segments).astype(np.int64)
        signatures = mix_bits(
            np.arange(num_segments, dtype=np.uint64) + (band + 1 << 40)
        )
        np.add.at(signatures, segment_ids, hashes)
        return segment_ids, signatures

    def filled_segments(self, texts: pa.Array) -> pa.Array:
        """Return the signatures of each shingle set's non-empty segments in its own size band."""
        partitions = (
            self._partition(hashes, _size_band(len(hashes)))
            for hashes in self.hashed(texts)
        )
        return pa.array(
            [
                signatures[np.unique(segment_ids)].view(np.int64)
                for segment_ids, signatures in partitions
            ],
            pa.list_(pa.int64()),
        )

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand (`text`, `owner`) rows into `SIGNATURE_COLUMN_TYPES` rows for every band that could hold a match."""
        for batch in rebatch_by_bytes(batches, "text"):
            max_match_sizes = batch["owner"].field("reach").to_pylist()
            parts = [
                np.broadcast_arrays(row_idx, *part)
                for row_idx, (hashes, max_match_size) in enumerate(
                    zip(self.hashed(batch["text"]), max_match_sizes)
                )
                for part in self._neighbourhoods(hashes, max_match_size)
            ]
            for start in range(0, len(parts), _PARTS_PER_BATCH):
                row_idx, *columns = map(
                    np.concatenate, zip(*parts[start : start + _PARTS_PER_BATCH])
                )
                yield pa.record_batch(
                    [batch["owner"].take(row_idx), *columns],
                    ["owner", *SIGNATURE_COLUMN_TYPES],
                )

    def _neighbourhoods(
        self, hashes: np.ndarray, max_match_size: int
    ) -> Iterator[tuple]:
        size = len(hashes)
        for band in range(
            _size_band((size * self.percent + 99) // 100),
            _size_band(max(max_match_size, size)) + 1,
        ):
            segment_ids, signatures = self._partition(hashes, band)
            max_size_in_band = min(max_match_size, _BAND_STARTS[band + 1] - 1)
            max_differences = (
                (size + max_size_in_band) * (100 - self.percent) // (100 + self.percent)
            )
            band_fields = (
                band,
                band == _size_band(size),
                2 * len(signatures) - max_differences - 1,
            )
            yield *band_fields, np.arange(len(signatures)), signatures.view(
                np.int64
            ), True
            yield *band_fields, segment_ids, (signatures[segment_ids] - hashes).view(
                np.int64
            ), False


def _size_band(size: int) -> int:
    return bisect_right(_BAND_STARTS, size) - 1
