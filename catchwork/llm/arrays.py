"""Arrow and NumPy helpers for executor-side processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from catchwork.functions.text import WHITE_SPACE, or_empty

# Target number of text bytes a task processes per batch. A single larger text is not split.
PORTION_BYTES = 6 << 20

_WHITESPACE_SUFFIX_TABLE = np.zeros((256, 256), bool)
for _ending in (character.encode()[-2:] for character in WHITE_SPACE):
    _WHITESPACE_SUFFIX_TABLE[(..., *_ending)] = True


def readable_text(text: Column | str = "text") -> Column:
    """Sanitize text for Python workers, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(or_empty(text))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str | int, share: float = 1
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `share * PORTION_BYTES` bytes in `column`."""
    for batch in batches:
        byte_offsets = flat(batch.column(column))[1][:-1]
        row_offsets = find_run_offsets(byte_offsets // int(share * PORTION_BYTES))
        for start, stop in zip(row_offsets, row_offsets[1:]):
            yield batch[start:stop]
    # Python workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, share: float = 1
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF, batching its input by the byte size of the first argument."""

    @F.arrow_udf(return_type)
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(
            map(pa.RecordBatch.from_struct_array, batches), 0, share
        ):
            yield func(*batch.columns)

    return lambda *columns: apply_in_batches(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def flat(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array as a `dtype` array, along with the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    content = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and value offsets. This is the inverse of `flat`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * content.itemsize),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the values in each group delimited by `group_offsets`, without copying the data."""
    content, value_offsets = flat(values)
    return to_binary_array(content, value_offsets[group_offsets])


def map_distinct_values(
    func: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """Compute `func(values)`, evaluating each distinct value only once."""
    encoded = pc.dictionary_encode(values)
    return func(encoded.dictionary).take(encoded.indices)


def split_before(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each ASCII separator that starts a whitespace run. Return the chunks and per-text offsets."""
    data, offsets = flat(texts)
    split_mask = np.zeros(len(data) + 1, bool)
    for separator in separators:
        split_mask[2:-1] |= data[2:] == separator
    positions = np.flatnonzero(split_mask)
    split_mask[
        positions[_WHITESPACE_SUFFIX_TABLE[data[positions - 2], data[positions - 1]]]
    ] = False
    split_mask[offsets] = True
    positions = np.flatnonzero(split_mask)
    return to_binary_array(data, positions).view(pa.large_string()), np.searchsorted(
        positions, offsets
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each group delimited by `offsets`."""
    return np.diff(sizes_to_offsets(values)[offsets])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values ^ (values >> 32)
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 29
    return values
