"""Helpers for embeddings stored as Spark array columns and processed as NumPy matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from catchwork.llm.arrays import concat_ranges


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains no null, infinite or NaN elements."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def quantise_to_grid(vector: Column | str, steps_per_unit: int) -> Column:
    """Scale a finite vector by `steps_per_unit` and floor it to integers, so copies with tiny errors compare equal."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps_per_unit))


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncating or zero-padding each to `dimensions`."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    col_indices = concat_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lengths), dimensions))
    in_bounds = col_indices < dimensions
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix


def as_vectors(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where `null_mask` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
