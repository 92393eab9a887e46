"""PCA whitening: centre embeddings and scale their leading principal components to unit variance.

Each task aggregates the scatter matrix of its partition, so only dimensions x dimensions matrices are shuffled or
collected, regardless of row count. The spectrum is split into intervals, and one task per interval finds its
components by contour integration (see `feast`).

Vectors that are null or contain a null, infinity or NaN are excluded from fitting, and their whitened output is null.
Shorter vectors are zero-padded to the longest length. Duplicate rows count once per occurrence; deduplicate before
fitting to keep large groups of duplicates from biasing the components. Empty input yields no components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from catchwork.llm.feast import Interval, eigenpairs, find_top_intervals
from catchwork.llm.tables import working_tables
from catchwork.llm.vectors import as_matrix, as_vectors, is_finite

# Each task holds a covariance matrix in memory, which takes 128 MB at this size.
MOST_DIMENSIONS = 4_096


@dataclass(frozen=True)
class Moments:
    """The `count`, per-dimension `sums` (exact for integer input) and `covariance` of a set of vectors."""

    count: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array(self.sums, float) / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the input `moments` and unit-length `components`, one per row, by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (np.trace(self.moments.covariance) or 1)


def _compute_scatter_matrix(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scatter = np.zeros((len(mean), len(mean)))
    for batch in batches:
        centred = as_matrix(batch["vector"], len(mean)) - mean
        scatter += centred.T @ centred
    if scatter.any():
        yield pa.record_batch(
            [np.arange(len(mean)), as_vectors(scatter)], ["row", "products"]
        )


def compute_moments(rows: DataFrame, column: str = "embedding") -> Moments:
    """Compute the count, sums and population covariance of all finite vectors.

    The covariance takes a second pass, as centring before multiplying avoids catastrophic cancellation for large means.
    """
    vectors = rows.select(F.col(column).alias("vector")).where(is_finite("vector"))
    count, dimensions = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    if dimensions > MOST_DIMENSIONS:
        raise ValueError(
            f"A vector has {dimensions} dimensions; whitening takes {MOST_DIMENSIONS} at most"
        )
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    element = F.col("col").cast("decimal(28, 0)" if is_integral else "double")
    totals = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum(element))
        .collect()
    )
    sums = [int(total) if is_integral else total for _, total in sorted(totals)]

    mean = np.array(sums, float) / max(count, 1)
    partial_scatters = vectors.mapInArrow(
        partial(_compute_scatter_matrix, mean), "row bigint, products array<double>"
    )
    scatter_entries = (
        partial_scatters.select("row", F.posexplode("products"))
        .groupBy("row", "pos")
        .sum("col")
    )
    row_indices, col_indices, total = (
        values.to_numpy() for values in scatter_entries.toArrow().columns
    )
    covariance = np.zeros((dimensions, dimensions))
    covariance[row_indices, col_indices] = total / max(count, 1)
    return Moments(count, sums, (covariance + covariance.T) / 2)


def _solve_intervals(
    matrix: np.ndarray, intervals: list[Interval], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for interval_id in batch["id"].to_pylist():
            eigenvalues, eigenvectors = eigenpairs(matrix, intervals[interval_id])
            yield pa.record_batch(
                [eigenvalues, as_vectors(eigenvectors)], ["share", "component"]
            )


def _compute_principal_components(
    spark: SparkSession, moments: Moments, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    dimensions = len(moments.sums)
    trace = np.trace(moments.covariance)
    # Use a tolerance, because rounding error in the mean can give identical vectors a nonzero variance.
    if not wanted or trace <= 1e-28 * (moments.mean @ moments.mean):
        return np.zeros(0), np.zeros((0, dimensions))
    matrix = moments.covariance / trace
    intervals = find_top_intervals(matrix, wanted)
    interval_ids = spark.range(0, len(intervals), 1, len(intervals))
    components = interval_ids.mapInArrow(
        partial(_solve_intervals, matrix, intervals),
        "share double, component array<double>",
    )
    top_components = components.toArrow().sort_by([("share", "descending")])[:wanted]
    return trace * top_components["share"].to_numpy(), as_matrix(
        top_components["component"].combine_chunks(), dimensions
    )


def fit_whitening(
    rows: DataFrame, components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit a whitening model with the requested number of leading `components`, or all of them by default.

    Zero-variance directions are dropped, so there may be fewer. Components with equal variances form an arbitrary
    orthogonal basis of their eigenspace.
    """
    moments = compute_moments(rows, column)
    num_components = len(moments.sums) if components is None else components
    return Whitening(
        moments,
        *_compute_principal_components(rows.sparkSession, moments, num_components),
    )


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add a `whitened` vector column with one element per component, without a shuffle."""
    mean = model.moments.mean
    projection = model.components.T / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        return as_vectors(
            (as_matrix(vectors, len(mean)) - mean) @ projection, vectors.is_null()
        )

    return rows.withColumn(
        "whitened", whiten_vectors(F.when(is_finite(column), F.col(column)))
    )


def identity_error(
    rows: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the covariance of the whitened rows and the identity matrix."""
    with working_tables(rows.sparkSession) as store:
        whitened = store(whiten(rows, model, column).select("whitened"), bulky=True)
        covariance = compute_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
