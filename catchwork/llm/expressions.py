"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of once per element inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sha256(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column."""
    return F.unhex(F.sha2(value, 256))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold` out of `n_folds`. Null IDs belong to no fold."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(fold))


def doc_id_sort_key(*tiebreakers: Column | str) -> Column:
    """Return a struct that sorts by `doc_id` with nulls last, then by `tiebreakers`."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tiebreakers)
