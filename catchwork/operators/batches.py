"""Split a stored table into batches to simulate incremental arrival. Each row belongs to exactly one batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split into batches of roughly equal size, earliest first. `timestamp_col` must not contain nulls."""
    epoch_seconds = F.unix_seconds(timestamp_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        (df.agg(F.percentile_approx(epoch_seconds, quantiles, 100)).first()[0] or [])
        if quantiles
        else []
    )
    reached_cutoff = [
        F.lit(True),
        *(
            F.col(timestamp_col) >= F.timestamp_seconds(F.lit(cutoff))
            for cutoff in cutoffs
        ),
        F.lit(False),
    ]
    return [
        df.where(start & ~end) for start, end in zip(reached_cutoff, reached_cutoff[1:])
    ]


def split_by_key(
    df: DataFrame, key_cols: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split into unordered batches by key hash, keeping rows with the same key in the same batch."""
    return [
        df.where(F.pmod(F.xxhash64(*key_cols), F.lit(num_batches)) == i)
        for i in range(num_batches)
    ]
