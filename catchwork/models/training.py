"""Shared helpers for deterministic train/holdout splits and reproducible model results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.operators.keyed import repartition_by_key
from catchwork.storage import materialize

HOLDOUT_INTERVAL = 5
# Results are rounded because the last digits of floating-point sums depend on task order.
DECIMALS = 6


def assign_split(is_labelled: Column, unlabelled: str = "unlabelled") -> Column:
    """Assign labelled rows to 'holdout' if `row_order` is a multiple of `HOLDOUT_INTERVAL`, else to 'train'."""
    is_holdout = F.col("row_order") % HOLDOUT_INTERVAL == 0
    return (
        F.when(is_labelled & is_holdout, "holdout")
        .when(is_labelled, "train")
        .otherwise(unlabelled)
    )


def is_in_split(name: str) -> Column:
    """Return a predicate matching the rows in the named split."""
    return F.col("split") == name


def order_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort within partitions by key, so a seeded estimator gets the same input in every run."""
    return materialize(
        repartition_by_key(df, *key_cols).sortWithinPartitions(*key_cols)
    )
