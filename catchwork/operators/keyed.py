"""Skew-tolerant deduplication and joins by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwork.session import parallelism

SOURCE_ORDER = ("row_order",)
BLOCK_ROWS = 256


def _deduplicate(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    # One aggregate per column lets Catalyst prune those that the caller never reads.
    column_aggs = {
        name: agg_func(name, sort_key) for name in rows.columns if name not in key
    }
    return rows.groupBy(*key).agg(
        *(value.alias(name) for name, value in {**column_aggs, **extra_aggs}.items())
    )


def keep_last(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = SOURCE_ORDER,
    /,
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order and computing `extra_aggs` over all rows of the key.

    Rows are partially aggregated before the shuffle. If `order_by` is a single column, it must not be null.
    """
    return _deduplicate(F.max_by, rows, key, order_by, extra_aggs)


def keep_first(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = SOURCE_ORDER,
    /,
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate like `keep_last`, but keep the first row in sort order."""
    return _deduplicate(F.min_by, rows, key, order_by, extra_aggs)


def first_by_name(df: DataFrame, name: str, id_col: str, *extra_cols: str) -> DataFrame:
    """Return the first record for each name by `row_order`; `n_matches` counts all records with that name."""
    records = df.select(name, id_col, "row_order", *extra_cols)
    return keep_first(
        records, [name], ["row_order", id_col], n_matches=F.count("*")
    ).drop("row_order")


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    places: int,
) -> DataFrame:
    """Return the first `places` rows of each group, with their row number as `place`.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= places)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup table aggregated by the join key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, which
    a table that was just grouped by the join key does not. Rebalancing it restores that, and tells
    Spark the table's actual size before it decides whether to broadcast it.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def repartition_by_key(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by key across all cores, for CPU-heavy work whose partitions Spark must not coalesce by size."""
    return rows.repartition(parallelism(rows.sparkSession), *key)


def join_in_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a salted inner join that distributes keys with many rows on both sides across tasks.

    Adaptive execution detects skew by input size, so it misses keys with a small input but a very large output.
    Each side of a key is hashed by its ID column into blocks of about `BLOCK_ROWS`, and each pair of blocks is joined
    separately. Both sides must have exact or estimated per-key row counts in `left_rows` and `right_rows`.
    """

    def salt_and_replicate(
        rows: DataFrame, id_col: str, this_side: str, other_side: str
    ) -> DataFrame:
        block_counts = {
            side: F.greatest(F.ceil(F.col(f"{side}_rows") / BLOCK_ROWS), F.lit(1))
            for side in (this_side, other_side)
        }
        replicated = rows.withColumn(
            f"{this_side}_block", F.pmod(F.xxhash64(id_col), block_counts[this_side])
        ).withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), block_counts[other_side] - 1)),
        )
        return repartition_by_key(
            replicated.drop("left_rows", "right_rows"), *salted_key
        )

    salted_key = [*on, "left_block", "right_block"]
    pairs = salt_and_replicate(left, left_id, "left", "right").join(
        salt_and_replicate(right, right_id, "right", "left"), salted_key
    )
    return pairs.drop("left_block", "right_block")
