"""Skew-tolerant row numbers, running totals and lag values.

A plain window processes each group in a single task, and an unpartitioned window does so for the
whole table. This module range-partitions the sort order into slices at sampled boundary keys. Windows
run within a slice, and a group's state from earlier slices is added as an extra carry-over row.

Boundaries and carry-over totals are small tables in shared storage that scale with the cluster, not the
data. They are neither collected to the driver nor embedded in the query plan.

A row's slice depends only on its key, so task retries are deterministic. The input is read more than
once; materialize it first if it is expensive. Pass the row count, or a tight upper bound, as `size` to
avoid a count. Sort keys must be unique within each group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from catchwork.functions.numbers import total, ceil_divide
from catchwork.session import parallelism
from catchwork.storage import materialize

# Tables with up to this many rows have no group large enough to need splitting.
UNCUT_ROWS = 20_000
LEAST_SLICE_ROWS = 200
SLICES_PER_TASK = 12
SAMPLES_PER_SLICE = 8

_KEY = "_key"
_SLICE = "_slice"
_HOME_SLICE = "_home_slice"
_IS_ROW = "_is_row"


class _RangeSlices:
    """Range partitioning by sort key. Slice `s` holds the keys in (boundary `s - 1`, boundary `s`]."""

    def __init__(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        size: int | None,
        split_threshold: int,
    ):
        self._group = list(group_by)
        self._order = list(order_by)
        keyed = rows.withColumns(
            {_KEY: F.struct(*group_by, *order_by), _IS_ROW: F.lit(True)}
        )
        size = rows.count() if size is None else size
        target_slices = min(
            SLICES_PER_TASK * parallelism(rows.sparkSession),
            math.ceil(size / LEAST_SLICE_ROWS),
        )
        self._most_cuts = target_slices if size > split_threshold else 0
        empty_boundaries = F.array().cast(ArrayType(keyed.schema[_KEY].dataType))
        self._stored = self._sample(keyed, size) if self._most_cuts else None
        self._cuts = self._stored.scalar() if self._most_cuts else empty_boundaries
        self.rows = self._search(
            keyed, _SLICE, lambda number: self.cut(number) < F.col(_KEY)
        )

    def _sample(self, keyed: DataFrame, size: int) -> DataFrame:
        """Materialize an array of evenly spaced boundary keys from a sample proportional to the boundary count."""
        sampled_rows = keyed.where(
            F.pmod(F.xxhash64(_KEY), F.lit(size)) < self._most_cuts * SAMPLES_PER_SLICE
        )
        step = ceil_divide(F.size("sample"), self._most_cuts)
        sample = sampled_rows.agg(F.sort_array(F.collect_set(_KEY)).alias("sample"))
        return materialize(
            sample.select(
                F.filter("sample", lambda _, index: index % step == 0).alias("cuts")
            )
        )

    def _search(
        self, rows: DataFrame, name: str, is_below: Callable[[Column], Column]
    ) -> DataFrame:
        """Count the boundaries below each row by binary search. One projection per step keeps it in codegen."""
        rows = rows.withColumn(name, F.lit(0))
        num_below = F.col(name)
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = num_below + 2**power
            rows = rows.withColumn(
                name, F.when(is_below(candidate - 1), candidate).otherwise(num_below)
            )
        return rows

    def to_own_slices(self, per_group: DataFrame) -> DataFrame:
        """Replicate each row of `per_group` (one row per group) to every slice that its group may span."""
        if not self._most_cuts:
            return per_group.withColumn(_SLICE, F.lit(0))
        boundary_groups = F.transform(
            "cuts",
            lambda boundary: F.struct(
                *(boundary[name].alias(name) for name in self._group)
            ),
        )
        groups = self._stored.select(boundary_groups).scalar()
        keyed = per_group.withColumn(_KEY, F.struct(*self._group))
        keyed = self._search(
            keyed, _HOME_SLICE, lambda number: F.get(groups, number) < F.col(_KEY)
        )
        keyed = self._search(
            keyed, _SLICE, lambda number: F.get(groups, number) <= F.col(_KEY)
        )
        return keyed.select(
            *per_group.columns, F.explode(F.sequence(_HOME_SLICE, _SLICE)).alias(_SLICE)
        )

    def cut(self, number: Column) -> Column:
        """Return the boundary key at index `number`, or null if out of range."""
        return F.get(self._cuts, number)

    def splits_own_group(self, number: Column) -> Column:
        """Return whether the boundary at index `number` falls within the row's group."""
        boundary = self.cut(number)
        is_in_group = boundary.isNotNull()
        for name in self._group:
            is_in_group &= F.equal_null(boundary[name], name)
        return is_in_group

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice so that all groups in a slice end up in one sorted run."""
        return (
            rows.drop(_KEY).repartition(_SLICE) if self._most_cuts else rows.drop(_KEY)
        )

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by slice and group, with synthetic rows before data rows."""
        return Window.partitionBy(_SLICE, *self._group).orderBy(_IS_ROW, *self._order)

    def with_carried(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Add the `amounts` columns, plus a carry-over row after each boundary with its group's running totals."""
        rows = self.rows.withColumns(dict(amounts))
        if not self._most_cuts:
            return rows
        slice_id = F.col(_SLICE)
        boundary_group_sums = (
            total(name, self.splits_own_group(slice_id)).alias(name) for name in amounts
        )
        subtotals = rows.groupBy(_SLICE).agg(*boundary_group_sums).coalesce(1)
        cumulative_window = Window.partitionBy(*self._group).orderBy(_SLICE)
        carry_over = subtotals.withColumns(
            {name: self.cut(slice_id)[name] for name in self._group}
        ).select(
            (slice_id + 1).alias(_SLICE),
            *self._group,
            *(F.sum(name).over(cumulative_window).alias(name) for name in amounts),
        )
        return rows.unionByName(materialize(carry_over), allowMissingColumns=True)

    def so_far(self, amount_col: str) -> Column:
        """Return the group's running total of a `with_carried` column, including the current row."""
        return F.sum(amount_col).over(
            self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )


def add_running_totals(
    rows: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named integer expression in `amounts`.

    The output consists of sorted runs, so a table written from it can be pruned by group.
    """
    slices = _RangeSlices(rows, group_by, order_by, size, UNCUT_ROWS)
    values = {
        f"_{name}": F.coalesce(amount.cast("bigint"), F.lit(0))
        for name, amount in amounts.items()
    }
    totals = {name: slices.so_far(f"_{name}") for name in amounts}
    return (
        slices.gather(slices.with_carried(values))
        .withColumns(totals)
        .where(_IS_ROW)
        .drop(_SLICE, _IS_ROW, *values)
    )


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    name: str = "position",
    size: int | None = None,
) -> DataFrame:
    """Number the rows of each group, or of the whole table, from 1 in ascending order, nulls first."""
    return add_running_totals(rows, {name: F.lit(1)}, order_by, group_by, size)


class GroupNumbering:
    """Per-group `add_row_numbers` that can also join a group-level table without a second shuffle."""

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        group_by: Sequence[str],
        size: int | None = None,
    ):
        self._slices = _RangeSlices(rows, group_by, order_by, size, UNCUT_ROWS)
        self._group = list(group_by)
        self._rows = self._slices.with_carried({"position": F.lit(1).cast("bigint")})

    def numbered(self, per_group: DataFrame | None = None) -> DataFrame:
        """Return the rows with their `position` and, if given, their group's columns from `per_group`."""
        slices, rows = self._slices, self._rows
        new_cols = {"position": slices.so_far("position")}
        if per_group is not None:
            rows = rows.unionByName(
                slices.to_own_slices(per_group), allowMissingColumns=True
            )
            cumulative_window = slices.window().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            new_cols |= {
                name: F.first(name, True).over(cumulative_window)
                for name in per_group.columns
                if name not in self._group
            }
        return (
            slices.gather(rows)
            .withColumns(new_cols)
            .where(_IS_ROW)
            .drop(_SLICE, _IS_ROW)
        )


def continue_row_order(
    rows: DataFrame, order_by: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Assign new rows a `row_order` that continues from the maximum in the `existing` table."""
    (max_row_order,) = existing.agg(F.max("row_order")).first()
    return add_row_numbers(rows, order_by, name="row_order").withColumn(
        "row_order", F.col("row_order") + (max_row_order or 0)
    )


def with_lag(
    rows: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add the previous row's value for each named expression in `values`; null for the first row of a group."""
    slices = _RangeSlices(rows, group_by, order_by, None, UNCUT_ROWS if group_by else 0)
    source_slice = F.col(_HOME_SLICE)
    # Replicate each boundary row to the next slice, whose first row needs it for the lag.
    target_slices = F.when(
        slices.cut(source_slice) == F.col(_KEY), F.array(source_slice, source_slice + 1)
    ).otherwise(F.array(source_slice))
    replicated = slices.rows.withColumnRenamed(_SLICE, _HOME_SLICE).withColumn(
        _SLICE, F.explode(target_slices)
    )
    return (
        slices.gather(replicated)
        .withColumns(
            {name: F.lag(value).over(slices.window()) for name, value in values.items()}
        )
        .where(F.col(_SLICE) == source_slice)
        .drop(_SLICE, _HOME_SLICE, _IS_ROW)
    )
