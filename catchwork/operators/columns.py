"""Column validation and defaults for tables whose schema varies between exports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"The input lacks these required columns: {', '.join(self.missing)}"
        )


def require_columns(rows: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return `rows` unchanged, or raise `MissingColumnsError` listing every missing column."""
    if missing := [name for name in required if name not in rows.columns]:
        raise MissingColumnsError(missing)
    return rows


def select_available(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return rows.select(*(name for name in columns if name in rows.columns))


def fill_defaults(rows: DataFrame, defaults: Mapping[str, str | int]) -> DataFrame:
    """Replace nulls with per-column defaults, skipping columns that do not exist."""
    existing_cols = set(rows.columns)
    return rows.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in defaults.items()
            if name in existing_cols
        }
    )


def add_missing_string_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing `columns` as null string columns."""
    return rows.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in columns
            if name not in rows.columns
        }
    )


def split_null_keys(
    rows: DataFrame, key_col: str, reason: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a non-null key and rejected rows tagged with a `reason`."""
    return rows.where(F.isnotnull(key_col)), rows.where(F.isnull(key_col)).withColumn(
        "reason", F.lit(reason)
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst's predicate pushdown inlines a projection's expressions into a downstream filter, once per
    reference. Generator output is not inlined. A generator also starts a new method in the generated code,
    which keeps long expression chains small enough for the JVM to compile.
    """
    passthrough_cols = (name for name in rows.columns if name not in columns)
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true for each row."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
