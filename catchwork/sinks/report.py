"""Distribution reports: a human-readable summary and a labelled household list per group.

A report folder contains:

- `plan`: the summary as a typed table
- `summary`: the same data as CSV with the report's headers, with rows and part files in order
- `index`: each group's label, position and row count
- `detail`: the household lists, sorted within partitions so that a filter on one group can skip the rest
- `rejects`: the rejected input rows, each with a reason

The lists share one table because a national campaign has too many groups to partition by group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.operators.ordering import add_row_numbers, add_running_totals
from catchwork.session import run_concurrently
from catchwork.sinks.tables import OutputFolder
from catchwork.storage import materialize, materialize_with_metrics

PARTS = ("plan", "summary", "index", "detail")

# Spreadsheet-compatible CSV: quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_NUMBERED_LABEL = r"(?s)\A(.*)~([1-9][0-9]*)\z"


def _extract_label_suffix() -> Column:
    """Extract the numeric suffix of a `base` that looks like a generated label ('~2' or higher), otherwise null."""
    suffix = F.regexp_extract("base", _NUMBERED_LABEL, 2).try_cast("bigint")
    return F.when(suffix > 1, suffix)


def _skip_reserved_suffixes(numbered: DataFrame) -> DataFrame:
    """Shift each `namesake` number past the suffixes that would make its label collide with a group's base."""
    stem = F.regexp_extract("base", _NUMBERED_LABEL, 1)
    reserved = (
        numbered.withColumns({"taken": _extract_label_suffix(), "base": stem})
        .select("base", "taken")
        .dropna()
    )
    # The n-th reserved suffix has `taken - n` free numbers below it, and shifts all later duplicates up by one.
    gaps = add_row_numbers(
        materialize(reserved.distinct()), ["taken"], ["base"]
    ).select("base", (F.col("taken") - F.col("position")).alias("namesake"), "taken")
    combined = materialize(numbered.unionByName(gaps, allowMissingColumns=True))
    with_offsets = add_running_totals(
        combined, {"skipped": F.isnotnull("taken")}, ["namesake", "taken"], ["base"]
    )
    renumbered = with_offsets.where(F.isnull("taken")).withColumn(
        "namesake", F.col("namesake") + F.col("skipped")
    )
    return materialize(renumbered.drop("taken", "skipped"))


def with_labels(
    groups: DataFrame, key: str, base_label: Column, size: int | None = None
) -> DataFrame:
    """Add a unique `label`: the base label, suffixed with '~2', '~3' and so on for later groups that share it.

    A suffix is skipped if the result would collide with another group's base label.
    """
    ranked = add_row_numbers(
        groups.withColumn("base", base_label), [key], ["base"], "namesake", size
    )
    numbered, reserved_count = materialize_with_metrics(
        ranked, F.count(_extract_label_suffix())
    )
    label = F.when(F.col("namesake") == 1, F.col("base")).otherwise(
        F.concat_ws("~", "base", "namesake")
    )
    return (
        (_skip_reserved_suffixes(numbered) if reserved_count else numbered)
        .withColumn("label", label)
        .drop("base", "namesake")
    )


def select_report_columns(plan: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Sort the plan by `position` and select the report's columns, aliased to their headers."""
    return plan.orderBy("position").select(
        *(F.col(column).alias(header) for column, header in headers.items())
    )


def write_summary(
    report: OutputFolder, plan: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Write the `plan` and `summary` tables, and return the plan sorted by `position`."""
    stored_plan = report.write("plan", plan)
    report.publish(
        "summary",
        select_report_columns(stored_plan, headers).write.options(**CSV_OPTIONS).csv,
    )
    return stored_plan.orderBy("position")


def write_detail(report: OutputFolder, detail: DataFrame, key: str) -> DataFrame:
    """Write numbered household lists to the `detail` table, and return them read back from storage."""
    return report.write("detail", detail.sortWithinPartitions(key, "position"))


def write_lists(
    report: OutputFolder,
    labelled_detail: DataFrame,
    key: str,
    build_index: Callable[[], DataFrame],
) -> None:
    """Write the `detail` and `index` tables concurrently."""
    run_concurrently(
        report.spark,
        lambda: write_detail(report, labelled_detail, key),
        lambda: report.write("index", build_index()),
    )


def is_complete(report: OutputFolder) -> bool:
    """Return whether every part of the report has been fully written."""
    return all(map(report.has, PARTS))


def read_list(report: OutputFolder, label: str) -> DataFrame:
    """Read one group's household list, sorted by `position`."""
    return report.read("detail").where(F.col("label") == label).orderBy("position")
