"""Net distribution plan per health facility. Registrations are not deduplicated, so demand may be overestimated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.clock import format_run_timestamp
from catchwork.functions.names import facility_label, facility_of
from catchwork.functions.nets import bale_columns, nets_for
from catchwork.functions.numbers import total
from catchwork.operators.columns import fill_defaults, require_columns
from catchwork.operators.ordering import GroupNumbering, add_row_numbers
from catchwork.session import run_concurrently
from catchwork.sinks.report import with_labels, write_lists, write_summary
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.exports import FACILITY_PLAN_REQUIRED_COLUMNS, load_registrations
from catchwork.sources.tables import Source
from catchwork.storage import materialize_with_count

# Report display values: defaults for missing values, the total row's label and the column headers.
DEFAULTS = {"household_id": "MISSING_ID", "members": 0, "village": "Unspecified"}
NATIONAL_TOTAL = "NATIONAL TOTAL"
HEADERS = {
    "facility": "Health Facility",
    "households": "Households",
    "population": "Total Population",
    "unallocated": "Unallocated Households",
    "nets": "Total ITNs Required",
    "bales": "Bales Required",
    "loose": "Loose Nets",
}
MEASURES = ("households", "population", "unallocated", "nets")


def with_net_demand(registrations: DataFrame) -> DataFrame:
    """Add each registration's `facility` and required number of `nets`."""
    return registrations.withColumns(
        {"facility": facility_of("org_unit_name"), "nets": nets_for("members")}
    )


def facility_rows(registrations: DataFrame) -> DataFrame:
    """Validate required columns, fill missing values and add net demand for the facility plan."""
    return with_net_demand(
        fill_defaults(
            require_columns(registrations, FACILITY_PLAN_REQUIRED_COLUMNS), DEFAULTS
        )
    )


def facility_totals(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the measures and row count (`detail_rows`) by `group_cols` and facility."""
    return rows.groupBy(*group_cols, "facility").agg(
        F.count_distinct("household_id").alias("households"),
        F.sum("members").alias("population"),
        F.count_if(F.col("members") <= 0).alias("unallocated"),
        F.sum("nets").alias("nets"),
        F.count("*").alias("detail_rows"),
    )


def national_totals(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the measures across facilities. A household registered at two facilities is counted twice."""
    summed = totals.groupBy(*group_cols).agg(
        *(total(measure).alias(measure) for measure in MEASURES)
    )
    return summed.select(
        *group_cols, F.lit(NATIONAL_TOTAL).alias("facility"), *MEASURES
    )


def with_national_total(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Append the national total to the facility totals and compute bales from each row's own net count."""

    def with_total_flag(df: DataFrame, is_total: bool) -> DataFrame:
        return df.select(
            *group_cols, "facility", F.lit(is_total).alias("is_total"), *MEASURES
        )

    return (
        with_total_flag(totals, False)
        .unionByName(with_total_flag(national_totals(totals, group_cols), True))
        .withColumns(bale_columns())
    )


def facility_summary(totals: DataFrame, facility_count: int | None = None) -> DataFrame:
    """Build the summary, numbered in facility order. The national total sorts by name like any other row."""
    row_count = None if facility_count is None else facility_count + 1
    return add_row_numbers(
        with_national_total(totals), ["facility", "is_total"], size=row_count
    )


def plan_facilities(registrations: DataFrame) -> DataFrame:
    """Compute the nets and bales required per facility and nationally."""
    return facility_summary(
        *materialize_with_count(facility_totals(facility_rows(registrations)))
    )


def labelled_facilities(
    totals: DataFrame, facility_count: int | None = None
) -> DataFrame:
    """Return each facility with its detail row count and report label."""
    return with_labels(
        totals.select("facility", "detail_rows"),
        "facility",
        facility_label("facility"),
        facility_count,
    )


def facility_index(labelled: DataFrame, facility_count: int | None = None) -> DataFrame:
    """Build the report index: each facility's label, position in label order and detail row count."""
    numbered = add_row_numbers(labelled, ["label", "facility"], size=facility_count)
    return numbered.select("facility", "label", "position", "detail_rows")


def _detail_numbering(rows: DataFrame) -> GroupNumbering:
    return GroupNumbering(rows, ["row_order"], ["facility"])


def _select_detail_columns(numbered: DataFrame) -> DataFrame:
    leading_cols = ["row_order", "facility", "position"]
    return numbered.select(*leading_cols, *numbered.drop(*leading_cols).columns)


def facility_lists(rows: DataFrame) -> DataFrame:
    """Number the rows within each facility in export order."""
    return _select_detail_columns(_detail_numbering(rows).numbered())


def report_name(run_at: datetime) -> str:
    """Return the report folder name for a run."""
    return f"ITN_Report_{format_run_timestamp(run_at)}"


def run_facility_plan(
    spark: SparkSession, registrations: Source, output: str, run_at: datetime
) -> DataFrame:
    """Write the facility report from a registrations table or the latest CSV export in a folder.

    Returns the plan summary. Rerunning with the same `run_at` overwrites the report.
    """
    export = load_registrations(spark, registrations, FACILITY_PLAN_REQUIRED_COLUMNS)
    report = OutputFolder(spark, output).folder(report_name(run_at))
    if export.quarantine is not None:
        report.write("rejects", export.quarantine)

    rows = facility_rows(export.registrations)

    def aggregate_and_label() -> tuple[DataFrame, int, DataFrame]:
        totals_and_count = materialize_with_count(facility_totals(rows))
        return *totals_and_count, labelled_facilities(*totals_and_count)

    (totals, facility_count, labels), numbering = run_concurrently(
        spark, aggregate_and_label, lambda: _detail_numbering(rows)
    )

    def write_labelled_lists() -> None:
        detail = _select_detail_columns(
            numbering.numbered(labels.select("facility", "label"))
        )
        write_lists(
            report, detail, "facility", lambda: facility_index(labels, facility_count)
        )

    plan, _ = run_concurrently(
        spark,
        lambda: write_summary(
            report, facility_summary(totals, facility_count), HEADERS
        ),
        write_labelled_lists,
    )
    return plan
