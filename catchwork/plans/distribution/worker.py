"""Net distribution plan per field worker, deduplicated to the latest registration per worker and household."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.clock import format_run_timestamp
from catchwork.functions.names import display_name, worker_label
from catchwork.functions.nets import bale_columns, nets_for
from catchwork.functions.text import or_empty
from catchwork.operators.columns import (
    fill_defaults,
    require_columns,
    select_available,
    split_null_keys,
)
from catchwork.operators.keyed import keep_last
from catchwork.operators.ordering import GroupNumbering, add_row_numbers
from catchwork.plans.distribution.facility import MEASURES
from catchwork.session import run_concurrently
from catchwork.sinks.report import with_labels, write_lists, write_summary
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.exports import WORKER_PLAN_REQUIRED_COLUMNS, load_registrations
from catchwork.sources.tables import Source
from catchwork.storage import materialize_with_count

# Report display values: defaults for missing values and the column headers.
DEFAULTS = {"head_name": "", "head_id": "", "members": 0, "registration_type": ""}
HEADERS = {
    "catchments": "Catchment Area",
    "worker": "Assigned HSA",
    "households": "Number of households",
    "population": "Total household members",
    "unallocated": "Unallocated households",
    "nets": "Total ITNs required",
    "nets_allocated": "Total ITNs allocated",
    "bales": "Number of bales",
    "loose": "Loose nets",
}
HOUSEHOLD_KEY = ["created_by", "household_id"]
_LIST_COLUMNS = (
    "row_order",
    "catchment_area",
    "head_name",
    "head_id",
    "members",
    "nets",
    "registration_type",
    "superseded",
)


def split_by_creator(registrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and rejects with a null `created_by`. Missing household IDs in valid rows become ''."""
    valid_rows, rejects = split_null_keys(registrations, "created_by", "no_creator")
    return valid_rows.withColumn("household_id", or_empty("household_id")), rejects


def latest_per_worker(registrations: DataFrame) -> DataFrame:
    """Keep the latest row per worker and household, adding `nets` and the dropped duplicate count (`superseded`)."""
    valid_rows, _ = split_by_creator(
        require_columns(registrations, WORKER_PLAN_REQUIRED_COLUMNS)
    )
    return keep_last(valid_rows, HOUSEHOLD_KEY, superseded=F.count("*") - 1).withColumn(
        "nets", nets_for("members")
    )


def worker_rows(registrations: DataFrame) -> DataFrame:
    """Deduplicate households, fill missing values and select the worker plan's detail columns."""
    latest = fill_defaults(latest_per_worker(registrations), DEFAULTS)
    renamed = latest.withColumnRenamed("org_unit_name", "catchment_area")
    return select_available(renamed, [*HOUSEHOLD_KEY, *_LIST_COLUMNS])


def worker_totals(rows: DataFrame) -> DataFrame:
    """Aggregate the measures per worker, with their display name and catchments sorted by minimum household ID."""
    catchment_totals = rows.groupBy("created_by", "catchment_area").agg(
        F.min("household_id").alias("first_household"),
        F.count("*").alias("households"),
        F.sum("members").alias("population"),
        F.count_if(F.col("members") == 0).alias("unallocated"),
        F.sum("nets").alias("nets"),
    )
    sorted_catchments = F.array_sort(
        F.collect_list(F.struct("first_household", "catchment_area"))
    )["catchment_area"]
    return catchment_totals.groupBy("created_by").agg(
        display_name("created_by").alias("worker"),
        F.array_join(sorted_catchments, ",").alias("catchments"),
        *(F.sum(measure).alias(measure) for measure in MEASURES),
    )


def worker_summary(totals: DataFrame, worker_count: int | None = None) -> DataFrame:
    """Build the summary, numbered in worker order. Allocated nets always equal required nets."""
    allocated = totals.withColumns({"nets_allocated": F.col("nets"), **bale_columns()})
    return add_row_numbers(allocated, ["worker", "created_by"], size=worker_count)


def plan_workers(registrations: DataFrame) -> DataFrame:
    """Compute the nets and bales required per field worker."""
    return worker_summary(
        *materialize_with_count(worker_totals(worker_rows(registrations)))
    )


def labelled_workers(totals: DataFrame, worker_count: int | None = None) -> DataFrame:
    """Add each worker's report label."""
    return with_labels(
        totals, "created_by", worker_label("worker", "catchments"), worker_count
    )


def worker_index(labelled: DataFrame, worker_count: int | None = None) -> DataFrame:
    """Build the report index: each worker's label, position and detail row count."""
    numbered = add_row_numbers(labelled, ["created_by"], size=worker_count)
    return numbered.select(
        "created_by", "label", "position", F.col("households").alias("detail_rows")
    )


def _detail_numbering(rows: DataFrame, row_count: int | None = None) -> GroupNumbering:
    return GroupNumbering(rows, ["household_id"], ["created_by"], row_count)


def _select_detail_columns(numbered: DataFrame) -> DataFrame:
    return select_available(
        numbered, [*HOUSEHOLD_KEY, "position", *_LIST_COLUMNS, "label"]
    )


def worker_lists(rows: DataFrame) -> DataFrame:
    """Number each worker's households in household ID order."""
    return _select_detail_columns(_detail_numbering(rows).numbered())


def report_suffix(run_at: datetime) -> str:
    """Return the suffix appended to the input name to form a run's report folder name."""
    return f"_processed_{format_run_timestamp(run_at)}"


def run_worker_plan(
    spark: SparkSession, registrations: Source, output: str, run_at: datetime
) -> DataFrame:
    """Write the worker report from a registrations table or the latest CSV export in a folder.

    Returns the plan summary. Rerunning with the same input name and `run_at` overwrites the report.
    """
    export = load_registrations(spark, registrations, WORKER_PLAN_REQUIRED_COLUMNS)
    report = OutputFolder(spark, output).folder(export.name + report_suffix(run_at))
    _, rejects = split_by_creator(export.registrations)
    if export.quarantine is not None:
        quarantined = export.quarantine.withColumnRenamed("line_id", "row_order")
        rejects = rejects.unionByName(quarantined, allowMissingColumns=True)

    (rows, row_count), _ = run_concurrently(
        spark,
        lambda: materialize_with_count(worker_rows(export.registrations)),
        lambda: report.write("rejects", rejects),
    )

    def aggregate_and_label() -> tuple[DataFrame, int, DataFrame]:
        totals_and_count = materialize_with_count(worker_totals(rows))
        return *totals_and_count, labelled_workers(*totals_and_count)

    (totals, worker_count, labels), numbering = run_concurrently(
        spark, aggregate_and_label, lambda: _detail_numbering(rows, row_count)
    )

    def write_labelled_lists() -> None:
        detail = _select_detail_columns(
            numbering.numbered(labels.select("created_by", "label"))
        )
        write_lists(
            report, detail, "created_by", lambda: worker_index(labels, worker_count)
        )

    plan, _ = run_concurrently(
        spark,
        lambda: write_summary(report, worker_summary(totals, worker_count), HEADERS),
        write_labelled_lists,
    )
    return plan
