"""Individual steps of the facility and worker plans over a directory of tables, for tracing reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.clock import DEFAULT_RUN_AT
from catchwork.functions.names import display_name, facility_label, worker_label
from catchwork.functions.nets import bale_columns
from catchwork.operators import columns
from catchwork.plans.distribution import drop_folders, facility, worker
from catchwork.sinks.report import select_report_columns
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.exports import (
    EXPORT_HEADERS,
    FACILITY_PLAN_REQUIRED_COLUMNS,
    FILE_KEY,
)
from catchwork.sources.tables import try_read_table, read_table
from catchwork.storage import join_path


def _read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def _facility_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return facility.facility_totals(
        facility.facility_rows(_read_registrations(spark, data_dir))
    )


def _worker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return worker.worker_totals(
        worker.worker_rows(_read_registrations(spark, data_dir))
    )


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select whichever of the nine export columns are present in the registrations."""
    return columns.select_available(
        _read_registrations(spark, data_dir), EXPORT_HEADERS
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the facility plan's required columns, validated against the stored table's own schema."""
    registrations = try_read_table(spark, join_path(data_dir, "registrations.parquet"))
    return columns.require_columns(
        registrations, FACILITY_PLAN_REQUIRED_COLUMNS
    ).select(*FACILITY_PLAN_REQUIRED_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with the facility plan's defaults and return the filled columns."""
    return columns.fill_defaults(
        _read_registrations(spark, data_dir), facility.DEFAULTS
    ).select("row_order", *facility.DEFAULTS)


def extract_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the facility from each registration's catchment name."""
    return facility.with_net_demand(_read_registrations(spark, data_dir)).select(
        "row_order", "org_unit_name", "facility"
    )


def nets_per_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nets required for each registration."""
    return facility.with_net_demand(_read_registrations(spark, data_dir)).select(
        "row_order", "members", "nets"
    )


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum population and nets per facility."""
    return _facility_totals(spark, data_dir).select("facility", "population", "nets")


def distinct_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct household IDs per facility, treating all missing IDs as one value."""
    return _facility_totals(spark, data_dir).select("facility", "households")


def unallocated_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households without nets in each plan. Only the facility plan includes negative household sizes."""
    facilities = _facility_totals(spark, data_dir).select(
        F.lit("facility"), "facility", "unallocated"
    )
    workers = _worker_totals(spark, data_dir).select(
        F.lit("worker"), "created_by", "unallocated"
    )
    return facilities.union(workers).toDF("plan", "group_key", "unallocated")


def bale_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each facility's nets into whole bales and loose nets."""
    return (
        _facility_totals(spark, data_dir)
        .select("facility", "nets")
        .withColumns(bale_columns())
    )


def national_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the facility totals and compute bales from the national net count."""
    return facility.national_totals(_facility_totals(spark, data_dir)).withColumns(
        bale_columns()
    )


def union_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the facility totals with the national total."""
    return facility.with_national_total(_facility_totals(spark, data_dir))


def summary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility plan with its columns renamed to the report headers."""
    return select_report_columns(
        facility.plan_facilities(_read_registrations(spark, data_dir)), facility.HEADERS
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registrations with a null `created_by`, which cannot be attributed to a worker."""
    valid_rows, _ = worker.split_by_creator(_read_registrations(spark, data_dir))
    return valid_rows.select("row_order", *worker.HOUSEHOLD_KEY)


def dedup_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registrations, keeping the latest row per worker and household."""
    return worker.latest_per_worker(_read_registrations(spark, data_dir)).select(
        *worker.HOUSEHOLD_KEY, "row_order", "superseded"
    )


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's deduplicated households with the report's detail columns."""
    return worker.worker_rows(_read_registrations(spark, data_dir))


def worker_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's display name in the report."""
    creators = (
        _read_registrations(spark, data_dir).select("created_by").dropna().distinct()
    )
    return creators.withColumn("worker", display_name("created_by"))


def catchment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catchments in which each worker registered households."""
    return _worker_totals(spark, data_dir).select("created_by", "catchments")


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's sort position in the summary."""
    return worker.plan_workers(_read_registrations(spark, data_dir)).select(
        "worker", "created_by", "position"
    )


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's row number within its facility's list."""
    return facility.facility_lists(
        facility.with_net_demand(_read_registrations(spark, data_dir)).select(
            "row_order", "facility"
        )
    )


def group_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each group in both reports, before label collisions are resolved."""
    facilities = _facility_totals(spark, data_dir).select(
        F.lit("facility"), "facility", facility_label("facility")
    )
    workers = _worker_totals(spark, data_dir).select(
        F.lit("worker"), "created_by", worker_label("worker", "catchments")
    )
    return facilities.union(workers).toDF("plan", "group_key", "label")


def run_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the facility and worker report names for each drop folder's latest export."""
    latest = drop_folders.latest_exports(
        read_table(spark, data_dir, "export_lines"), DEFAULT_RUN_AT
    ).dropna()
    facility_report = F.lit(facility.report_name(DEFAULT_RUN_AT)).alias(
        "facility_report"
    )
    return latest.select(
        *FILE_KEY, facility_report, F.col("run_label").alias("worker_report")
    )


def write_grouped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a facility report and return its row count and nets per label, for validation against the plan."""
    output = OutputFolder.scratch(spark, "facility-plan")
    facility.run_facility_plan(
        spark, _read_registrations(spark, data_dir), output.root, DEFAULT_RUN_AT
    )
    detail = output.folder(facility.report_name(DEFAULT_RUN_AT)).read("detail")
    return detail.groupBy("label", "facility").agg(
        F.count("*").alias("detail_rows"), F.sum("nets").alias("nets")
    )
