"""Distribution queries over a directory of tables. Any output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.functions.clock import DEFAULT_RUN_AT
from catchwork.plans.distribution import drop_folders, facility, logistics, worker
from catchwork.sinks.report import write_detail
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import read_table
from catchwork.storage import materialize, scratch_folder


def facility_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facility report and return its nets and bales per health facility and nationally."""
    registrations = read_table(spark, data_dir, "registrations")
    return facility.run_facility_plan(
        spark, registrations, scratch_folder(spark, "facility-plan"), DEFAULT_RUN_AT
    )


def worker_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the worker report and return its nets and bales per field worker, with households deduplicated."""
    registrations = read_table(spark, data_dir, "registrations")
    return worker.run_worker_plan(
        spark, registrations, scratch_folder(spark, "worker-plan"), DEFAULT_RUN_AT
    )


def facility_report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each facility's household distribution list."""
    detail = facility.facility_lists(
        facility.facility_rows(read_table(spark, data_dir, "registrations"))
    )
    return write_detail(
        OutputFolder.scratch(spark, "facility-lists"), detail, "facility"
    )


def worker_report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each worker's household distribution list."""
    registrations = read_table(spark, data_dir, "registrations")
    report = OutputFolder.scratch(spark, "worker-lists")
    report.write("rejects", worker.split_by_creator(registrations)[1])
    return write_detail(
        report,
        worker.worker_lists(materialize(worker.worker_rows(registrations))),
        "created_by",
    )


def facility_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short, sanitized label and a position for each facility's report section."""
    totals = facility.facility_totals(
        facility.facility_rows(read_table(spark, data_dir, "registrations"))
    )
    return facility.facility_index(
        facility.labelled_facilities(
            materialize(totals.select("facility", "detail_rows"))
        )
    )


def worker_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short, sanitized label and a position for each worker's report section."""
    rows = worker.worker_rows(read_table(spark, data_dir, "registrations"))
    return worker.worker_index(
        worker.labelled_workers(materialize(worker.worker_totals(rows)))
    )


def village_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated demand per catchment area and village."""
    return logistics.plan_villages(read_table(spark, data_dir, "registrations"))


def plan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference in nets between the facility and worker plans by facility and reason."""
    return logistics.reconcile_plans(read_table(spark, data_dir, "registrations"))


def allocation_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's demand under caps of two to six nets per household."""
    return logistics.compare_net_caps(read_table(spark, data_dir, "registrations"))


def stock_rationing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's bale allocation when stock covers 80% of demand."""
    return logistics.allocate_stock(read_table(spark, data_dir, "registrations"))


def bale_packing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each household's nets to bales."""
    return logistics.pack_bales(read_table(spark, data_dir, "registrations"))


def net_demand_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate demand by facility, registration type and nets per household, with subtotals."""
    return logistics.tabulate_demand(read_table(spark, data_dir, "registrations"))


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CSV export in each drop folder."""
    return drop_folders.latest_exports(
        read_table(spark, data_dir, "export_lines"), DEFAULT_RUN_AT
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the present and missing columns of each export."""
    return drop_folders.check_headers(read_table(spark, data_dir, "export_lines"))


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each folder's latest export into typed rows, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return drop_folders.run_export_ingest(
        spark, lines, scratch_folder(spark, "export-ingest")
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the households that differ between each folder's two latest exports."""
    return drop_folders.compare_exports(read_table(spark, data_dir, "export_lines"))


def drop_folder_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a facility plan for each drop folder from raw CSV text."""
    lines = read_table(spark, data_dir, "export_lines")
    return drop_folders.run_drop_folder_plans(
        spark, lines, scratch_folder(spark, "folder-plans")
    )
