"""Entry points for scheduled runs. Each runs a streaming job over all new data and then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.hierarchy.catchments import extract_catchments
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source
from catchwork.streaming.delivery import AccountTurnaround, DeliveryRates
from catchwork.streaming.fieldwork import (
    DistinctForms,
    HourlyDistrictRegistrations,
    WorkerSessions,
)
from catchwork.streaming.plans import (
    LiveFacilityPlan,
    LiveFolderTotals,
    LiveWorkerPlan,
    WatchedDropFolders,
)


def run_live_facility_plan(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update the stored facility plan with new registrations."""
    return LiveFacilityPlan(OutputFolder(spark, output)).catch_up(inbox)


def run_live_worker_plan(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update the stored worker plan with new registrations."""
    return LiveWorkerPlan(OutputFolder(spark, output)).catch_up(inbox)


def run_live_folder_totals(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update drop folder totals with new export lines."""
    return LiveFolderTotals(OutputFolder(spark, output)).catch_up(inbox)


def run_live_drop_folders(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Update drop folder totals with new CSV files under the `exports` directory."""
    return WatchedDropFolders(OutputFolder(spark, output)).catch_up(exports)


def run_live_distinct_forms(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Deduplicate new registrations and append previously unseen forms."""
    return DistinctForms(OutputFolder(spark, output)).catch_up(inbox)


def run_live_district_hours(
    spark: SparkSession, inbox: str, org_units: Source, output: str
) -> DataFrame:
    """Update hourly district totals with new registrations."""
    catchments = extract_catchments(load_snapshot(spark, org_units, "org_units"))
    return HourlyDistrictRegistrations(
        OutputFolder(spark, output), catchments
    ).catch_up(inbox)


def run_live_worker_outings(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update worker sessions with new registrations."""
    return WorkerSessions(OutputFolder(spark, output)).catch_up(inbox)


def run_live_delivery_rates(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update sliding-window delivery rates with new responses."""
    return DeliveryRates(OutputFolder(spark, output)).catch_up(inbox)


def run_live_account_turnaround(
    spark: SparkSession, roster_inbox: str, response_inbox: str, output: str
) -> DataFrame:
    """Update account turnaround times with new requests and responses."""
    return AccountTurnaround(OutputFolder(spark, output)).catch_up(
        roster_inbox, response_inbox
    )
