"""Queries that backfill the streaming jobs from stored tables, keeping state in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.operators.batches import split_by_key, split_by_time
from catchwork.plans.hierarchy.catchments import extract_catchments
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.exports import FILE_KEY
from catchwork.sources.tables import read_table
from catchwork.streaming.delivery import AccountTurnaround, DeliveryRates
from catchwork.streaming.fieldwork import (
    DistinctForms,
    HourlyDistrictRegistrations,
    WorkerSessions,
)
from catchwork.streaming.plans import LiveFacilityPlan, LiveFolderTotals, LiveWorkerPlan

NUM_BATCHES = 3
ARRIVAL_COLUMNS = {
    "registrations": "synced_at",
    "responses": "logged_at",
    "roster_fuzzy": "submitted_at",
}


def _read_arrival_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    return split_by_time(
        read_table(spark, data_dir, table), ARRIVAL_COLUMNS[table], NUM_BATCHES
    )


def stream_facility_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registrations and return the distribution plan per facility."""
    job = LiveFacilityPlan(OutputFolder.scratch(spark, "live-facilities"))
    return job.backfill(_read_arrival_batches(spark, data_dir, "registrations"))


def stream_worker_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registrations and corrections and return the distribution plan per worker."""
    job = LiveWorkerPlan(OutputFolder.scratch(spark, "live-workers"))
    return job.backfill(_read_arrival_batches(spark, data_dir, "registrations"))


def stream_export_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay export files in arbitrary order and return the totals per drop folder."""
    job = LiveFolderTotals(OutputFolder.scratch(spark, "live-folders"))
    return job.backfill(
        split_by_key(read_table(spark, data_dir, "export_lines"), FILE_KEY, NUM_BATCHES)
    )


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registrations and return the deduplicated forms."""
    job = DistinctForms(OutputFolder.scratch(spark, "forms"))
    return job.backfill(_read_arrival_batches(spark, data_dir, "registrations"))


def stream_district_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time registrations by district and hour."""
    catchments = extract_catchments(read_table(spark, data_dir, "org_units"))
    job = HourlyDistrictRegistrations(
        OutputFolder.scratch(spark, "district-hours"), catchments
    )
    return job.backfill(_read_arrival_batches(spark, data_dir, "registrations"))


def stream_worker_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each worker's registrations into fieldwork sessions."""
    job = WorkerSessions(OutputFolder.scratch(spark, "outings"))
    return job.backfill(_read_arrival_batches(spark, data_dir, "registrations"))


def stream_delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, rejections and server failures per job over a one-hour sliding window."""
    job = DeliveryRates(OutputFolder.scratch(spark, "delivery-rates"))
    return job.backfill(_read_arrival_batches(spark, data_dir, "responses"))


def stream_account_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account request with its wait time and an overdue flag."""
    job = AccountTurnaround(OutputFolder.scratch(spark, "turnaround"))
    return job.backfill(
        *(_read_arrival_batches(spark, data_dir, table) for table in job.feeds)
    )
