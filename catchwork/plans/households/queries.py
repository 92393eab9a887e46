"""Household jobs that read from a data directory. Any output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.households import (
    duplicates,
    fieldwork,
    quality,
    registry,
    sketches,
)
from catchwork.sources.tables import read_table
from catchwork.storage import scratch_folder


def household_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into the household registry in batches and return the registry."""
    registrations = read_table(spark, data_dir, "registrations")
    return registry.run_registry_merge(
        spark, registrations, scratch_folder(spark, "registry")
    )


def household_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each household's size and catchment."""
    return registry.household_versions(read_table(spark, data_dir, "registrations"))


def registration_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid entries and duplicates per facility."""
    return quality.profile_quality(read_table(spark, data_dir, "registrations"))


def reported_nets_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each worker's reported nets with the allocation rule."""
    return quality.audit_reported_nets(read_table(spark, data_dir, "registrations"))


def household_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations whose household size is implausibly large for their facility."""
    return quality.find_size_outliers(read_table(spark, data_dir, "registrations"))


def cross_worker_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return households registered by multiple workers."""
    return duplicates.find_shared_households(
        read_table(spark, data_dir, "registrations")
    )


def similar_household_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return household pairs in the same village with identical or similar head names."""
    return duplicates.find_similar_head_names(
        read_table(spark, data_dir, "registrations")
    )


def household_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster household IDs into families by shared identity card numbers."""
    return duplicates.identity_clusters(read_table(spark, data_dir, "registrations"))


def family_net_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's demand and nets saved after deduplicating by family."""
    return duplicates.plan_families(read_table(spark, data_dir, "registrations"))


def registration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily registration progress per facility."""
    return fieldwork.daily_progress(read_table(spark, data_dir, "registrations"))


def busiest_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three workers by household count in each facility."""
    return fieldwork.top_workers_by_workload(
        read_table(spark, data_dir, "registrations")
    )


def verification_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of each worker's households."""
    return fieldwork.draw_verification_sample(
        read_table(spark, data_dir, "registrations")
    )


def approx_household_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households per facility and nationally from stored daily summaries."""
    registrations = read_table(spark, data_dir, "registrations")
    return sketches.run_household_estimate(
        spark, registrations, scratch_folder(spark, "summaries")
    )


def approx_sync_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the registration sync delay per facility."""
    return sketches.estimate_sync_delay(read_table(spark, data_dir, "registrations"))


def approx_frequent_head_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent identity card numbers, which indicate placeholders entered by workers."""
    return sketches.find_frequent_card_numbers(
        read_table(spark, data_dir, "registrations")
    )
