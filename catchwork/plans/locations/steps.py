"""Run individual location sync steps on a folder of tables, to trace a unit through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.locations import sync
from catchwork.sources.tables import read_table


def _load_unit_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.build_unit_hierarchy(read_table(spark, data_dir, "org_units"))


def _plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.plan_locations(
        _load_unit_hierarchy(spark, data_dir), read_table(spark, data_dir, "locations")
    )


def parent_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth of every unit connected to a root."""
    return (
        _load_unit_hierarchy(spark, data_dir)
        .where("rooted")
        .select("unit_id", "parent_id", "depth")
    )


def dedup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical unit for each name."""
    return sync.deduplicate_units_by_name(_load_unit_hierarchy(spark, data_dir)).select(
        "unit_name", "unit_id", "depth", "namesakes"
    )


def skip_existing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location names that do not exist in the clinical system yet."""
    return _plan(spark, data_dir).select("location_name", "unit_id")


def resolve_parent_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each new location's parent UUID from the existing locations or the responses received so far."""
    progress = sync.resume_locations(
        _plan(spark, data_dir), read_table(spark, data_dir, "responses")
    )
    return progress.select("location_name", "parent_uuid")


def location_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request payload for each new location."""
    return sync.build_location_requests(_plan(spark, data_dir)).select(
        "source_row", "wave", "payload"
    )
