"""Run the location jobs on a folder of tables. All output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.locations import audit, crosswalk, sync
from catchwork.sources.tables import read_table, read_tables
from catchwork.storage import scratch_folder


def location_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one request per distinct unit name missing from the clinical system, parents first."""
    org_units, locations = read_tables(spark, data_dir, "org_units", "locations")
    return sync.run_location_plan(
        spark, org_units, scratch_folder(spark, "location-plan"), locations
    )


def location_sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of an interrupted location sync, flagging the locations that are ready to send."""
    org_units, responses, locations = read_tables(
        spark, data_dir, "org_units", "responses", "locations"
    )
    return sync.run_location_resume(
        spark, org_units, responses, scratch_folder(spark, "location-resume"), locations
    )


def location_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units that the sync merges because they share a name."""
    return audit.find_name_collisions(read_table(spark, data_dir, "org_units"))


def location_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clinical system's locations with the organisation hierarchy."""
    return audit.find_drift(
        *read_tables(spark, data_dir, "locations", "org_units")
    ).drop("depth")


def location_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the updates that move misplaced locations under their correct parents."""
    return audit.plan_repairs(*read_tables(spark, data_dir, "locations", "org_units"))


def unit_location_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unit to its clinical system location, falling back to the nearest ancestor that has one."""
    org_units, locations, responses = read_tables(
        spark, data_dir, "org_units", "locations", "responses"
    )
    return crosswalk.run_location_crosswalk(
        spark, org_units, scratch_folder(spark, "crosswalk"), locations, responses
    )
