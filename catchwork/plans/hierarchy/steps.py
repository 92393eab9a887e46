"""Individual steps of the catchment extract, run against a data directory to trace a unit through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.plans.hierarchy import catchments, units
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import read_table
from catchwork.storage import materialize


def flatten_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each unit's parent struct into ID and name columns."""
    return units.flatten_units(read_table(spark, data_dir, "org_units"))


def filter_org_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catchment-level units, regardless of parent."""
    return units.find_units(
        read_table(spark, data_dir, "org_units"), unit_level=units.CATCHMENT_LEVEL
    )


def lookup_first_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching unit and the match count for each name."""
    return units.units_by_name(read_table(spark, data_dir, "org_units"), "unit_name")


def attach_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name and level of each unit's parent by `parent_id`."""
    units_with_parent = units.with_parent_unit(read_table(spark, data_dir, "org_units"))
    return units_with_parent.select(
        "unit_id", "parent_id", "parent_unit_name", "parent_level"
    )


def descendants_at_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catchments under each district-level unit, regardless of its name."""
    org_units = read_table(spark, data_dir, "org_units")
    roots = units.find_units(org_units, unit_level=units.DISTRICT_LEVEL).select(
        F.col("unit_id").alias("root_id")
    )
    return catchments.first_descendants_at_level(
        org_units, roots, units.CATCHMENT_LEVEL
    ).select("root_id", "unit_id", "unit_name")


def write_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the district extracts and read them back the way account planning does."""
    output = OutputFolder.scratch(spark, "catchments")
    extracted = catchments.extract_catchments(read_table(spark, data_dir, "org_units"))
    catchments.write_extracts(output, materialize(extracted))
    return catchments.read_extracts(output)
