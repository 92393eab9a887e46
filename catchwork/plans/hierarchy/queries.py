"""Hierarchy jobs that read from a data directory. Any output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.hierarchy import catchments, changes, coverage, tree
from catchwork.sources.tables import read_table, read_tables
from catchwork.storage import scratch_folder


def district_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract catchment areas, write them per district and return them."""
    org_units = read_table(spark, data_dir, "org_units")
    return catchments.run_catchment_extract(
        spark, org_units, scratch_folder(spark, "catchments")
    ).drop("row_order")


def org_unit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's depth, root, ID path and the names at levels 1 to 5."""
    return tree.unit_paths(read_table(spark, data_dir, "org_units"))


def org_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the closure table of ancestor-descendant pairs."""
    return tree.run_ancestor_closure(
        spark,
        read_table(spark, data_dir, "org_units"),
        scratch_folder(spark, "closure"),
    )


def org_tree_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integrity violations in the organisation hierarchy."""
    return tree.validate_hierarchy(read_table(spark, data_dir, "org_units"))


def hierarchy_net_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up households, population and nets from catchment to country level."""
    tables = read_tables(spark, data_dir, "registrations", "org_units")
    return coverage.run_need_rollup(spark, *tables, scratch_folder(spark, "rollup"))


def facility_name_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the facility parsed from each catchment name with the catchment's parent unit."""
    return coverage.check_facility_names(
        *read_tables(spark, data_dir, "registrations", "org_units")
    )


def catchment_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catchment areas the campaign may miss because they have no registrations or no user account."""
    return coverage.coverage_gaps(
        *read_tables(spark, data_dir, "org_units", "registrations", "existing_users")
    )


def tree_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units whose facility or district changed in the newer snapshot, with their registrations, nets and accounts."""
    tables = read_tables(
        spark, data_dir, "org_units", "api_pages", "registrations", "existing_users"
    )
    return changes.run_change_impact(
        spark, *tables, scratch_folder(spark, "change-impact")
    )
