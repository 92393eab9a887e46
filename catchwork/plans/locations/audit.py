"""Audit the location sync for name collisions and for drift between the clinical system and the hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.payloads import build_parent_update_payload
from catchwork.operators.keyed import first_by_name, join_lookup
from catchwork.plans.locations.sync import (
    deduplicate_units_by_name,
    build_unit_hierarchy,
)


def find_name_collisions(org_units: DataFrame) -> DataFrame:
    """Return units dropped by name deduplication, with the number of children reparented to the retained unit."""
    rooted_units = build_unit_hierarchy(org_units).where("rooted")
    retained_units = (
        deduplicate_units_by_name(rooted_units)
        .where(F.col("namesakes") > 1)
        .select(
            "unit_name",
            F.col("unit_id").alias("winner_id"),
            "namesakes",
            F.col("parent_name").alias("winner_parent"),
        )
    )
    child_counts = rooted_units.groupBy(F.col("parent_id").alias("unit_id")).agg(
        F.count("*").alias("adopted_children")
    )
    return (
        join_lookup(rooted_units, retained_units, "unit_name", "inner")
        .where(F.col("unit_id") != F.col("winner_id"))
        .join(child_counts, "unit_id", "left")
        .select(
            "unit_id",
            "unit_name",
            "depth",
            "winner_id",
            "namesakes",
            F.coalesce("adopted_children", F.lit(0)).alias("adopted_children"),
            F.equal_null("parent_name", "winner_parent").alias("same_parent_name"),
        )
    )


def find_drift(locations: DataFrame, org_units: DataFrame) -> DataFrame:
    """Classify each existing location as unmatched, duplicate, correct, missing its parent or under the wrong parent.

    `depth` is the depth of the matching unit in the hierarchy.
    """
    expected = deduplicate_units_by_name(build_unit_hierarchy(org_units)).select(
        "unit_name", "depth", "parent_name"
    )
    first_rows = locations.groupBy("location_name").agg(
        F.min("row_order").alias("first_row")
    )
    name_lookup = first_rows.join(
        expected.toDF("location_name", "depth", "expected_parent"),
        "location_name",
        "left",
    )
    parents = locations.select("location_uuid", "location_name").toDF(
        "parent_uuid", "actual_parent"
    )
    verdict = (
        F.when(F.isnull("depth"), "not_in_tree")
        .when(F.col("row_order") > F.col("first_row"), "duplicate")
        .when(F.equal_null("expected_parent", "actual_parent"), "ok")
        .when(F.isnull("actual_parent"), "parent_missing")
        .otherwise("wrong_parent")
    )
    return (
        join_lookup(locations, name_lookup, "location_name")
        .join(parents, "parent_uuid", "left")
        .select(
            "location_uuid",
            "location_name",
            "expected_parent",
            "actual_parent",
            verdict.alias("verdict"),
            "depth",
        )
    )


def plan_repairs(locations: DataFrame, org_units: DataFrame) -> DataFrame:
    """Plan an update for each location whose parent does not match the hierarchy.

    The `action` is 'move', 'detach' for a root, or 'wait' if the expected parent has no location yet.
    Apply updates in `wave` order, so that parents are repaired before their children.
    """
    parent_mismatches = find_drift(locations, org_units).where(
        F.col("verdict").isin("parent_missing", "wrong_parent")
    )
    parent_uuids = first_by_name(locations, "location_name", "location_uuid").select(
        F.col("location_name").alias("expected_parent"),
        F.nullif("location_uuid", F.lit("")).alias("parent_uuid"),
    )
    action = (
        F.when(F.isnull("expected_parent"), "detach")
        .when(F.isnull("parent_uuid"), "wait")
        .otherwise("move")
    )
    return join_lookup(parent_mismatches, parent_uuids, "expected_parent").select(
        "location_uuid",
        "location_name",
        F.col("depth").alias("wave"),
        action.alias("action"),
        "expected_parent",
        "parent_uuid",
        F.when(action != "wait", build_parent_update_payload()).alias("payload"),
    )
