"""Crosswalk from organisation units to clinical system locations, used to move records between the two systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.operators.keyed import first_by_name, join_lookup
from catchwork.operators.trees import find_nearest_ancestor
from catchwork.plans.delivery.outcomes import (
    responses_for_batch_id,
    is_shared_log,
    with_delivery_status,
)
from catchwork.plans.hierarchy.units import flatten_units
from catchwork.plans.locations.sync import (
    load_locations,
    build_unit_hierarchy,
    plan_locations,
    tree_batch_id,
)
from catchwork.sinks.outbox import LOCATION
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize


def get_location_uuids_by_name(
    org_units: DataFrame, locations: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each `unit_name` that has a `location_uuid`, with its `origin`: 'existing', or 'created' by the sync."""
    existing = first_by_name(locations, "location_name", "location_uuid")
    batch_responses = (
        responses_for_batch_id(tree_batch_id(org_units), responses)
        if is_shared_log(responses)
        else responses
    )
    statuses = with_delivery_status(
        plan_locations(build_unit_hierarchy(org_units), locations),
        batch_responses,
        LOCATION,
        "row_order",
    )
    created = statuses.dropna(subset="created_uuid").select(
        "location_name", "created_uuid", F.lit("created")
    )
    all_locations = existing.select(
        "location_name", "location_uuid", F.lit("existing")
    ).union(created)
    return all_locations.toDF("unit_name", "location_uuid", "origin")


def find_nearest_locations(
    org_units: DataFrame, location_lookup: DataFrame
) -> DataFrame:
    """Match each unit to a location by name, and find the nearest unit (itself or an ancestor) that has one.

    The nearest unit is null if the traversal reaches a missing parent or a cycle before finding a location.
    """
    units = join_lookup(flatten_units(org_units), location_lookup, "unit_name").fillna(
        "none", "origin"
    )
    unit_columns = ["unit_id", "unit_name", "location_uuid", "origin"]
    location = F.when(
        F.isnotnull("location_uuid"), F.struct("unit_id", "location_uuid")
    )
    return find_nearest_ancestor(
        materialize(units.select(*unit_columns, "parent_id")), until=location
    ).select(
        *unit_columns,
        F.col("found.unit_id").alias("nearest_unit_id"),
        F.col("found.location_uuid").alias("nearest_uuid"),
        F.when(F.isnotnull("found"), F.col("steps")).alias("steps_up"),
    )


def run_location_crosswalk(
    spark: SparkSession,
    org_units: Source,
    output: str,
    locations: Source | None = None,
    responses: Source | None = None,
) -> DataFrame:
    """Overwrite and return the table mapping each unit to its own or nearest clinical system location."""
    units = load_snapshot(spark, org_units, "org_units")
    location_lookup = get_location_uuids_by_name(
        units,
        load_locations(spark, locations),
        load_table(spark, responses, "responses"),
    )
    return OutputFolder(spark, output).write(
        "crosswalk", find_nearest_locations(units, location_lookup)
    )
