"""Sync the organisation hierarchy to the clinical system, which identifies locations by name only.

A child's request needs its parent's assigned UUID, so the sync runs in waves: plan, send the ready
requests, then resume with the responses until none remain. All waves of a hierarchy belong to one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.payloads import DEFAULT_SOURCE_LABEL, build_location_payload
from catchwork.operators.keyed import first_by_name, keep_first, join_lookup
from catchwork.operators.ordering import continue_row_order
from catchwork.operators.trees import find_nearest_ancestor, flag_cycle_members
from catchwork.plans.delivery.outcomes import (
    responses_for_batch_id,
    with_delivery_status,
)
from catchwork.plans.hierarchy.units import with_parent_unit
from catchwork.session import run_concurrently
from catchwork.sinks.outbox import (
    LOCATION,
    to_outbox_requests,
    with_batch_id,
    write_outbox,
)
from catchwork.sinks.tables import OutputFolder, batch_digest
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, empty_table, load_table
from catchwork.storage import materialize


def build_unit_hierarchy(org_units: DataFrame) -> DataFrame:
    """Return the `find_nearest_ancestor` result with each unit's `depth` and its parent's ID and name.

    The parent name comes from the parent's own record. `rooted` is false for units in or below a cycle.
    """
    units = with_parent_unit(org_units).select(
        "unit_id",
        "unit_name",
        "row_order",
        "parent_id",
        F.col("parent_unit_name").alias("parent_name"),
    )
    parent_id = F.when(F.col("steps") > 0, F.col("parent_id"))
    return find_nearest_ancestor(units).withColumns(
        {"depth": F.col("steps"), "parent_id": parent_id, "rooted": F.col("ends")}
    )


def tree_batch_id(org_units: DataFrame) -> str:
    """Compute a hierarchy's request batch ID. It changes whenever a row number maps to a different unit or name."""
    return batch_digest(org_units.select("row_order", "unit_id", "unit_name"))


def deduplicate_units_by_name(hierarchy: DataFrame) -> DataFrame:
    """Keep one rooted unit per name, with the number of units sharing that name in `namesakes`.

    The shallowest unit is kept, so a parent's name always has a lower depth than its child's.
    """
    return keep_first(
        hierarchy.where("rooted"),
        ["unit_name"],
        ["depth", "row_order", "unit_id"],
        namesakes=F.count("*"),
    )


def plan_locations(hierarchy: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the locations to create, each with its `wave` and, if the parent already exists, the parent's UUID."""
    existing = first_by_name(locations, "location_name", "location_uuid").drop(
        "n_matches"
    )
    candidates = deduplicate_units_by_name(hierarchy).withColumnsRenamed(
        {"unit_name": "location_name", "depth": "wave"}
    )
    new_locations = candidates.join(existing, "location_name", "anti")
    return join_lookup(
        new_locations, existing.toDF("parent_name", "parent_uuid"), "parent_name"
    ).select(
        "location_name", "unit_id", "wave", "parent_name", "parent_uuid", "row_order"
    )


def resume_locations(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each location's `state`, the UUIDs assigned so far, and a `ready`-to-send flag to the plan.

    A location is blocked only by a parent that was never attempted; if the parent failed, it is sent without one.
    """
    statuses = with_delivery_status(plan, responses, LOCATION, "row_order")
    statuses = materialize(
        statuses.withColumnsRenamed(
            {"delivery": "state", "created_uuid": "location_uuid"}
        )
    )
    parents = statuses.select("location_name", "state", "location_uuid").toDF(
        "parent_name", "parent_state", "assigned_uuid"
    )
    is_ready = (F.col("state") != "created") & ~F.col("parent_state").eqNullSafe(
        "pending"
    )
    return (
        statuses.join(parents, "parent_name", "left")
        .withColumns(
            {
                "parent_uuid": F.coalesce("parent_uuid", "assigned_uuid"),
                "ready": is_ready,
            }
        )
        .drop("parent_state", "assigned_uuid")
    )


def build_location_requests(
    plan: DataFrame, source_label: str = DEFAULT_SOURCE_LABEL
) -> DataFrame:
    """Build outbox rows for the planned locations."""
    return to_outbox_requests(
        plan.withColumn("payload", build_location_payload(source_label)),
        LOCATION,
        "row_order",
        F.col("wave"),
    )


def load_locations(spark: SparkSession, locations: Source | None) -> DataFrame:
    """Load the clinical system's existing locations, or return an empty table if `locations` is None."""
    return (
        empty_table(spark, "locations")
        if locations is None
        else load_snapshot(spark, locations, "locations")
    )


def run_location_plan(
    spark: SparkSession,
    org_units: Source,
    output: str,
    locations: Source | None = None,
    source_label: str = DEFAULT_SOURCE_LABEL,
) -> DataFrame:
    """Write a request for each location missing from the clinical system, by wave, and return the plan.

    `source_label` identifies the hierarchy's source system in each location's description.
    """
    units = load_snapshot(spark, org_units, "org_units")
    hierarchy, batch_id = run_concurrently(
        spark, lambda: build_unit_hierarchy(units), lambda: tree_batch_id(units)
    )
    existing = load_locations(spark, locations)
    folder = OutputFolder(spark, output)
    reject_reason = (
        F.when(F.col("in_ring"), "in_ring").otherwise("below_ring").alias("reason")
    )

    def write_requests() -> DataFrame:
        planned = materialize(plan_locations(hierarchy, existing))
        write_outbox(
            folder,
            with_batch_id(build_location_requests(planned, source_label), batch_id),
        )
        return planned

    plan, _ = run_concurrently(
        spark,
        write_requests,
        lambda: folder.write(
            "rejects",
            flag_cycle_members(hierarchy).select("unit_id", "unit_name", reject_reason),
        ),
    )
    return plan.withColumn("payload", build_location_payload(source_label)).drop(
        "row_order"
    )


def _union_created_locations(locations: DataFrame, progress: DataFrame) -> DataFrame:
    created = continue_row_order(
        progress.where(F.col("state") == "created"),
        ["wave", "location_name"],
        locations,
    )
    new_locations = created.select(
        "location_uuid", "location_name", "parent_uuid", "row_order"
    )
    return locations.unionByName(new_locations, allowMissingColumns=True)


def run_location_resume(
    spark: SparkSession,
    org_units: Source,
    responses: Source,
    output: str,
    locations: Source | None = None,
    source_label: str = DEFAULT_SOURCE_LABEL,
) -> DataFrame:
    """Apply the UUIDs assigned so far, write the next outbox, and return every planned location's state.

    The output `locations` table is overwritten with the union of the input locations and the created ones.
    """
    units = load_snapshot(spark, org_units, "org_units")
    existing = load_locations(spark, locations)
    hierarchy, batch_id = run_concurrently(
        spark, lambda: build_unit_hierarchy(units), lambda: tree_batch_id(units)
    )
    batch_responses = responses_for_batch_id(
        batch_id, load_table(spark, responses, "responses")
    )
    progress = materialize(
        resume_locations(plan_locations(hierarchy, existing), batch_responses)
    )
    folder = OutputFolder(spark, output)
    failures = progress.where(F.col("state") == "failed").select(
        "unit_id", "location_name", "wave", "error"
    )
    run_concurrently(
        spark,
        lambda: folder.write("failures", failures),
        lambda: folder.write("locations", _union_created_locations(existing, progress)),
        lambda: write_outbox(
            folder,
            with_batch_id(
                build_location_requests(progress.where("ready"), source_label), batch_id
            ),
        ),
    )
    return progress.select(
        "location_name",
        "wave",
        "state",
        "location_uuid",
        "parent_uuid",
        "ready",
        "error",
    )
