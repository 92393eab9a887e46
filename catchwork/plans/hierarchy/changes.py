"""Impact analysis for a hierarchy update: units that change facility or district, and the records affected."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.nets import nets_for
from catchwork.operators.keyed import join_lookup
from catchwork.operators.trees import find_nearest_ancestor
from catchwork.plans.hierarchy.units import (
    DISTRICT_LEVEL,
    FACILITY_LEVEL,
    flatten_units,
    units_by_name,
)
from catchwork.plans.metadata.pulls import merge_units, parse_org_units
from catchwork.session import run_concurrently
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import (
    ENVELOPES,
    load_pages,
    load_snapshot,
    find_page_errors,
)
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

_LEVELS = {"facility": FACILITY_LEVEL, "district": DISTRICT_LEVEL}


def nearest_at_level(org_units: DataFrame, level: int, name: str) -> DataFrame:
    """Return each `unit_id` with its nearest ancestor-or-self at `level` in column `name`, or null if none exists."""
    units = flatten_units(org_units).select("unit_id", "parent_id", "unit_level")
    ancestors = find_nearest_ancestor(
        units, until=F.when(F.col("unit_level") == level, F.col("unit_id"))
    )
    return ancestors.select("unit_id", F.col("found").alias(name))


def find_reassigned_units(old_units: DataFrame, new_units: DataFrame) -> DataFrame:
    """Return the units present in both hierarchies whose facility or district changed, with their old names."""
    lookup_tasks = (
        partial(nearest_at_level, units, level, f"{version}_{level_name}_id")
        for level_name, level in _LEVELS.items()
        for version, units in (("old", old_units), ("new", new_units))
    )
    ancestors = reduce(
        partial(DataFrame.join, on="unit_id"),
        run_concurrently(old_units.sparkSession, *lookup_tasks),
    )
    unchanged_flags = (
        F.equal_null(f"old_{level_name}_id", f"new_{level_name}_id")
        for level_name in _LEVELS
    )
    return old_units.select("unit_id", "unit_name").join(
        ancestors.where(~F.least(*unchanged_flags)), "unit_id"
    )


def with_impact_metrics(
    units: DataFrame, org_units: DataFrame, registrations: DataFrame, users: DataFrame
) -> DataFrame:
    """Add each unit's own `registrations`, `nets` and `accounts` counts, excluding its descendants."""
    demand = registrations.groupBy("org_unit_name")
    demand = demand.agg(
        F.count("*").alias("registrations"), F.sum(nets_for("members")).alias("nets")
    )
    unit_demand = units_by_name(org_units, "org_unit_name").join(
        demand, "org_unit_name"
    )
    assignments = users.select(
        F.explode(F.array_distinct("unit_ids")).alias("unit_id"), "user_id"
    )
    account_counts = assignments.groupBy("unit_id").agg(
        F.count_distinct("user_id").alias("accounts")
    )
    metric_cols = ["registrations", "nets", "accounts"]
    return (
        join_lookup(
            join_lookup(units, unit_demand, "unit_id"), account_counts, "unit_id"
        )
        .select(*units.columns, *metric_cols)
        .fillna(0)
    )


def run_change_impact(
    spark: SparkSession,
    org_units: Source,
    pages: Source,
    registrations: Source,
    existing_users: Source,
    output: str,
) -> DataFrame:
    """Report the units that a hierarchy update would reassign to another facility or district, with impact metrics.

    The stored snapshot is not modified. Failed pages are reported in `problems` and their units count as unchanged.
    """
    snapshot = load_snapshot(spark, org_units, "org_units")
    updates = parse_org_units(load_pages(spark, pages, ENVELOPES["org_units"]))
    impact = with_impact_metrics(
        find_reassigned_units(snapshot, materialize(merge_units(snapshot, updates))),
        snapshot,
        load_table(spark, registrations, "registrations"),
        load_table(spark, existing_users, "existing_users"),
    )
    written_impact, _ = OutputFolder(spark, output).write_all(
        impact=impact, problems=find_page_errors(updates, "unit_id")
    )
    return written_impact
