"""Audits of what existing accounts can access and where their owners actually work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.names import login_of
from catchwork.functions.numbers import total
from catchwork.operators.keyed import join_lookup
from catchwork.operators.trees import build_ancestor_chains
from catchwork.plans.hierarchy.coverage import user_unit_assignments
from catchwork.plans.hierarchy.units import (
    CATCHMENT_LEVEL,
    flatten_units,
    units_by_name,
)
from catchwork.storage import materialize


def audit_workers(
    registrations: DataFrame, existing_users: DataFrame, org_units: DataFrame
) -> DataFrame:
    """Look up each registering worker's account and count their registrations inside and outside its units."""
    counts = (
        registrations.dropna(subset="created_by")
        .groupBy("created_by", "org_unit_name")
        .count()
    )
    accounts = existing_users.groupBy(F.col("username").alias("login")).agg(
        F.min("user_id").alias("user_id")
    )
    assignments = (
        user_unit_assignments(existing_users)
        .join(org_units, "unit_id")
        .select(
            "user_id",
            F.col("unit_name").alias("org_unit_name"),
            F.lit(True).alias("assigned"),
        )
        .distinct()
    )
    counts = join_lookup(
        counts.withColumn("login", login_of(F.col("created_by"))), accounts, "login"
    )
    counts = join_lookup(
        counts, units_by_name(org_units, "org_unit_name"), "org_unit_name"
    )
    is_known_unit = F.isnotnull("n_matches")
    is_assigned = F.isnotnull("assigned")
    return (
        join_lookup(counts, assignments, ["user_id", "org_unit_name"])
        .groupBy("created_by", "login", "user_id")
        .agg(
            F.sum("count").alias("registrations"),
            total("count", ~is_known_unit).alias("unknown_unit"),
            total("count", is_assigned).alias("inside"),
            total("count", is_known_unit & ~is_assigned).alias("outside"),
        )
    )


def access_scopes(existing_users: DataFrame, org_units: DataFrame) -> DataFrame:
    """Count the units and catchments each account can access through its assigned units.

    Subtrees are either nested or disjoint, so an account's scope is the sum of the subtree sizes of its
    outermost assignments. This avoids joining accounts to their descendant units.
    """
    # All units in a cycle share the same subtree, so use the cycle's minimum ID as their canonical root.
    subtree_root = F.when(F.col("in_ring"), F.array_min("chain.unit_id")).otherwise(
        F.col("unit_id")
    )
    units = build_ancestor_chains(flatten_units(org_units), "unit_level").select(
        "unit_id",
        F.get("chain.unit_level", 0).alias("unit_level"),
        subtree_root.alias("top"),
        F.col("chain.unit_id").alias("chain"),
    )
    subtree_sizes = (
        units.select(F.explode("chain").alias("top"), "unit_level")
        .groupBy("top")
        .agg(
            F.count("*").alias("visible_units"),
            F.count_if(F.col("unit_level") == CATCHMENT_LEVEL).alias(
                "visible_catchments"
            ),
        )
    )

    assignments = materialize(
        user_unit_assignments(existing_users).join(units, "unit_id", "left")
    )
    assigned_roots = assignments.select("user_id", "top").dropna()
    ancestors = assignments.select(
        "user_id",
        "top",
        F.explode(F.array_remove("chain", F.col("top"))).alias("outer"),
    )
    nested_roots = ancestors.join(
        assigned_roots.toDF("user_id", "outer"), ["user_id", "outer"], "semi"
    )
    outermost_roots = assigned_roots.subtract(nested_roots.select("user_id", "top"))
    visible_counts = (
        join_lookup(outermost_roots, subtree_sizes, "top")
        .groupBy("user_id")
        .agg(
            F.sum("visible_units").alias("visible_units"),
            F.sum("visible_catchments").alias("visible_catchments"),
        )
    )
    assignment_counts = assignments.groupBy("user_id").agg(
        F.count("top").alias("assigned_units"),
        F.count_if(F.isnull("top")).alias("unknown_units"),
        F.min("unit_level").alias("top_level"),
    )
    metric_cols = [
        "assigned_units",
        "unknown_units",
        "visible_units",
        "visible_catchments",
    ]
    return (
        existing_users.join(assignment_counts, "user_id", "left")
        .join(visible_counts, "user_id", "left")
        .fillna(0, metric_cols)
        .select("user_id", "username", *metric_cols, "top_level")
    )
