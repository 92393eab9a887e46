"""Paths, ancestor closure and integrity checks for the organisation hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.text import fold
from catchwork.operators.columns import true_condition_names
from catchwork.operators.keyed import join_lookup
from catchwork.operators.trees import (
    build_ancestor_chains,
    find_nearest_ancestor,
    flag_cycle_members,
)
from catchwork.plans.hierarchy.units import (
    CATCHMENT_LEVEL,
    COUNTRY_LEVEL,
    flatten_units,
    with_parent_unit,
)
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source


def unit_paths(org_units: DataFrame) -> DataFrame:
    """Return each unit's root, depth, ID path and the names at levels 1 to 5; all are null in or below a cycle."""
    chains = build_ancestor_chains(flatten_units(org_units), "unit_name", "unit_level")
    chains = chains.withColumn("chain", F.when(F.col("rooted"), F.col("chain")))

    def get_name_at_level(level: int) -> Column:
        return F.get(F.filter("chain", lambda unit: unit["unit_level"] == level), 0)[
            "unit_name"
        ]

    ids_from_root = F.reverse("chain.unit_id")
    return chains.select(
        "unit_id",
        F.get(ids_from_root, 0).alias("root_id"),
        (F.array_size("chain") - 1).alias("depth"),
        F.concat(F.lit("/"), F.array_join(ids_from_root, "/")).alias("id_path"),
        *(
            get_name_at_level(level).alias(f"level_{level}")
            for level in range(COUNTRY_LEVEL, CATCHMENT_LEVEL + 1)
        ),
    )


def ancestor_pairs(org_units: DataFrame) -> DataFrame:
    """Pair every unit with itself and with each of its ancestors."""
    chains = build_ancestor_chains(flatten_units(org_units), "unit_level")
    return chains.select(
        "unit_id", F.posexplode("chain").alias("distance", "ancestor")
    ).select(
        "unit_id",
        F.col("ancestor.unit_id").alias("ancestor_id"),
        "distance",
        F.col("ancestor.unit_level").alias("ancestor_level"),
    )


def run_ancestor_closure(
    spark: SparkSession, org_units: Source, output_dir: str
) -> DataFrame:
    """Write and return the closure table, so a subtree can be selected by filtering on `ancestor_id`."""
    pairs = ancestor_pairs(load_snapshot(spark, org_units, "org_units"))
    return OutputFolder(spark, output_dir).write(
        "ancestors", pairs.sortWithinPartitions("ancestor_id")
    )


def validate_hierarchy(org_units: DataFrame) -> DataFrame:
    """Return one row per unit and integrity violation that would affect extraction, matching or location sync."""
    sibling_key = ["parent_id", "folded_name"]
    child_units = (
        flatten_units(org_units)
        .where(F.isnotnull("parent_id"))
        .withColumn("folded_name", fold("unit_name"))
    )
    duplicate_names = (
        child_units.groupBy(sibling_key)
        .agg(F.count("*").alias("namesakes"))
        .where(F.col("namesakes") > 1)
    )
    cycle_flags = flag_cycle_members(
        find_nearest_ancestor(flatten_units(org_units).select("unit_id", "parent_id"))
    ).select("unit_id", "in_ring")
    units = join_lookup(
        with_parent_unit(org_units).withColumn("folded_name", fold("unit_name")),
        duplicate_names,
        sibling_key,
    )

    has_parent = F.isnotnull("parent_unit_name")
    checks = {
        "extra_root": F.isnull("parent_id") & (F.col("unit_level") != COUNTRY_LEVEL),
        "unknown_parent": F.isnotnull("parent_id") & ~has_parent,
        "in_ring": F.col("in_ring"),
        "below_ring": ~F.col("in_ring"),
        "level_gap": F.col("unit_level") != F.col("parent_level").cast("bigint") + 1,
        "stale_parent_name": has_parent
        & ~F.equal_null("parent_name", "parent_unit_name"),
        "sibling_namesake": F.isnotnull("namesakes"),
    }
    problem = F.explode(true_condition_names(checks))
    return units.join(cycle_flags, "unit_id", "left").select(
        "unit_id", problem.alias("problem"), "unit_name"
    )
