"""Extract each district's catchment areas, used for roster matching in account planning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.operators.trees import propagate_to_ancestors, find_nearest_ancestor
from catchwork.plans.hierarchy.units import (
    CATCHMENT_LEVEL,
    DISTRICT_SUFFIX,
    flatten_units,
    units_by_name,
)
from catchwork.session import run_concurrently
from catchwork.sinks.catchment_lists import write_catchment_lists
from catchwork.sinks.groups import GroupedTable
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source
from catchwork.storage import materialize

_UNIT_COLUMNS = ["unit_id", "unit_name", "unit_level", "parent_id", "parent_name"]
_EXTRACT_COLUMNS = ["district", *_UNIT_COLUMNS, "root_id", "n_matches", "row_order"]


def district_roots(org_units: DataFrame) -> DataFrame:
    """Return each `district` with the first unit matching its name (`root_id`) and the number of matches."""
    offices = units_by_name(
        org_units.where(F.col("unit_name").endswith(DISTRICT_SUFFIX)), "office"
    )
    district = F.left("office", F.length("office") - len(DISTRICT_SUFFIX))
    return offices.select(
        district.alias("district"), F.col("unit_id").alias("root_id"), "n_matches"
    )


def first_descendants_at_level(
    org_units: DataFrame, roots: DataFrame, level: int
) -> DataFrame:
    """Return the first descendant at `level` on each path from each root, along with the root's columns.

    `root_id` must be unique in `roots`. Units are joined to their nearest root, then propagated from root to root.
    """
    units = flatten_units(org_units)
    is_at_level = F.col("unit_level").eqNullSafe(level)
    units_with_roots = units.join(
        roots.select(F.col("root_id").alias("unit_id"), F.struct("*").alias("root")),
        "unit_id",
        "left",
    )
    # Drop the parent edge of units at the target level so their descendants are unreachable from higher roots.
    pruned_parent_id = F.when(~is_at_level, F.col("parent_id")).alias("parent_id")
    pruned_tree = units_with_roots.where(~is_at_level | F.isnotnull("root")).select(
        "unit_id", pruned_parent_id, "root"
    )
    ancestors = find_nearest_ancestor(materialize(pruned_tree), until=F.col("root"))
    nearest_roots = (
        ancestors.select("unit_id", "found").dropna().toDF("parent_id", "nearest")
    )
    root_edges = (
        ancestors.dropna(subset="root")
        .join(nearest_roots, "parent_id")
        .select("root", "nearest")
    )
    descendants = propagate_to_ancestors(
        units.where(is_at_level).join(nearest_roots, "parent_id"), "nearest", root_edges
    )
    return descendants.select(*units.columns, "nearest.*").where(
        F.col("unit_id") != F.col("root_id")
    )


def extract_catchments(
    org_units: DataFrame, districts: Sequence[str] | None = None
) -> DataFrame:
    """Return the catchment areas of the given districts (all by default)."""
    roots = district_roots(org_units)
    if districts is not None:
        roots = roots.where(F.col("district").isin(list(districts)))
    return first_descendants_at_level(org_units, roots, CATCHMENT_LEVEL).select(
        _EXTRACT_COLUMNS
    )


def stored_extracts(output: OutputFolder) -> GroupedTable:
    """Return the table of per-district catchment extracts in an output folder."""
    return GroupedTable(output.folder("catchments"))


def write_extracts(output: OutputFolder, catchments: DataFrame) -> None:
    """Overwrite the extracts of the districts in `catchments`, leaving other districts unchanged."""
    stored_extracts(output).replace(catchments, "district", ["row_order"])


def read_extracts(
    output: OutputFolder, districts: Sequence[str] | None = None
) -> DataFrame:
    """Read the stored extracts of the given districts (all by default)."""
    return stored_extracts(output).read(districts)


def _district_problems(
    org_units: DataFrame, catchments: DataFrame, districts: Sequence[str] | None
) -> DataFrame:
    expected = district_roots(org_units)
    if districts is not None:
        requested = org_units.sparkSession.createDataFrame(
            [(name,) for name in set(districts)], "district string"
        )
        expected = requested.join(expected, "district", "left")
    problem = F.when(F.isnull("root_id"), "unknown_district").otherwise("no_catchments")
    missing_districts = expected.join(
        catchments.select("district").distinct(), "district", "anti"
    )
    return missing_districts.select("district", problem.alias("problem"))


def _extract_to(
    write_fn: Callable[[OutputFolder, DataFrame], None],
    spark: SparkSession,
    org_units: Source,
    output: str,
    districts: Sequence[str] | None,
) -> DataFrame:
    units = load_snapshot(spark, org_units, "org_units")
    districts = [districts] if isinstance(districts, str) else districts
    catchments = materialize(extract_catchments(units, districts))
    folder = OutputFolder(spark, output)
    run_concurrently(
        spark,
        lambda: write_fn(folder, catchments),
        lambda: folder.write(
            "problems", _district_problems(units, catchments, districts)
        ),
    )
    return catchments


def run_catchment_extract(
    spark: SparkSession,
    org_units: Source,
    output: str,
    districts: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return the catchment areas of the given districts (all by default).

    A district that is unknown or has no catchments keeps its previous extract and is reported in `problems`.
    """
    return _extract_to(write_extracts, spark, org_units, output, districts)


def run_catchment_list(
    spark: SparkSession,
    org_units: Source,
    output: str,
    districts: Sequence[str] | None = None,
) -> DataFrame:
    """Write a catchment area CSV for each given district (all by default), for correction before provisioning.

    A district that is unknown or has no catchments is skipped and reported in `problems`.
    """
    return _extract_to(write_catchment_lists, spark, org_units, output, districts)
