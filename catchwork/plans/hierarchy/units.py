"""Flattened views and lookups of the organisation units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.operators.keyed import first_by_name

COUNTRY_LEVEL = 1
DISTRICT_LEVEL = 3
FACILITY_LEVEL = 4
CATCHMENT_LEVEL = 5
# A district is represented by its health office, whose unit name is the district name plus this suffix.
DISTRICT_SUFFIX = "-DHO"


def flatten_units(org_units: DataFrame) -> DataFrame:
    """Flatten the `parent` struct into `parent_id` and `parent_name`. The embedded name may be stale."""
    return org_units.withColumns(
        {"parent_id": F.col("parent.id"), "parent_name": F.col("parent.name")}
    ).drop("parent")


def find_units(org_units: DataFrame, **filters: str | int) -> DataFrame:
    """Return flattened units matching equality filters such as `unit_level=5`, which are pushed down to the scan."""
    units = flatten_units(org_units)
    for column, value in filters.items():
        units = units.where(F.col(column) == value)
    return units


def with_parent_unit(org_units: DataFrame) -> DataFrame:
    """Flatten units and self-join to add `parent_unit_name` and `parent_level`; both are null for an unknown parent."""
    parents = org_units.select("unit_id", "unit_name", "unit_level").toDF(
        "parent_id", "parent_unit_name", "parent_level"
    )
    return flatten_units(org_units).join(parents, "parent_id", "left")


def units_by_name(org_units: DataFrame, name_col: str) -> DataFrame:
    """Build a lookup keyed by `name_col` with the first matching `unit_id` and `n_matches` for each unit name."""
    return first_by_name(org_units, "unit_name", "unit_id").withColumnRenamed(
        "unit_name", name_col
    )
