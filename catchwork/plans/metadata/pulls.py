"""Parse fetched JSON pages into tables of flattened entries and a refreshed organisation hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.json_fields import get_json_integer, get_json_text
from catchwork.operators.keyed import keep_last
from catchwork.operators.ordering import continue_row_order
from catchwork.session import run_concurrently
from catchwork.sinks.groups import GroupedTable
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import (
    ENVELOPES,
    FETCH_ORDER,
    flatten_entries,
    materialize_entry_fields,
    load_pages,
    load_snapshot,
    find_page_errors,
    require_readable,
    explode_pages,
)
from catchwork.sources.tables import Source
from catchwork.storage import materialize

_PAGE_COLUMNS = ("page_id", "position", "envelope", "readable")
_ENTRY_COLUMNS = (
    *_PAGE_COLUMNS,
    "entry_id",
    "entry_name",
    "unit_level",
    "parent_id",
    "parent_name",
)


def run_collection_scan(
    spark: SparkSession,
    pages: Source,
    output: str,
    envelope: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the entries from a table of pages, or from JSON and JSON Lines files, partitioned by collection.

    Returns the entries plus one row per unreadable page. With `strict`, an unreadable page raises an error.
    """
    parsed = materialize(
        flatten_entries(explode_pages(load_pages(spark, pages, envelope))).select(
            *_ENTRY_COLUMNS
        )
    )
    if strict:
        require_readable(parsed)
    folder = OutputFolder(spark, output)
    entries = parsed.where("readable").drop("readable")
    run_concurrently(
        spark,
        lambda: folder.write(
            "unreadable_pages",
            parsed.where(~F.col("readable")).select("page_id", "envelope"),
        ),
        lambda: GroupedTable(folder.folder("entries")).replace(
            entries, "envelope", ["page_id", "position"]
        ),
    )
    return parsed


def parse_org_units(pages: DataFrame) -> DataFrame:
    """Parse the entries of organisation unit pages to match the stored unit schema."""
    parent_id = get_json_text("entry", "$.parent.id")
    parent = F.struct(
        parent_id.alias("id"), get_json_text("entry", "$.parent.name").alias("name")
    )
    fields = {
        "unit_id": get_json_text("entry", "$.id"),
        "unit_name": get_json_text("entry", "$.name"),
        "unit_level": get_json_integer("entry", "$.level"),
        "parent": F.when(parent_id.isNotNull(), parent),
    }
    return materialize_entry_fields(pages, fields)


def merge_units(org_units: DataFrame, fetched_units: DataFrame) -> DataFrame:
    """Upsert the fetched units into the stored units, recording each unit's change type in `change`.

    A unit missing from the fetch is retained, since its page may have failed.
    """
    unit = F.struct("unit_name", "unit_level", "parent")
    latest = keep_last(fetched_units.dropna(subset="unit_id"), ["unit_id"], FETCH_ORDER)
    joined = org_units.select("unit_id", "row_order", unit.alias("old")).join(
        latest.select("unit_id", *FETCH_ORDER, unit.alias("new")), "unit_id", "full"
    )

    def has_changed(field: str) -> Column:
        return (
            F.isnotnull("old")
            & F.isnotnull("new")
            & ~F.equal_null(f"old.{field}", f"new.{field}")
        )

    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "unseen")
        .when(
            has_changed("unit_name")
            | has_changed("unit_level")
            | has_changed("parent.id"),
            "updated",
        )
        .otherwise("unchanged")
    )
    change_columns = (
        change_type.alias("change"),
        has_changed("unit_name").alias("renamed"),
        has_changed("parent.id").alias("moved"),
    )
    return joined.withColumn("unit", F.coalesce("new", "old")).select(
        "unit_id", "unit.*", "row_order", *change_columns, *FETCH_ORDER
    )


def run_unit_refresh(
    spark: SparkSession, org_units: Source, pages: Source, output: str
) -> DataFrame:
    """Merge newly fetched units into the stored hierarchy, write it as a new snapshot, and return the changes.

    New units follow the stored ones in `row_order`, so existing lookups by name return the same result.
    """
    stored_units = load_snapshot(spark, org_units, "org_units")
    fetched_units = parse_org_units(load_pages(spark, pages, ENVELOPES["org_units"]))
    merged = materialize(merge_units(stored_units, fetched_units))

    inserted = continue_row_order(
        merged.where(F.isnull("row_order")), FETCH_ORDER, stored_units
    )
    numbered = merged.dropna(subset="row_order").unionByName(inserted)
    refreshed_units = numbered.select(
        "unit_id", "unit_name", "unit_level", "parent", "row_order"
    )
    OutputFolder(spark, output).write_all(
        org_units=refreshed_units, problems=find_page_errors(fetched_units, "unit_id")
    )
    return merged.select(
        "unit_id",
        "change",
        "unit_name",
        "unit_level",
        F.col("parent.id").alias("parent_id"),
        "renamed",
        "moved",
    )
