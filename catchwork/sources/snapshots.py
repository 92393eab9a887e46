"""Read snapshots fetched from the health systems as JSON pages of the form {"<envelope>": [entries]}."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.json_fields import (
    get_json_integer,
    is_object,
    get_array_items,
    parse_strict_json,
    get_json_text,
)
from catchwork.functions.text import is_blank
from catchwork.operators.columns import require_columns
from catchwork.operators.keyed import keep_last
from catchwork.operators.ordering import add_row_numbers
from catchwork.sources.tables import Source, try_read_table
from catchwork.sources.text_files import with_line_numbers
from catchwork.storage import literal, materialize

# The top-level JSON key that holds each collection's entries.
ENVELOPES = {
    "org_units": "organisationUnits",
    "existing_users": "users",
    "user_groups": "userGroups",
    "locations": "results",
    "data_elements": "dataElements",
}
# Each snapshot's columns (key column first), mapped to their source columns from `flatten_entries`.
_SNAPSHOT_COLUMNS = {
    "org_units": {
        "unit_id": "entry_id",
        "unit_name": "entry_name",
        "unit_level": "unit_level",
        "parent": "parent",
    },
    "existing_users": {"username": "username", "user_id": "entry_id"},
    "user_groups": {"group_id": "entry_id", "group_name": "entry_name"},
    "locations": {
        "location_uuid": "entry_id",
        "location_name": "entry_name",
        "parent_uuid": "parent_uuid",
    },
}
FETCH_ORDER = ["fetched_at", "page_id", "position"]


class UnreadableSnapshotError(ValueError):
    """A page failed or was truncated. Continuing would treat existing usernames as available, or drop org units."""


def read_json_pages(spark: SparkSession, path: str, envelope: str) -> DataFrame:
    """Read the files at `path` into a DataFrame of pages: one per `.json` file and one per `.jsonl` entry."""

    def read_text(suffix: str, wholetext: bool) -> DataFrame:
        return spark.read.text(
            literal(path),
            wholetext=wholetext,
            pathGlobFilter=f"*{suffix}",
            recursiveFileLookup=True,
        )

    raw_df = with_line_numbers(
        read_text(".json", wholetext=True),
        read_text(".jsonl", wholetext=False).where(~is_blank("value")),
    )
    wrapped_body = F.concat(F.lit(f'{{"{envelope}":['), "line_text", F.lit("]}"))
    return raw_df.select(
        F.col("line_id").alias("page_id"),
        F.lit(envelope).alias("envelope"),
        F.col("modified_at").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.when(F.col("path").endswith(".jsonl"), wrapped_body)
        .otherwise(F.col("line_text"))
        .alias("body"),
    )


def load_pages(spark: SparkSession, source: Source, envelope: str | None) -> DataFrame:
    """Load the pages for `envelope` from a table or JSON files. Pass None to load all pages of a table."""
    table_df = try_read_table(spark, source)
    if table_df is not None:
        return (
            table_df
            if envelope is None
            else table_df.where(F.col("envelope") == envelope)
        )
    if envelope is None:
        raise ValueError("JSON files need the envelope that holds their entries")
    return read_json_pages(spark, source, envelope)


def _with_entry_lists(pages_df: DataFrame) -> DataFrame:
    parsed_df = pages_df.withColumn(
        "document", F.when(F.col("http_status") == 200, parse_strict_json("body"))
    )
    entries = get_array_items("document", "envelope").alias("entries")
    return parsed_df.select(
        "page_id",
        "envelope",
        "fetched_at",
        is_object("document").alias("readable"),
        entries,
    )


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per JSON `entry` with its `position`. Unreadable pages yield a row at position 0."""
    is_readable = F.col("readable")
    entries = F.when(is_readable, F.col("entries")).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    return (
        _with_entry_lists(pages_df)
        .select(
            "page_id",
            "envelope",
            "fetched_at",
            is_readable,
            F.posexplode_outer(entries).alias("place", "entry"),
        )
        # With an inner explode, Catalyst would pre-filter empty arrays and parse every body twice.
        .where(F.isnotnull("place"))
        .withColumn("position", F.col("place") + is_readable.cast("int"))
        .drop("place")
    )


def materialize_entry_fields(
    pages_df: DataFrame, fields: dict[str, Column]
) -> DataFrame:
    """Extract `fields` from each `entry` and materialize the result so that pages are parsed only once."""
    return materialize(
        explode_pages(pages_df).withColumns(fields).drop("entry", "envelope")
    )


def flatten_entries(entries_df: DataFrame) -> DataFrame:
    """Flatten `entry` into the columns used by the snapshot collections."""
    return entries_df.withColumns(
        {
            "entry_id": F.coalesce(
                get_json_text("entry", "$.id"), get_json_text("entry", "$.uuid")
            ),
            "entry_name": F.coalesce(
                get_json_text("entry", "$.name"), get_json_text("entry", "$.username")
            ),
            "username": get_json_text("entry", "$.username"),
            "unit_level": get_json_integer("entry", "$.level"),
            "parent_id": get_json_text("entry", "$.parent.id"),
            "parent_name": get_json_text("entry", "$.parent.name"),
            "parent_uuid": get_json_text("entry", "$.parentLocation.uuid"),
        }
    ).drop("entry")


def require_readable(df: DataFrame) -> None:
    """Raise if any row comes from a page that is not `readable`."""
    unreadable_count, first_page_id = (
        df.where(~F.col("readable")).agg(F.count("*"), F.min("page_id")).first()
    )
    if unreadable_count:
        raise UnreadableSnapshotError(
            f"{unreadable_count} page(s) could not be read; the first is page {first_page_id}"
        )


def find_page_errors(entries_df: DataFrame, id_column: str) -> DataFrame:
    """Return unreadable pages and entries with a null `id_column`, each with a `reason`."""
    reason = F.when(F.col("readable"), "entry_without_id").otherwise("unreadable_page")
    return entries_df.where(F.isnull(id_column)).select(
        "page_id", "position", reason.alias("reason")
    )


def load_snapshot(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load the `org_units`, `existing_users`, `user_groups` or `locations` snapshot from a table or JSON files.

    JSON entries are deduplicated by key (username for users, ID otherwise), keeping the last occurrence.
    Raises if an entry has no key, or if a file is truncated or does not contain the collection.
    """
    columns = _SNAPSHOT_COLUMNS[name]
    table_df = try_read_table(spark, source)
    if table_df is not None:
        return require_columns(
            table_df,
            [column for column in columns if column not in ("parent_uuid", "user_id")],
        )

    pages_df = materialize(read_json_pages(spark, source, ENVELOPES[name]))
    if pages_df.isEmpty():
        raise UnreadableSnapshotError(f"There is no JSON export at {source}")
    require_readable(
        _with_entry_lists(pages_df).withColumn("readable", F.isnotnull("entries"))
    )

    parent = F.struct(
        F.col("parent_id").alias("id"), F.col("parent_name").alias("name")
    )
    key = next(iter(columns.values()))
    latest_df = materialize(
        keep_last(
            flatten_entries(explode_pages(pages_df)), [key], ["page_id", "position"]
        )
    )
    if invalid_row := latest_df.where(F.isnull(key)).first():
        raise UnreadableSnapshotError(
            f"Entry {invalid_row.position} of page {invalid_row.page_id} has no {next(iter(columns))}"
        )
    numbered_df = add_row_numbers(latest_df, ["page_id", "position"], name="row_order")
    fields = (F.col(field).alias(column) for column, field in columns.items())
    return materialize(
        numbered_df.withColumn(
            "parent", F.when(F.isnotnull("parent_id"), parent)
        ).select(*fields, "row_order")
    )
