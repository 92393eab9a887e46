"""Schemas and readers for the input tables. `row_order` is always a row's position in its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catchwork.sinks.tables import current_versions
from catchwork.storage import join_path, exists, holds, read_parquet

# A job input: a DataFrame, or a path to a table or raw files.
Source = DataFrame | str

SCHEMAS = {
    "registrations": (
        "row_order bigint, org_unit_name string, created_by string, head_name string, head_id string, "
        "household_id string, village string, members bigint, nets_reported bigint, registration_type string, "
        "registered_at timestamp, synced_at timestamp"
    ),
    "export_lines": (
        "line_id bigint, folder string, file_name string, modified_at timestamp, line_no bigint, line_text string"
    ),
    "org_units": (
        "unit_id string, unit_name string, unit_level int, parent struct<id: string, name: string>, row_order bigint"
    ),
    "locations": "location_uuid string, location_name string, parent_uuid string, row_order bigint",
    "api_pages": "page_id bigint, envelope string, fetched_at timestamp, http_status int, body string",
    "roster_fuzzy": (
        "row_order bigint, district string, full_name string, org_unit_name string, role_id string, "
        "group_id string, email string, phone string, submitted_at timestamp, confirmed_unit_id string"
    ),
    "roster_exact": (
        "row_order bigint, first_name string, surname string, email string, phone string, role_id string, "
        "level_1 string, level_2 string, level_3 string, level_4 string, level_5 string, group_name string"
    ),
    "existing_users": "user_id string, username string, first_name string, surname string, unit_ids array<string>",
    "user_groups": "group_id string, group_name string, row_order bigint",
    "concepts": (
        "row_order bigint, concept_name string, description string, synonyms string, answers string, "
        "set_members string, concept_class string, datatype string, changed_by string, creator string"
    ),
    "concept_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "responses": (
        "response_id bigint, job string, source_row bigint, sent_at timestamp, logged_at timestamp, "
        "http_status int, body string"
    ),
}
# `batch_id` is only needed when several batches share a delivery log.
_OPTIONAL_COLUMNS = {"responses": ["batch_id string"]}
_MAX_PARTITION_DEPTH = 3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under `data_dir`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema. Missing columns are omitted, not null-filled."""
    path = table_path(data_dir, name)
    stored_columns = read_parquet(spark, [path]).columns
    declared_schema = StructType.fromDDL(
        ", ".join([SCHEMAS[name], *_OPTIONAL_COLUMNS.get(name, [])])
    )
    present_fields = [
        field for field in declared_schema if field.name in stored_columns
    ]
    return read_parquet(spark, [path], StructType(present_fields))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the table's schema, for inputs that do not exist yet on a first run."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet data or the current version of a job's output table."""
    return read_parquet(spark, current_versions(spark, path) or [path])


def try_read_table(spark: SparkSession, source: Source) -> DataFrame | None:
    """Load a DataFrame or Parquet source (partitioned or not), or return None otherwise. Raises on a missing path."""
    if isinstance(source, DataFrame):
        return source
    if not exists(spark, source):
        raise FileNotFoundError(f"There is nothing to read at {source}")
    parquet_globs = (
        "*=*/" * depth + "*.parquet" for depth in range(_MAX_PARTITION_DEPTH + 1)
    )
    if str(source).endswith(".parquet") or any(
        holds(spark, source, pattern) for pattern in parquet_globs
    ):
        return _read_stored(spark, source)
    return None


def load_table(spark: SparkSession, source: Source | None, name: str) -> DataFrame:
    """Load an input that must be a DataFrame or Parquet table. Return an empty table if `source` is None."""
    if source is None:
        return empty_table(spark, name)
    return source if isinstance(source, DataFrame) else _read_stored(spark, source)
