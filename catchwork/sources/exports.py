"""Read the household CSV exports that teams upload to drop folders, where newer files supersede older ones."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.csv_cells import header_names
from catchwork.operators.columns import require_columns
from catchwork.operators.keyed import top_n_per_group
from catchwork.sources.csv_files import (
    CSV_SUFFIX,
    has_columns,
    parse_header_layouts,
    is_record,
    find_latest_csv,
    find_latest_csv_per_folder,
    read_csv_lines,
    resolve_common_columns,
    split_records,
)
from catchwork.sources.listing import entry_path
from catchwork.sources.tables import Source, try_read_table, empty_table
from catchwork.storage import base_name, materialize

# Export columns mapped to the CSV headers written by the registration system.
EXPORT_HEADERS = {
    "org_unit_name": "Organisation unit name",
    "created_by": "Created by",
    "head_name": "Household head name",
    "head_id": "Household head identifier",
    "household_id": "Household System ID",
    "village": "Village Name",
    "members": "ITN-HH-Registration - Number of household members",
    "nets_reported": "LLIN-HR - Total Number of LLINs allocated or required (both households and schools)",
    "registration_type": "ITN-HH-Registration - Registration type",
}
FACILITY_PLAN_REQUIRED_COLUMNS = ("org_unit_name", "household_id", "members")
WORKER_PLAN_REQUIRED_COLUMNS = (
    "org_unit_name",
    "created_by",
    "household_id",
    "members",
)
COUNT_COLUMNS = ("members", "nets_reported")
# Name prefix for any extra columns in an export.
OTHER_COLUMN = "other"

# Null placeholders written by spreadsheets and scripts.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")
INTEGER_PATTERN = r"\A *(-?[0-9]{1,15})(?:\.0+)? *\z"

FILE_KEY = ["folder", "file_name"]


class Export(NamedTuple):
    """The input to a plan: the export name, its valid registrations and any quarantined CSV records."""

    name: str
    registrations: DataFrame
    quarantine: DataFrame | None


def is_csv() -> Column:
    """Return a predicate matching rows whose `file_name` has the CSV extension."""
    return F.col("file_name").endswith(CSV_SUFFIX)


def summarize_export_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its `modified_at` timestamp and `records` count."""
    return lines_df.groupBy(*FILE_KEY).agg(
        F.max("modified_at").alias("modified_at"),
        F.count_if(is_record()).alias("records"),
    )


def parse_export_layouts(lines_df: DataFrame) -> DataFrame:
    """Parse the header layout of every file that has a header line."""
    return parse_header_layouts(lines_df, FILE_KEY, EXPORT_HEADERS)


def get_latest_files(files_df: DataFrame, places: int = 1) -> DataFrame:
    """Return the latest `places` CSV files per folder with their rank in `place`, breaking ties by ascending name."""
    return top_n_per_group(
        files_df.where(is_csv()),
        ["folder"],
        [F.desc("modified_at"), "file_name"],
        places,
    )


def get_latest_layouts(lines_df: DataFrame, places: int = 1) -> DataFrame:
    """Return the latest `places` CSV files per folder with their rank (`place`) and header layout."""
    latest_files_df = get_latest_files(summarize_export_files(lines_df), places).select(
        *FILE_KEY, "place"
    )
    return latest_files_df.join(parse_export_layouts(lines_df), FILE_KEY, "left")


def _parse_integer(column: str) -> Column:
    return F.regexp_extract(column, INTEGER_PATTERN, 1).try_cast("bigint")


def parse_exports(
    lines_df: DataFrame, layouts_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse the records of the files in `layouts_df`, adding an `outcome` and, if it is 'ok', the typed columns."""
    records_df = (
        lines_df.where(is_record())
        .drop("modified_at")
        .join(layouts_df.hint("rebalance"), FILE_KEY)
    )
    cells_df = split_records(records_df, [*EXPORT_HEADERS, *extra_columns]).withColumns(
        {
            name: F.when(~F.col(name).isin(*MISSING_VALUES), F.col(name))
            for name in EXPORT_HEADERS
        }
    )
    outcome = (
        F.when(~has_columns(*FACILITY_PLAN_REQUIRED_COLUMNS), "missing_columns")
        .when(~F.col("well_formed"), "malformed")
        .when(
            F.isnotnull("members") & F.isnull(_parse_integer("members")), "bad_members"
        )
        .otherwise("ok")
    )
    is_valid = is_valid_record()
    typed_columns = {
        name: F.when(
            is_valid, _parse_integer(name) if name in COUNT_COLUMNS else F.col(name)
        )
        for name in EXPORT_HEADERS
    }
    return (
        cells_df.withColumn("outcome", outcome)
        .withColumns(typed_columns)
        .drop("well_formed", "width", "extra_columns", "places")
    )


def is_valid_record() -> Column:
    """Return a predicate matching parsed records that are valid for planning."""
    return F.col("outcome") == "ok"


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw text and rejection `reason`."""
    return parsed_df.where(~is_valid_record()).select(
        "line_id", *FILE_KEY, "line_no", "line_text", F.col("outcome").alias("reason")
    )


def _map_extra_headers(lines_df: DataFrame) -> dict[str, str]:
    """Map generated column names, such as `other_event_date`, to an export's unrecognized headers."""
    header_df = lines_df.where(F.col("line_no") == 0).agg(
        F.min_by("line_text", "line_id").alias("text")
    )
    (names,) = header_df.select(header_names("text")).first()
    extra_headers = {}
    for name in dict.fromkeys(
        name for name in names if name not in EXPORT_HEADERS.values()
    ):
        column = "_".join([OTHER_COLUMN, *re.findall("[a-z0-9]+", name.lower())])
        while column in extra_headers:
            column += "_"
        extra_headers[column] = name
    return extra_headers


def read_export(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = FACILITY_PLAN_REQUIRED_COLUMNS,
) -> Export:
    """Read a CSV export from a file or a folder of part files. Known columns come first, then extras as strings."""
    lines_df = materialize(read_csv_lines(spark, path))
    extra_headers = _map_extra_headers(lines_df)
    layouts_df = materialize(
        parse_header_layouts(lines_df, FILE_KEY, EXPORT_HEADERS | extra_headers)
    )
    common_columns = resolve_common_columns(layouts_df, EXPORT_HEADERS, required)
    parsed_df = materialize(parse_exports(lines_df, layouts_df, list(extra_headers)))
    registrations_df = parsed_df.where(is_valid_record()).select(
        F.col("line_id").alias("row_order"), *common_columns, *extra_headers
    )
    return Export(
        base_name(path).removesuffix(CSV_SUFFIX),
        registrations_df,
        get_quarantined_records(parsed_df),
    )


def load_drop_folders(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Load the export lines and distinct folders from a table of lines or from the drop folders under a path.

    For drop folders, only the latest CSV file in each is read. An empty file is treated as having an empty header.
    """
    if (lines_df := try_read_table(spark, source)) is not None:
        return lines_df, lines_df.select("folder").distinct()
    files_df = find_latest_csv_per_folder(spark, source)
    # Collecting is acceptable here: Spark's reader needs a list of paths and keeps a copy on the driver anyway.
    paths = [
        path for (path,) in files_df.select(entry_path("file_name")).dropna().collect()
    ]
    lines_df = (
        materialize(read_csv_lines(spark, *paths))
        if paths
        else empty_table(spark, "export_lines")
    )
    empty_files_df = files_df.dropna().join(
        lines_df.where(F.col("line_no") == 0), FILE_KEY, "anti"
    )
    empty_headers_df = materialize(
        empty_files_df.withColumns({"line_no": F.lit(0), "line_text": F.lit("")})
    )
    return lines_df.unionByName(
        empty_headers_df, allowMissingColumns=True
    ), files_df.select("folder")


def load_registrations(
    spark: SparkSession, source: Source, required: Sequence[str]
) -> Export:
    """Load a plan's registrations from a table, a CSV file or the latest CSV file in a folder."""
    table_df = try_read_table(spark, source)
    if table_df is None:
        return read_export(
            spark,
            (
                source
                if str(source).endswith(CSV_SUFFIX)
                else find_latest_csv(spark, source)
            ),
            required,
        )
    name = (
        "registrations"
        if table_df is source
        else base_name(source).removesuffix(".parquet")
    )
    return Export(name, require_columns(table_df, [*required, "row_order"]), None)
