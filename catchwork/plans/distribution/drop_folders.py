"""Process all teams' drop folders: select the latest exports, ingest them, detect changes and plan bed-net needs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.nets import nets_for
from catchwork.plans.distribution.facility import (
    facility_rows,
    facility_totals,
    with_national_total,
)
from catchwork.plans.distribution.worker import report_suffix
from catchwork.session import run_concurrently
from catchwork.sinks.groups import GroupedTable
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.csv_files import CSV_SUFFIX, has_columns
from catchwork.sources.exports import (
    EXPORT_HEADERS,
    FACILITY_PLAN_REQUIRED_COLUMNS,
    FILE_KEY,
    WORKER_PLAN_REQUIRED_COLUMNS,
    summarize_export_files,
    parse_export_layouts,
    is_csv,
    is_valid_record,
    load_drop_folders,
    get_latest_layouts,
    parse_exports,
    get_quarantined_records,
)
from catchwork.sources.tables import Source
from catchwork.storage import materialize


def latest_exports(lines: DataFrame, run_at: datetime) -> DataFrame:
    """Return each folder's CSV file count, its latest CSV file, and the label of the run that will process it."""
    sort_key = F.when(is_csv(), F.struct(-F.unix_micros("modified_at"), "file_name"))
    latest_aggs = (
        F.min_by(column, sort_key).alias(column)
        for column in ("file_name", "modified_at", "records")
    )
    stem = F.left("file_name", F.length("file_name") - len(CSV_SUFFIX))
    return (
        summarize_export_files(lines)
        .groupBy("folder")
        .agg(F.count_if(is_csv()).alias("csv_files"), *latest_aggs)
        .withColumn("run_label", F.concat(stem, F.lit(report_suffix(run_at))))
    )


def _column_list(columns: Iterable[str], present: bool) -> Column:
    return F.concat_ws(
        ",", *(F.when(has_columns(column) == present, column) for column in columns)
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's recognized columns and missing required columns."""
    files = lines.select(FILE_KEY).distinct()
    return files.join(parse_export_layouts(lines), FILE_KEY, "left").select(
        *FILE_KEY,
        _column_list(EXPORT_HEADERS, present=True).alias("available"),
        _column_list(FACILITY_PLAN_REQUIRED_COLUMNS, present=False).alias(
            "missing_for_facility_plan"
        ),
        _column_list(WORKER_PLAN_REQUIRED_COLUMNS, present=False).alias(
            "missing_for_worker_plan"
        ),
        F.coalesce("extra_columns", F.lit(0)).alias("extra_columns"),
    )


def compare_exports(lines: DataFrame) -> DataFrame:
    """Return the households added, removed or changed between each folder's two latest exports."""
    layouts = materialize(
        get_latest_layouts(lines, places=2).where(
            has_columns(*FACILITY_PLAN_REQUIRED_COLUMNS)
        )
    )
    comparable_layouts = layouts.join(
        layouts.groupBy("folder").count().where(F.col("count") == 2), "folder", "semi"
    )
    records = parse_exports(lines, comparable_layouts).where(
        F.isnotnull("household_id")
    )

    def last_record(export_rank: int) -> Column:
        return F.max_by(
            F.struct("org_unit_name", "members"),
            F.when(F.col("place") == export_rank, F.col("line_no")),
        )

    versions = records.groupBy("folder", "household_id").agg(
        last_record(1).alias("new"), last_record(2).alias("old")
    )
    return versions.where(~F.equal_null("old", "new")).select(
        "folder",
        "household_id",
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
        .alias("change"),
        F.col("old.members").alias("old_members"),
        F.col("new.members").alias("new_members"),
        (nets_for("new.members") - nets_for("old.members")).alias("nets_delta"),
    )


def _parse_newest(spark: SparkSession, exports: Source) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records of each folder's latest export, and every folder with its `problem`, if any."""
    lines, folders = load_drop_folders(spark, exports)
    latest_layouts = materialize(get_latest_layouts(lines))
    missing_cols = F.when(
        F.isnotnull("file_name"),
        _column_list(FACILITY_PLAN_REQUIRED_COLUMNS, present=False),
    )
    problem = F.when(F.isnull("file_name"), "no_csv").when(
        missing_cols != "", "missing_columns"
    )
    folders = folders.join(latest_layouts, "folder", "left")
    return run_concurrently(
        spark,
        lambda: materialize(parse_exports(lines, latest_layouts)),
        lambda: materialize(
            folders.select(
                *FILE_KEY,
                problem.alias("problem"),
                missing_cols.alias("missing_columns"),
            )
        ),
    )


def _replace_folders(
    output: OutputFolder,
    table_name: str,
    df: DataFrame,
    sort_col: str,
    parsed: DataFrame,
    folders: DataFrame,
) -> None:
    """Overwrite the table and quarantine rows of the processed folders, and write their validation problems."""
    table = GroupedTable(output.folder(table_name))
    quarantine = GroupedTable(output.folder("quarantine"))
    run_concurrently(
        output.spark,
        lambda: table.replace(df, "folder", [sort_col], emptied=folders),
        lambda: quarantine.replace(
            get_quarantined_records(parsed), "folder", ["line_no"], emptied=folders
        ),
        lambda: output.write("problems", folders.where(F.isnotnull("problem"))),
    )


def run_export_ingest(spark: SparkSession, exports: Source, output: str) -> DataFrame:
    """Write the valid, typed records of each drop folder's latest export, and quarantine the invalid ones.

    `exports` is a table of export lines or the parent directory of the drop folders. Returns every line's outcome.
    """
    parsed, folders = _parse_newest(spark, exports)
    outcomes = parsed.select("line_id", "folder", "line_no", "outcome", *EXPORT_HEADERS)
    households = outcomes.where(is_valid_record()).drop("outcome")
    _replace_folders(
        OutputFolder(spark, output),
        "households",
        households,
        "line_no",
        parsed,
        folders,
    )
    return outcomes


def run_drop_folder_plans(
    spark: SparkSession, exports: Source, output: str
) -> DataFrame:
    """Write a facility plan for each drop folder; a folder that fails validation does not block the others.

    Returns this run's plans. Stored plans for folders not included in this run are preserved.
    """
    parsed, folders = _parse_newest(spark, exports)
    totals = facility_totals(facility_rows(parsed.where(is_valid_record())), ["folder"])
    plans = materialize(with_national_total(totals, ["folder"]))
    _replace_folders(
        OutputFolder(spark, output), "plans", plans, "facility", parsed, folders
    )
    return plans
