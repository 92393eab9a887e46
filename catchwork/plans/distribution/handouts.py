"""Export a report's household lists as CSV files for net distribution staff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide
from catchwork.operators.columns import select_available
from catchwork.operators.keyed import repartition_by_key
from catchwork.sinks.groups import group_folder_name
from catchwork.sinks.report import CSV_OPTIONS, is_complete
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.exports import EXPORT_HEADERS, OTHER_COLUMN

# CSV headers for each list type. Worker lists show the calculated nets in place of the reported nets.
FACILITY_LIST_HEADERS = {**EXPORT_HEADERS, "nets": "Calculated ITNs"}
WORKER_LIST_HEADERS = {
    "catchment_area": "Catchment Area",
    **{
        column: EXPORT_HEADERS[column]
        for column in ("head_name", "head_id", "household_id", "members")
    },
    "nets": EXPORT_HEADERS["nets_reported"],
    "registration_type": EXPORT_HEADERS["registration_type"],
}
# Spreadsheets are limited to just over a million rows, so longer lists are paginated.
ROWS_PER_PAGE = 1_000_000


def run_list_export(
    spark: SparkSession, report: str, output: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Write a facility or worker report's lists as CSV, partitioned by label and page, and return their index.

    `labels` selects the lists to export; all are exported by default.
    """
    report_folder = OutputFolder(spark, report)
    if not is_complete(report_folder):
        raise FileNotFoundError(f"There is no complete report at {report}")
    label_filter = F.lit(True) if labels is None else F.col("label").isin(list(labels))
    detail = report_folder.read("detail").where(label_filter)
    headers = (
        FACILITY_LIST_HEADERS if "facility" in detail.columns else WORKER_LIST_HEADERS
    )

    partition_cols = {
        "list": group_folder_name("label"),
        "page": ceil_divide(F.col("position"), ROWS_PER_PAGE),
    }
    sorted_rows = repartition_by_key(
        detail.withColumns(partition_cols), *partition_cols
    ).sortWithinPartitions(*partition_cols, "position")
    extra_cols = [
        column for column in detail.columns if column.startswith(OTHER_COLUMN)
    ]
    csv_rows = select_available(
        sorted_rows, [*partition_cols, *headers, *extra_cols]
    ).withColumnsRenamed(headers)
    OutputFolder(spark, output).publish(
        "lists", csv_rows.write.options(**CSV_OPTIONS).partitionBy(*partition_cols).csv
    )
    return (
        report_folder.read("index")
        .where(label_filter)
        .withColumn("list", partition_cols["list"])
    )
