"""CSV handout of login credentials for created accounts.

Each append writes its own folder, which becomes visible once the write completes. Folders, files and records are
ordered by path, and each file starts with a header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.operators.columns import add_missing_string_columns
from catchwork.operators.ordering import add_row_numbers
from catchwork.sinks.report import CSV_OPTIONS
from catchwork.sinks.tables import OutputFolder, current_versions, version_number
from catchwork.sources.csv_files import read_strict_csv
from catchwork.storage import parent

HANDOUT_TABLE = "handout"
# Maps column names to CSV headers.
HEADERS = {
    "facility": "Facility",
    "full_name": "Full Name",
    "username": "Username",
    "password": "Password",
    "org_unit_name": "Assigned Org Unit",
    "phone": "Phone Number",
    "email": "Email",
}


def _list_append_paths(output: OutputFolder) -> list[str]:
    return current_versions(output.spark, output.path(HANDOUT_TABLE), "addition=*")


def _read_records(output: OutputFolder) -> DataFrame:
    if append_paths := _list_append_paths(output):
        return read_strict_csv(output.spark, append_paths, HEADERS, list(HEADERS))
    return add_missing_string_columns(output.spark.range(0).toDF("line_id"), HEADERS)


def read_handout(output: OutputFolder) -> DataFrame:
    """Read all records with a 1-based `position`. Empty values become null, and other text is unchanged."""
    columns = (F.nullif(column, F.lit("")).alias(column) for column in HEADERS)
    return add_row_numbers(_read_records(output), ["line_id"]).select(
        "position", *columns
    )


def append_to_handout(output: OutputFolder, accounts: DataFrame) -> None:
    """Append the accounts with new usernames, sorted by `row_order`. Nothing is written if there are none."""
    new_accounts = accounts.join(
        _read_records(output).select("username"), "username", "anti"
    )
    if new_accounts.isEmpty():
        return
    append_number = (
        max(
            (version_number(parent(path)) for path in _list_append_paths(output)),
            default=0,
        )
        + 1
    )
    csv_columns = (
        F.nullif(column, F.lit("")).alias(header) for column, header in HEADERS.items()
    )
    csv_rows = new_accounts.orderBy("row_order").select(*csv_columns)
    output.folder(HANDOUT_TABLE).publish(
        f"addition={append_number:09}", csv_rows.write.options(**CSV_OPTIONS).csv
    )
