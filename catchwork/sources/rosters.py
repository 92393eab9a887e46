"""Read staff rosters from tables or CSV files. Values stay strings to preserve leading zeros in phone numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.operators.columns import require_columns, add_missing_string_columns
from catchwork.sources.csv_files import has_columns, read_strict_csv
from catchwork.sources.tables import Source, try_read_table


class RosterFormat(NamedTuple):
    """Maps roster columns to the headers used by district offices, and lists the required columns."""

    headers: Mapping[str, str]
    required: Sequence[str]


FUZZY_ROSTER = RosterFormat(
    headers={
        "district": "District",
        "full_name": "User Full Name",
        "org_unit_name": "orgUnitName",
        "role_id": "userRole",
        "group_id": "userGroup",
        "email": "Email",
        "phone": "Phone Number",
    },
    required=("district", "full_name", "org_unit_name"),
)
EXACT_ROSTER = RosterFormat(
    headers={
        "first_name": "firstName",
        "surname": "surname",
        "email": "email",
        "phone": "phoneNumber",
        "role_id": "userRoleID",
        **{f"level_{level}": f"Level {level}" for level in range(1, 6)},
        "group_name": "userGroupID",
    },
    required=("first_name", "surname", "level_5"),
)
# Passwords may use either header. They are excluded from the roster formats, whose columns appear in reports.
PASSWORD_HEADERS = {"password": "password", "capital_password": "Password"}

# Per-district files need no district column: they are named <district>.csv, <district>_users.csv or <district>_CA.csv.
_DISTRICT_FILE_SUFFIX_PATTERN = r"(_users|_CA)?\.csv$"


def load_roster(
    spark: SparkSession, source: Source, roster_format: RosterFormat
) -> DataFrame:
    """Load a roster with `row_order` and all columns of its format from a table, CSV file or folder of CSV files."""
    table_df = try_read_table(spark, source)
    if table_df is None:
        return _read_roster_files(spark, source, roster_format)
    renamed_df = table_df.withColumnsRenamed(
        {header: column for column, header in roster_format.headers.items()}
    )
    roster_df = add_missing_string_columns(
        require_columns(renamed_df, [*roster_format.required, "row_order"]),
        roster_format.headers,
    )
    non_string_columns = [
        name
        for name, dtype in roster_df.dtypes
        if name in roster_format.headers and dtype != "string"
    ]
    return _with_password(roster_df).withColumns(
        {name: F.col(name).cast("string") for name in non_string_columns}
    )


def _coalesce_password(*columns: str) -> Column:
    return F.coalesce(
        *(F.nullif(F.col(name).cast("string"), F.lit("")) for name in columns)
    )


def _with_password(df: DataFrame) -> DataFrame:
    """Coalesce the password columns into one `password` string column. Return `df` unchanged if it has none."""
    password_columns = {
        header: column
        for column, header in PASSWORD_HEADERS.items()
        if header in df.columns
    }
    if not password_columns:
        return df
    # Spark resolves column names case-insensitively, so rename by position to disambiguate the headers.
    renamed_df = df.toDF(*(password_columns.get(name, name) for name in df.columns))
    return renamed_df.withColumn(
        "password", _coalesce_password(*password_columns.values())
    ).drop("capital_password")


def _read_roster_files(
    spark: SparkSession, path: str, roster_format: RosterFormat
) -> DataFrame:
    required = [column for column in roster_format.required if column != "district"]
    records_df = read_strict_csv(
        spark, [path], {**roster_format.headers, **PASSWORD_HEADERS}, required
    )
    column_exprs = {
        column: F.nullif(column, F.lit("")) for column in roster_format.headers
    }
    column_exprs["password"] = _coalesce_password(*PASSWORD_HEADERS)
    if "district" in column_exprs:
        district_from_file_name = F.regexp_replace(
            "file_name", _DISTRICT_FILE_SUFFIX_PATTERN, ""
        )
        column_exprs["district"] = F.when(
            has_columns("district"), column_exprs["district"]
        ).otherwise(district_from_file_name)
    return records_df.withColumns(column_exprs).select(
        F.col("line_id").alias("row_order"), *column_exprs
    )
