"""Read clinical concept CSV files. All cells are strings: 'N/A' is a valid datatype, not a missing value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.text import strip
from catchwork.sources.csv_files import (
    has_columns,
    parse_header_layouts,
    is_record,
    read_csv_lines,
    split_records,
)
from catchwork.sources.tables import Source, try_read_table
from catchwork.storage import materialize

# Imported columns mapped to their CSV headers, and the defaults for columns missing from a file.
CONCEPT_HEADERS = {
    "concept_name": "Name",
    "description": "Description",
    "concept_class": "Class",
    "datatype": "Datatype",
}
CONCEPT_DEFAULTS = {"concept_class": "Symptom", "datatype": "N/A"}
# Semicolon-separated references to other concepts, which can only be sent once those concepts exist.
LINK_HEADERS = {"answers": "Answers", "set_members": "Set Members"}


def load_concept_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load raw concept lines from a table of lines, a CSV file or a folder of CSV files."""
    table_df = try_read_table(spark, source)
    if table_df is not None:
        return table_df
    path = F.concat_ws("/", "folder", "file_name").alias("file_name")
    return materialize(
        read_csv_lines(spark, source).select("line_id", path, "line_no", "line_text")
    )


def parse_concepts(
    lines_df: DataFrame, headers: Mapping[str, str] = CONCEPT_HEADERS
) -> DataFrame:
    """Parse each record into trimmed columns, setting `reason` on rejected records.

    A value is null only if the record was rejected or the column is missing from its file.
    """
    layouts_df = parse_header_layouts(lines_df, ["file_name"], headers)
    records_df = split_records(
        lines_df.where(is_record()).join(layouts_df, "file_name", "left"), list(headers)
    )
    reason = F.when(
        ~has_columns("concept_name", "description"), "missing_columns"
    ).when(~F.col("well_formed"), "malformed")
    trimmed_columns = (
        F.when(F.isnull("reason"), strip(name)).alias(name) for name in headers
    )
    return records_df.withColumn("reason", reason).select(
        "line_id", "file_name", "line_no", "line_text", "reason", *trimmed_columns
    )
