"""Catchment lists that district offices edit: one CSV file per district, named `<district>_CA.csv`.

Characters that are unsafe in file names are URL-encoded, and an empty district name is written as '%'. A name too
long for a file name is truncated, and only that file gets a `district` column containing the full name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.text import or_default
from catchwork.operators.columns import add_missing_string_columns
from catchwork.operators.ordering import add_row_numbers
from catchwork.sinks.report import CSV_OPTIONS
from catchwork.sinks.tables import OutputFolder, current_versions
from catchwork.sources.csv_files import CSV_SUFFIX, read_strict_csv
from catchwork.storage import join_path, find, publish_part_file, holds, materialize

LISTS_TABLE = "catchment_lists"
# Maps column names to CSV headers.
HEADERS = {
    "unit_id": "id",
    "unit_name": "name",
    "unit_level": "level",
    "parent_name": "parent_name",
    "parent_id": "parent_id",
}
REQUIRED_COLUMNS = ("unit_id", "unit_name", "parent_name")

_HEADERS_WITH_DISTRICT = {**HEADERS, "district": "district"}
_EMPTY_DISTRICT_STEM = "%"
_MAX_STEM_LENGTH = 240
_DIGEST_LENGTH = 20


def _encode_file_stem(district_column: str) -> Column:
    escaped = F.translate(
        F.replace(F.url_encode(district_column), F.lit("*"), F.lit("%2A")), "+", " "
    )
    # Spark does not read files whose names start with a dot or an underscore.
    return or_default(
        F.regexp_replace(F.regexp_replace(escaped, r"^\.", "%2E"), "^_", "%5F"),
        _EMPTY_DISTRICT_STEM,
    )


def _decode_district(file_name_column: str) -> Column:
    stem = F.regexp_replace(file_name_column, r"(_CA)?\.csv\z", "")
    unescaped = F.try_url_decode(F.replace(stem, F.lit("+"), F.lit("%2B")))
    return F.when(stem == _EMPTY_DISTRICT_STEM, "").otherwise(
        F.coalesce(unescaped, stem)
    )


def _write_files(
    catchments: DataFrame, stem: Column, headers: dict[str, str], folder: str
) -> None:
    """Write one part file per district, then rename each in turn, as Spark cannot set output file names."""
    spark = catchments.sparkSession
    staging_dir = join_path(folder, "_parts")
    keyed = catchments.withColumn("file", F.sha2("district", 256))
    csv_columns = (F.col(column).alias(header) for column, header in headers.items())
    sorted_rows = (
        keyed.repartition("file")
        .sortWithinPartitions("file", "row_order")
        .select("file", *csv_columns)
    )
    sorted_rows.write.mode("append").partitionBy("file").options(
        **CSV_OPTIONS, maxRecordsPerFile=0
    ).csv(staging_dir)
    for file_key, file_stem in keyed.select("file", stem).distinct().toLocalIterator():
        (part_file,) = find(
            spark, join_path(staging_dir, f"file={file_key}"), f"part-*{CSV_SUFFIX}"
        )
        publish_part_file(
            spark, part_file, join_path(folder, f"{file_stem}_CA{CSV_SUFFIX}")
        )


def write_catchment_lists(output: OutputFolder, catchments: DataFrame) -> None:
    """Write each district's catchments, sorted by `row_order`, as a new version so that edited files are preserved."""
    stem = _encode_file_stem("district")
    digest = F.substring(F.sha2("district", 256), 1, _DIGEST_LENGTH)
    truncated_stem = F.concat_ws(
        "~", F.substring(stem, 1, _MAX_STEM_LENGTH - _DIGEST_LENGTH - 1), digest
    )
    is_within_limit = F.length(stem) <= _MAX_STEM_LENGTH

    def write_version(folder: str) -> None:
        _write_files(catchments.where(is_within_limit), stem, HEADERS, folder)
        if not catchments.where(~is_within_limit).isEmpty():
            _write_files(
                catchments.where(~is_within_limit),
                truncated_stem,
                _HEADERS_WITH_DISTRICT,
                folder,
            )

    output.publish(LISTS_TABLE, write_version)


def read_catchment_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read all records with their `district` and `position` within it, parsing each file by its own header.

    `path` is the output folder that the lists were written to, a CSV file or a folder of CSV files. Empty values and
    non-numeric levels become null. A `district` value takes precedence over the file name.
    """
    version_paths = current_versions(
        spark, join_path(path, LISTS_TABLE)
    ) or current_versions(spark, path)
    if version_paths and not holds(spark, version_paths[0], f"*{CSV_SUFFIX}"):
        records = add_missing_string_columns(
            spark.range(0).toDF("line_id"), ["file_name", *_HEADERS_WITH_DISTRICT]
        )
    else:
        records = read_strict_csv(
            spark, version_paths or [path], _HEADERS_WITH_DISTRICT, REQUIRED_COLUMNS
        )
    parsed_columns = {
        column: F.nullif(column, F.lit("")) for column in _HEADERS_WITH_DISTRICT
    }
    parsed_columns["district"] = F.coalesce(
        parsed_columns["district"], _decode_district("file_name")
    )
    parsed_columns["unit_level"] = parsed_columns["unit_level"].try_cast("int")
    numbered = add_row_numbers(
        records.withColumns(parsed_columns), ["line_id"], ["district"]
    )
    return materialize(numbered.select("district", "position", *HEADERS))
