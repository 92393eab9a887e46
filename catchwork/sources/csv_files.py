"""Read CSV files into a DataFrame of records, parsing each file with its own header.

Spark's CSV reader applies one header to all files, and reads each file in a single task in
multiline mode. Reading as text keeps large files splittable and supports per-file layouts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.csv_cells import (
    CELL_PATTERN,
    QUOTED_TEXT_PATTERN,
    is_fully_parsed,
    header_names,
    extract_raw_cells,
    unquote,
    strip_line_ending,
)
from catchwork.functions.numbers import ceil_divide
from catchwork.operators.columns import MissingColumnsError, with_columns_evaluated_once
from catchwork.operators.ordering import add_row_numbers, add_running_totals
from catchwork.sources.listing import list_folder
from catchwork.sources.text_files import with_line_numbers
from catchwork.storage import join_path, exists, literal, materialize, qualify_path

CSV_SUFFIX = ".csv"

_ENDS_IN_OPEN_CELL = rf'\A(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
# Reject stray quotes after a line break, or a new record could be mistaken for a continuation line.
_WELL_FORMED_CELL = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r]*+)'
_KEEPS_CELL_OPEN = rf'\A{QUOTED_TEXT_PATTERN}(?:",(?:{_WELL_FORMED_CELL},)*+"{QUOTED_TEXT_PATTERN})?+\z'
_CLOSES_OPEN_CELL = rf'\A{QUOTED_TEXT_PATTERN}"(?:,{_WELL_FORMED_CELL})*+\r?\z'


def _latest_csv_name() -> Column:
    is_csv = ~F.col("is_folder") & F.col("name").endswith(CSV_SUFFIX)
    return F.min_by("name", F.when(is_csv, F.struct(-F.col("modified"), "name"))).alias(
        "file_name"
    )


def find_latest_csv(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently modified CSV file in a folder, breaking ties by ascending name."""
    if exists(spark, folder) and (
        name := list_folder(spark, folder).agg(_latest_csv_name()).first().file_name
    ):
        return join_path(folder, name)
    raise FileNotFoundError(f"There is no CSV file in {folder}")


def find_latest_csv_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest CSV `file_name` for each `folder`, searching recursively from `root`.

    Includes folders that contain files, as well as empty subfolders. `file_name` is null if a folder has
    no CSV file. Empty files are also considered.
    """
    is_drop_folder = ~F.coalesce(
        "is_folder", F.col("folder") == qualify_path(spark, root)
    )
    files_df = list_folder(spark, root, with_inner=True).where(is_drop_folder)
    return materialize(files_df.groupBy("folder").agg(_latest_csv_name()))


def _file_columns(uri: Column | str) -> tuple[Column, Column]:
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "/[^/]*+$", "").alias("folder"), F.substring_index(
        path, "/", -1
    ).alias("file_name")


def read_csv_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw records from UTF-8 CSV files, or recursively from folders, in the `export_lines` schema.

    `line_no` is the zero-based line on which a record starts in its file. `line_id` increases with path and
    line number, and is deterministic for the same set of files.
    """
    reader = spark.read.options(
        pathGlobFilter=f"*{CSV_SUFFIX}", recursiveFileLookup=True
    )
    lines_df = with_line_numbers(
        reader.text([literal(path) for path in paths], lineSep="\n")
    )
    return _merge_multiline_records(lines_df).select(
        "line_id",
        *_file_columns("path"),
        "modified_at",
        "line_no",
        strip_line_ending("line_text").alias("line_text"),
    )


def _opens_cell() -> Column:
    return F.col("line_text").rlike(_ENDS_IN_OPEN_CELL) & ~F.col("line_text").rlike(
        _KEEPS_CELL_OPEN
    )


def _record_spans(lines_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` line IDs of each record with line breaks inside quoted cells.

    A new segment (`stretch`) starts at each line that cannot continue a quoted cell. Within a segment,
    opening and closing lines alternate. A line with an unterminated quote is treated as truncated: it is
    not merged with the following lines, and is rejected downstream.
    """
    closes_cell = F.col("line_text").rlike(_CLOSES_OPEN_CELL)
    starts_segment = (F.col("line_no") == 0) | ~(
        closes_cell | F.col("line_text").rlike(_KEEPS_CELL_OPEN)
    )
    flags_df = lines_df.select(
        "line_id",
        starts_segment.alias("afresh"),
        _opens_cell().alias("opens"),
        closes_cell.alias("closes"),
    )
    boundaries_df = materialize(flags_df).where("afresh OR opens OR closes")
    segments_df = add_running_totals(
        boundaries_df, {"stretch": F.col("afresh")}, ["line_id"]
    )
    return (
        add_row_numbers(
            materialize(segments_df.where("opens OR closes")), ["line_id"], ["stretch"]
        )
        .groupBy("stretch", ceil_divide(F.col("position"), 2).alias("pair"))
        .agg(
            F.min(F.when(F.col("opens"), F.col("line_id"))).alias("first"),
            F.max("line_id").alias("last"),
        )
        .where(F.col("last") > F.col("first"))
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each multiline record into one row. Single-line records bypass the aggregation."""
    if lines_df.where(_opens_cell()).isEmpty():
        return lines_df
    span_lines_df = materialize(
        _record_spans(lines_df).select(
            "first", F.explode(F.sequence("first", "last")).alias("line_id")
        )
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_id", "line_text")))[
        "line_text"
    ]
    merged_df = (
        lines_df.join(span_lines_df, "line_id")
        .groupBy("path", "modified_at", F.col("first").alias("line_id"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    return lines_df.join(span_lines_df, "line_id", "anti").unionByName(merged_df)


def is_record() -> Column:
    """Return a predicate matching lines that are neither a header nor empty."""
    return (F.col("line_no") != 0) & (F.col("line_text") != "")


def parse_header_layouts(
    lines_df: DataFrame, file_key: Sequence[str], headers: Mapping[str, str]
) -> DataFrame:
    """Parse each file's header into `width`, `extra_columns` and `places` (the positions of known columns).

    `headers` maps column names to header text. For duplicate headers, the first occurrence is used.
    """
    headers_df = with_columns_evaluated_once(
        lines_df.where(F.col("line_no") == 0), names=header_names("line_text")
    )
    positions = (
        F.array_position("names", header).cast("int").alias(column)
        for column, header in headers.items()
    )
    return headers_df.select(
        *file_key,
        F.size("names").alias("width"),
        F.size(F.filter("names", lambda name: ~name.isin(*headers.values()))).alias(
            "extra_columns"
        ),
        F.struct(*positions).alias("places"),
    )


def has_columns(*columns: str) -> Column:
    """Return a predicate that checks `places` for all the given columns; false if the file has no header."""
    return F.coalesce(
        F.array_min(F.array(*(f"places.{column}" for column in columns))) > 0,
        F.lit(False),
    )


def split_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract `columns` as strings and add a `well_formed` flag to records already joined to their layouts.

    A column missing from the file is null, and an empty cell is ''.
    """
    record = strip_line_ending("line_text")
    well_formed = is_fully_parsed("cells", record) & F.equal_null(
        F.size("cells"), "width"
    )
    raw_cells = {
        column: F.get("cells", F.col(f"places.{column}") - 1) for column in columns
    }
    extracted_df = with_columns_evaluated_once(
        records_df, cells=extract_raw_cells(record)
    ).withColumns({"well_formed": well_formed, **raw_cells})
    return with_columns_evaluated_once(
        extracted_df.drop("cells"),
        **{column: unquote(F.col(column)) for column in columns},
    )


def resolve_common_columns(
    layouts_df: DataFrame, headers: Mapping[str, str], required: Sequence[str]
) -> list[str]:
    """Return the known columns present in every file, or raise an error listing all missing required columns."""
    in_all_files = layouts_df.agg(
        *(F.bool_and(has_columns(column)).alias(column) for column in headers)
    ).first()
    if missing := [
        f"{column} ({headers[column]!r})"
        for column in required
        if not in_all_files[column]
    ]:
        raise MissingColumnsError(missing)
    return [column for column in headers if in_all_files[column]]


def read_strict_csv(
    spark: SparkSession,
    paths: Sequence[str],
    headers: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Read manually maintained CSV files and parse them with `split_records`.

    Fails fast on a missing required column or a malformed line, since skipping it would drop a person or location.
    """
    file_key = ["folder", "file_name"]
    lines_df = materialize(read_csv_lines(spark, *paths))
    layouts_df = parse_header_layouts(lines_df, file_key, headers)
    resolve_common_columns(layouts_df, headers, required)

    records_df = materialize(
        split_records(
            lines_df.where(is_record()).join(layouts_df, file_key), list(headers)
        )
    )
    if (
        malformed_row := records_df.where(~F.col("well_formed"))
        .orderBy("line_id")
        .select("file_name", "line_no")
        .first()
    ):
        raise ValueError(
            f"Line {malformed_row.line_no + 1} of {malformed_row.file_name} does not fit the file's header"
        )
    return records_df
