"""Number the lines of text files in file order, which a parallel scan does not preserve."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.operators.ordering import add_running_totals
from catchwork.storage import materialize

_SPLIT_KEY = ["path", "split"]


def with_line_numbers(*text_dfs: DataFrame) -> DataFrame:
    """Return `path`, `modified_at`, `line_id`, `line_no` and `line_text` for DataFrames from `spark.read.text`.

    `line_no` is zero-based within a file; `line_id` is one-based across all files, ordered by path. Each line's
    offset in its split is added to the line counts of the preceding splits, which avoids sorting the lines.
    """
    annotated_dfs = (
        df.select(
            F.col("value").alias("line_text"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("scan_id"),
        )
        for df in text_dfs
    )
    # Materialize to keep the scan IDs stable: they are nondeterministic and could change on recomputation.
    lines_df = materialize(reduce(DataFrame.union, annotated_dfs))

    split_sizes_df = lines_df.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.max("scan_id").alias("last_scan_id")
    )
    splits_df = add_running_totals(
        materialize(split_sizes_df), {"last_line": F.col("lines")}, _SPLIT_KEY
    )
    file_offsets_df = splits_df.groupBy("path").agg(
        F.min(F.col("last_line") - F.col("lines") + 1).alias("first_line")
    )
    line_id = F.col("last_line") - (F.col("last_scan_id") - F.col("scan_id"))
    return lines_df.join(
        materialize(splits_df.join(file_offsets_df, "path")), _SPLIT_KEY
    ).select(
        "path",
        "modified_at",
        line_id.alias("line_id"),
        (line_id - F.col("first_line")).alias("line_no"),
        "line_text",
    )
