"""Parse CSV records whose schema varies between files.

`from_csv` requires one schema for all rows and accepts truncated records, so these expressions split
a record into an array instead and can detect whether it was complete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?:[^",\r\n][^,\r\n]*+)?+)'
BYTE_ORDER_MARK = "\ufeff"


def extract_raw_cells(record: Column | str) -> Column:
    """Extract the cells up to the record's first syntax error, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({CELL_PATTERN})"), 1
    )


def is_fully_parsed(cells: Column | str, record: Column | str) -> Column:
    """Return true if `extract_raw_cells` consumed the entire record, meaning it is valid CSV."""
    return F.octet_length(F.array_join(cells, ",")) == F.octet_length(record)


def unquote(cell: Column) -> Column:
    """Remove a quoted cell's enclosing quotes and unescape doubled quotes. Unquoted cells are unchanged."""
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def strip_line_ending(record: Column | str) -> Column:
    """Remove any trailing line ending from the record."""
    return F.rtrim(record, F.lit("\r\n"))


def header_names(record: Column | str) -> Column:
    """Return the column names in a header record, or an empty array if it is null, empty or invalid."""
    header = strip_line_ending(F.regexp_replace(record, f"^{BYTE_ORDER_MARK}", ""))
    cells = extract_raw_cells(header)
    return F.when(
        (header != "") & is_fully_parsed(cells, header), F.transform(cells, unquote)
    ).otherwise(F.array())
