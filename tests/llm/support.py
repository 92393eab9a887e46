"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names that the operators use internally and that may also appear in a caller's table.
CONFLICTING_COLUMN_NAMES = "key row lot content seed start digest size count first component lane rank entry vector a.b".split()
PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text with no repeated passages, deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, empty, blank and very long texts, duplicate rows, and duplicate or negative IDs."""
    return [
        *[
            (None, None),
            (None, generate_text(901, 60)),
            (None, generate_text(902, 60)),
            (900, generate_text(902, 60)),
        ],
        *[
            (901, None),
            (902, ""),
            (903, " \n\t"),
            (904, "é" * 3),
            (-5, "\x00 😀 İ"),
            (905, generate_text(903, 30_000)),
        ],
        *[(906, generate_text(904, 60))] * 3,
        *[(907, generate_text(905, 60)), (907, generate_text(906, 60))],
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each conflicting name."""
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]],
        schema=pa.schema({"doc_id": "i8", "text": "str"}),
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def embeddings(
    spark: SparkSession, rows: list[tuple[int | None, list | None, int | None]]
) -> DataFrame:
    """Create a DataFrame from (ID, vector, label) rows with an extra column for each conflicting name."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def invalid_vectors(dimensions: int) -> list[list | None]:
    """Return vectors that are null or contain a null, NaN or infinity."""
    return [
        None,
        *(
            [1.0] * (dimensions - 1) + [value]
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ),
    ]


def counted(df: DataFrame, columns: str = "*") -> Counter:
    return Counter(
        tuple(row.values()) for row in df.select(*columns.split()).toArrow().to_pylist()
    )


def count_with_extra_columns(rows: list[Row]) -> Counter:
    """Count the rows in the same format as `counted`, including the extra columns that `documents` adds."""
    return Counter((*row, *CONFLICTING_COLUMN_NAMES) for row in rows)


def run_reference_sql(statement: str, docs_df: DataFrame) -> Counter:
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return Counter(connection.sql(statement).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
