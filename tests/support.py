"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchwork import catalog
from catchwork.session import build_session
from catchwork.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)


@cache
def local_session(cores: int) -> SparkSession:
    conf = {
        "spark.driver.memory": "3g",
        # Tasks on small tables finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A time zone with a fractional-hour offset exposes any date or hour not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    spark = build_session(f"local[{cores}]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_query(name: str, folder: str) -> pa.Table:
    return catalog.queries()[name](local_session(cores=3), folder).toArrow()


def data_dir(scale_factor: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(folder) / scale_factor)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_table(spark: SparkSession, name: str, columns: str, *rows: tuple) -> DataFrame:
    """Build an input table from the given columns; `row_order` (or else the first column) defaults to 1, 2, ..."""
    key_column = (
        "row_order" if "row_order" in SCHEMAS[name] else SCHEMAS[name].split()[0]
    )
    is_numeric_key = "bigint" in SCHEMAS[name]
    records = [
        {
            key_column: row_number if is_numeric_key else str(row_number),
            **dict(zip(columns.split(), row, strict=True)),
        }
        for row_number, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def drop(path: Path, text: str, hour: int) -> None:
    """Write a file to a landing directory and set its modification time to `hour` hours after the epoch."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (3600 * hour, 3600 * hour))


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_sorted(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the selected columns as tuples in ascending order, nulls first."""
    rows = df.select(*columns.split()).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_shuffle_stats(df: DataFrame) -> Iterator[tuple[list[str], int]]:
    """Execute the DataFrame and yield the column names and row count of each shuffle in its physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        nodes.extend(map(children.apply, range(children.size())))
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            yield list(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def _normalise_value(column: str, value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if column == "payload" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def normalise_result(result: pa.Table) -> tuple[list[tuple[str, str]], Counter]:
    """Return the schema and a multiset of rows, so comparisons ignore row order and payload key order."""
    columns = [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in result.schema
    ]
    return columns, Counter(
        tuple(_normalise_value(*cell) for cell in row.items())
        for row in result.to_pylist()
    )
