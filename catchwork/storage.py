"""Hadoop file system helpers and the shared scratch directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
EVENT_WAIT_SECONDS = 10

ObservedResult = tuple[DataFrame, *tuple[Any, ...]]

_RUN_FOLDER = f"catchwork-{uuid.uuid4().hex}"


def join_path(folder: str, *names: str) -> str:
    """Join path components onto `folder`."""
    return "/".join([str(folder).rstrip("/"), *names])


def parent(path: str) -> str:
    """Return the parent directory of a path."""
    return str(path).rstrip("/").rpartition("/")[0]


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return str(path).rstrip("/").rpartition("/")[2]


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` via the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def publish_part_file(spark: SparkSession, part_file: str, path: str) -> None:
    """Move a Spark part file to the path where users will edit it. Never overwrites an existing file.

    On a local file system the checksum file is not moved, since Hadoop would report an edited file as corrupt.
    """
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, part_file
    ), _resolve_hadoop_path(spark, path)
    fs = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot create {path}")


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, glob_path = _resolve_hadoop_path(spark, join_path(literal(folder), pattern))
    return fs.globStatus(glob_path) or []


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in `folder` that match a glob pattern."""
    return len(_glob_status(spark, folder, pattern))


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in `folder` matches a glob pattern."""
    return count_matches(spark, folder, pattern) > 0


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths matching a glob pattern, prefixed with `folder` as given. Empty if `folder` does not exist."""
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )
    return [join_path(folder, *path.split("/")[-depth:]) for path in matches]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool, int]]:
    """Yield `(name, is_directory, modification_time_ms)` for each entry in `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        yield status.getPath().getName(), status.isDirectory(), status.getModificationTime()


def read_parquet(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read Parquet from the given paths without glob expansion. Passing a schema skips schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.options(**options).parquet(*map(literal, paths))


def shared_folder(spark: SparkSession) -> str:
    """This run's own folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return join_path(checkpoint_dir or tempfile.gettempdir(), _RUN_FOLDER)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary scratch directory and delete it when the context exits."""
    path = scratch_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def delete_scratch_on_exit(spark: SparkSession) -> None:
    """Register this run's scratch directory for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, shared_folder(spark))
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    This survives executor loss, truncates lineage in iterative jobs, and gives Spark accurate sizes for join planning.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, [path], rows.schema)


def write_with_metrics(
    write: Callable[[DataFrame], DataFrame], rows: DataFrame, *metrics: Column
) -> ObservedResult:
    """Return the result of `write(rows)` and the metric values, observed during the write to avoid an extra job."""
    observation = Observation()
    names = [f"_{i}" for i in range(len(metrics))]
    values = {}
    written_df = write(
        rows.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    # Metrics arrive in a listener event, which a busy cluster may drop. On timeout, aggregate the written table.
    metrics_thread = Thread(target=lambda: values.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(EVENT_WAIT_SECONDS)
    return written_df, *(
        map(values.get, names) if values else written_df.agg(*metrics).first()
    )


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> ObservedResult:
    """Materialize `rows` and return the DataFrame followed by the metric values."""
    return write_with_metrics(materialize, rows, *metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the DataFrame and its row count."""
    return materialize_with_metrics(rows, F.count("*"))
