"""Versioned output tables that a job can overwrite or resume from on a rerun.

Spark's overwrite mode deletes a table before writing, so an interrupted job would leave no readable data. Instead,
each write goes to a new `version=N` directory, which supersedes the previous version once it is committed.
Nothing in an output folder is ever deleted; cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchwork import storage
from catchwork.session import run_concurrently

VERSION_COLUMN = "version"
_SUCCESS_MARKER = "_SUCCESS"
_INPUT_MARKER = "_input-"


def version_number(path: str) -> int:
    """Parse the version number from a `version=N` path."""
    return int(path.rpartition("=")[2])


def current_versions(
    spark: SparkSession, folder: str, table_glob: str = ""
) -> list[str]:
    """Return the latest committed version path of the table at `folder`, or of each table matching `table_glob`."""
    pattern = storage.join_path(
        table_glob, f"{VERSION_COLUMN}=*", _SUCCESS_MARKER
    ).lstrip("/")
    committed = (
        storage.parent(marker) for marker in storage.find(spark, folder, pattern)
    )
    return sorted(
        {
            storage.parent(path): path for path in sorted(committed, key=version_number)
        }.values()
    )


def batch_digest(rows: DataFrame, **options: str) -> str:
    """Return a short hash of the rows and options that is independent of row order."""
    row_count, checksum = rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
    ).first()
    return hashlib.sha256(
        repr((row_count, checksum, sorted(options.items()))).encode()
    ).hexdigest()[:16]


@dataclass(frozen=True)
class OutputFolder:
    """Reads and writes a job's output tables under a single root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> OutputFolder:
        """Return a new scratch folder on the cluster's shared storage."""
        return cls(spark, storage.scratch_folder(spark, purpose))

    def path(self, *names: str) -> str:
        """Return the path of a table or subfolder. A table path can be passed to a job as input."""
        return storage.join_path(self.root, *names)

    def folder(self, name: str) -> OutputFolder:
        """Return an `OutputFolder` for the given subfolder."""
        return OutputFolder(self.spark, self.path(name))

    def _finished(self, name: str) -> list[str]:
        """List the table's committed path, if any: its current version, or its root if it is append-only."""
        markers = storage.find(self.spark, self.path(name), _SUCCESS_MARKER)
        return current_versions(self.spark, self.path(name)) or [
            storage.parent(marker) for marker in markers
        ]

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._finished(name))

    def current(self, name: str) -> str:
        """Return the directory containing the table's current data files."""
        versions = self._finished(name)
        if not versions:
            raise FileNotFoundError(f"There is no finished table at {self.path(name)}")
        return versions[0]

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version with `write_fn`, commit it as the current version, and return its path."""
        existing_versions = storage.find(
            self.spark, self.path(name), f"{VERSION_COLUMN}=*"
        )
        path = self.path(
            name,
            f"{VERSION_COLUMN}={max(map(version_number, existing_versions), default=0) + 1}",
        )
        write_fn(path)
        storage.touch(self.spark, storage.join_path(path, _SUCCESS_MARKER))
        return path

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table. An empty partitioned table needs `schema`, as it has no files to infer it from."""
        return storage.read_parquet(self.spark, [self.current(name)], schema)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a Parquet table and read it back."""
        path = self.publish(name, rows.write.partitionBy(*partition_by).parquet)
        written_df = storage.read_parquet(self.spark, [path], rows.schema)
        return written_df.select(rows.columns) if partition_by else written_df

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write new versions of several tables concurrently and read them back."""
        return run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def write_batch(self, name: str, batch: int, rows: DataFrame) -> DataFrame:
        """Overwrite one batch partition of an incremental table, so that rerunning a batch is idempotent."""
        return self.folder(name).write(f"batch={batch}", rows)

    def read_batches(self, name: str) -> DataFrame:
        """Read all partitions written by `write_batch`, including the `batch` partition column."""
        paths = current_versions(self.spark, self.path(name), "batch=*")
        return storage.read_parquet(self.spark, paths, basePath=self.path(name)).drop(
            VERSION_COLUMN
        )

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if a previous run committed it; otherwise build and write it."""
        return self.read(name) if self.has(name) else self.write(name, build_fn())

    def claim(self, rows: DataFrame, **options: str) -> None:
        """Bind the folder to this input and these options, so that a different run cannot reuse its stages."""
        batch_id = batch_digest(rows, **options)
        if self.batch_id() not in (None, batch_id):
            raise ValueError(
                f"{self.root} holds a run with other rows or options; give each its own output folder"
            )
        storage.touch(self.spark, self.path(_INPUT_MARKER + batch_id))

    def batch_id(self) -> str | None:
        """Return the digest recorded by `claim`, or None if the folder is unclaimed."""
        markers = storage.find(self.spark, self.root, f"{_INPUT_MARKER}*")
        return (
            storage.base_name(markers[0]).removeprefix(_INPUT_MARKER)
            if markers
            else None
        )
