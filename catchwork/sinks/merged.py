"""A plain Parquet table with exactly-once upserts of numbered batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork import storage
from catchwork.operators.key_filter import KeyBloomFilter
from catchwork.sinks.tables import OutputFolder

_BATCH_MARKER = "_batch-"

# Reduces the rows of each key to one row. A key with a single row must be left unchanged.
CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergedTable:
    """A table with one row per non-null `key`, readable by any job like the other tables in its output folder.

    Each merge writes a new version of the whole table, so an interrupted merge leaves the previous one intact. Each
    version records its batch number to detect replays. Keep streaming state in Spark, and store only results here.
    """

    folder: OutputFolder
    name: str
    key: Sequence[str]
    columns: str

    def next_batch(self) -> int:
        """Return the last merged batch number plus one, or 0 if the table does not exist yet."""
        if not self.folder.has(self.name):
            if storage.holds(self.folder.spark, self.folder.path(self.name), "[0-9]*"):
                raise ValueError(
                    f"{self.folder.path(self.name)} is no plain table; start again in a new output folder"
                )
            return 0
        (marker,) = storage.find(
            self.folder.spark, self.folder.current(self.name), f"{_BATCH_MARKER}*"
        )
        return int(marker.rpartition("-")[2]) + 1

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `matching`."""
        if not self.folder.has(self.name):
            return self.folder.spark.createDataFrame([], self.columns).limit(0)
        df = self.folder.read(self.name, self.columns)
        return (
            df
            if matching is None
            else df.join(matching, list(self.key), "semi").select(df.columns)
        )

    def _combined(self, df: DataFrame, combine: CombineFn) -> DataFrame:
        """Combine rows with duplicate keys, shuffling only hashes to find them. Nearly all other rows pass through."""
        hashed = df.withColumn("_lot", F.xxhash64(*self.key))
        duplicate_hashes = (
            hashed.groupBy("_lot").count().where(F.col("count") > 1).select("_lot")
        )
        possible_duplicates, unique_rows = (
            part.drop("_lot") for part in KeyBloomFilter(duplicate_hashes).split(hashed)
        )
        return unique_rows.unionByName(combine(possible_duplicates))

    def merge(
        self, batch_number: int, updates: DataFrame, combine: CombineFn | None = None
    ) -> None:
        """Upsert `updates` by key, unless this batch has already been merged.

        With `combine`, a key may have multiple updates, which are reduced together with its existing row.
        `updates` is then scanned several times, so it should be read directly from a table.
        """
        existing = self.read()
        updates = updates.select(
            *(updates[name].cast(dtype) for name, dtype in existing.dtypes)
        )
        if not combine:
            # Evaluate the updates once, even for a replayed batch, because this also advances the streaming state.
            updates = storage.materialize(updates)
        if batch_number < self.next_batch():
            return
        if combine:
            merged = self._combined(existing.unionByName(updates), combine)
        else:
            merged = updates.unionByName(existing.join(updates, list(self.key), "anti"))

        def write_version(path: str) -> None:
            storage.touch(
                self.folder.spark,
                storage.join_path(path, f"{_BATCH_MARKER}{batch_number}"),
            )
            merged.write.mode("append").parquet(path)

        self.folder.publish(self.name, write_version)
