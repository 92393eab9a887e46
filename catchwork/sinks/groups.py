"""A table partitioned by group, such as district, where each run overwrites only the partitions in its input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide
from catchwork.operators.keyed import join_lookup, repartition_by_key
from catchwork.sinks.tables import VERSION_COLUMN, OutputFolder, version_number
from catchwork.storage import read_parquet

ROWS_PER_FILE = 250_000

_ROWS, _INDEX = "rows", "index"
_GROUP, _FILES = "group", "_files"


def group_folder_name(key: Column | str) -> Column:
    """Build a safe folder name from any string: a readable slug plus a hash to avoid collisions."""
    slug = F.substring(F.regexp_replace(key, "[^A-Za-z0-9]+", "_"), -40, 40)
    return F.concat_ws("-", slug, F.substring(F.sha2(key, 256), 1, 20)).alias(_GROUP)


@dataclass(frozen=True)
class GroupedTable:
    """A table where each run writes its partitions under `rows`, then an `index` of each one's current version."""

    folder: OutputFolder

    def exists(self) -> bool:
        """Return whether a run has finished writing the table."""
        return self.folder.has(_INDEX)

    def replace(
        self,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        emptied: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions for the `key` values in `rows`, clear those only in `emptied`, and keep the rest."""
        # Write a small group to a single file, and split a large one across as many tasks as it needs.
        file_counts = rows.groupBy(key).agg(
            ceil_divide(F.count("*"), ROWS_PER_FILE).alias(_FILES)
        )
        with_file_counts = join_lookup(rows, file_counts.where(F.col(_FILES) > 1), key)
        repartitioned = repartition_by_key(
            with_file_counts, key, F.pmod(F.xxhash64(*order_by), F.col(_FILES))
        )
        sorted_rows = repartitioned.select(
            *rows.columns, group_folder_name(key)
        ).sortWithinPartitions(_GROUP, *order_by)
        path = self.folder.publish(_ROWS, sorted_rows.write.partitionBy(_GROUP).parquet)

        # The null `row` column preserves the table's schema when there are no data files.
        index_columns = F.lit(version_number(path)).alias(VERSION_COLUMN), F.lit(
            None
        ).cast(rows.schema).alias("row")
        index = file_counts.select(group_folder_name(key), *index_columns)
        if self.exists():
            replaced_keys = (
                file_counts.select(key)
                if emptied is None
                else file_counts.select(key).union(emptied.select(key))
            )
            unchanged_entries = self.folder.read(_INDEX).join(
                replaced_keys.select(group_folder_name(key)), _GROUP, "anti"
            )
            index = index.unionByName(
                unchanged_entries.drop("row"), allowMissingColumns=True
            )
        self.folder.write(_INDEX, index)

    def read(self, only: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows of all partitions, or just the partitions for the keys in `only`."""
        partition_filter = (
            F.lit(True)
            if only is None
            else F.col(_GROUP).isin([group_folder_name(F.lit(key)) for key in only])
        )
        index = self.folder.read(_INDEX).where(partition_filter)
        empty_df = index.select("row.*").limit(0)
        versions = [
            version for (version,) in index.select(VERSION_COLUMN).distinct().collect()
        ]
        if not versions:
            return empty_df
        paths = [
            self.folder.path(_ROWS, f"{VERSION_COLUMN}={version}")
            for version in versions
        ]
        stored = read_parquet(
            self.folder.spark, paths, empty_df.schema, basePath=self.folder.path(_ROWS)
        )
        return (
            stored.where(partition_filter)
            .join(index, [_GROUP, VERSION_COLUMN], "semi")
            .select(empty_df.columns)
        )
