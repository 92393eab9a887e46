"""Streaming jobs that incrementally update distribution plans from registrations and drop folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from catchwork.functions.nets import bale_columns, nets_for
from catchwork.functions.numbers import total
from catchwork.operators.keyed import keep_last
from catchwork.plans.distribution.drop_folders import check_headers
from catchwork.plans.distribution.facility import MEASURES, facility_rows
from catchwork.plans.distribution.worker import HOUSEHOLD_KEY, split_by_creator
from catchwork.session import run_concurrently
from catchwork.sinks.merged import MergedTable
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.csv_files import CSV_SUFFIX, has_columns, read_csv_lines
from catchwork.sources.exports import (
    FACILITY_PLAN_REQUIRED_COLUMNS,
    FILE_KEY,
    summarize_export_files,
    parse_export_layouts,
    is_csv,
    is_valid_record,
    get_latest_files,
    parse_exports,
)
from catchwork.storage import literal, make_folder, materialize
from catchwork.streaming.job import (
    MAX_FILE_AGE_OPTIONS,
    StreamJob,
    foreach_batch_writer,
    read_parquet_stream,
    current_batch_timestamp,
)

FILES_PER_BATCH = 10_000

_MEASURE_SCHEMA = ", ".join(f"{measure} bigint" for measure in MEASURES)
_VISIT_SCHEMA = (
    "created_by string, household_id string, row_order bigint, members bigint"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class LiveFacilityPlan(StreamJob):
    """Maintain the distribution plan per facility. A household may reappear at any time, so the state keeps every ID.

    A single aggregation tracks each facility's totals and the batch in which each of its households was first seen.
    Partial aggregation before the shuffle prevents placeholder IDs from causing skew.
    """

    feeds = ("registrations",)

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        schema = f"facility string, {_MEASURE_SCHEMA}, last_synced_at timestamp"
        self._plan = MergedTable(output, "plan", ["facility"], schema)

    def writers(self, registrations: DataFrame) -> dict[str, DataStreamWriter]:
        # Household IDs are never null at this point, so null can mark the facility-level rollup.
        aggregated = (
            facility_rows(registrations)
            .withColumn("household_id", F.explode(F.array("household_id", F.lit(None))))
            .withColumn("batch", current_batch_timestamp())
            .groupBy("facility", "household_id")
            .agg(
                F.min("batch").alias("earliest"),
                F.max("batch").alias("latest"),
                F.sum("members").alias("population"),
                F.count_if(F.col("members") <= 0).alias("unallocated"),
                F.sum("nets").alias("nets"),
                F.max("synced_at").alias("last_synced_at"),
            )
        )
        # Streaming does not support distinct counts, so emit the households first seen in this batch and count those.
        updates = aggregated.where(
            F.isnull("household_id") | (F.col("earliest") == F.col("latest"))
        )
        return {"plan": foreach_batch_writer(updates, self._add, "update")}

    def _add(self, updates: DataFrame, batch_id: int) -> None:
        totals = F.when(
            F.isnull("household_id"),
            F.struct("population", "unallocated", "nets", "last_synced_at"),
        )
        updated_facilities = (
            updates.groupBy("facility")
            .agg(F.count("household_id").alias("new"), F.max(totals).alias("totals"))
            .join(
                self._plan.read().select("facility", "households"), "facility", "left"
            )
            .withColumn("households", F.coalesce("households", F.lit(0)) + F.col("new"))
        )
        self._plan.merge(
            batch_id, updated_facilities.select("facility", "households", "totals.*")
        )

    def result(self) -> DataFrame:
        return (
            self._plan.read()
            .withColumns(bale_columns())
            .select("facility", *MEASURES, "bales", "loose", "last_synced_at")
        )


class LiveWorkerPlan(StreamJob):
    """Maintain the deduplicated distribution plan per worker. A correction retracts the row it replaces.

    The first query deduplicates each micro-batch to one visit per worker and household. The second keeps those visits
    in state and emits the delta between the latest visit before and after each micro-batch.
    """

    feeds = ("registrations",)
    batch_by_batch = True

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        self._plan = MergedTable(
            output, "plan", ["created_by"], f"created_by string, {_MEASURE_SCHEMA}"
        )
        self._visits = output.path("visits")

    def writers(self, registrations: DataFrame) -> dict[str, DataStreamWriter]:
        make_folder(self.output.spark, self._visits)
        visits = read_parquet_stream(self.output.spark, self._visits, _VISIT_SCHEMA)
        visit = F.struct(
            "row_order", "members", current_batch_timestamp().alias("batch")
        )
        history = (
            visits.withColumn("visit", visit)
            .groupBy(HOUSEHOLD_KEY)
            .agg(F.collect_list("visit").alias("visits"))
        )
        prior_visits = F.filter(
            "visits", lambda v: v["batch"] != current_batch_timestamp()
        )
        current, previous = (
            self._shares(F.array_max(visit_array)["members"])
            for visit_array in (F.col("visits"), prior_visits)
        )
        deltas = history.select(
            "created_by",
            *((current[name] - previous[name]).alias(name) for name in MEASURES),
        )
        return {
            "visits": foreach_batch_writer(registrations, self._reduce),
            "plan": foreach_batch_writer(deltas, self._add, "update"),
        }

    def _reduce(self, registrations: DataFrame, batch_id: int) -> None:
        attributed, rejects = split_by_creator(registrations)
        visits = keep_last(
            attributed.select(*HOUSEHOLD_KEY, "row_order", "members"), HOUSEHOLD_KEY
        ).fillna(0)
        # A retried batch may append duplicate visits, which do not affect the result.
        run_concurrently(
            registrations.sparkSession,
            lambda: visits.write.mode("append").parquet(self._visits),
            lambda: self.output.write_batch("rejects", batch_id, rejects),
        )

    def _add(self, deltas: DataFrame, batch_id: int) -> None:
        sums = [F.sum(name).alias(name) for name in MEASURES]
        worker_deltas = materialize(deltas.groupBy("created_by").agg(*sums))
        self._plan.merge(
            batch_id,
            worker_deltas.unionByName(self._plan.read(matching=worker_deltas))
            .groupBy("created_by")
            .agg(*sums),
        )

    @staticmethod
    def _shares(members: Column) -> dict[str, Column]:
        """Return a row's contribution to each measure. Null `members` means there is no row."""
        return {
            "households": members.isNotNull().cast("bigint"),
            "population": F.coalesce(members, F.lit(0)),
            "unallocated": members.eqNullSafe(0).cast("bigint"),
            "nets": nets_for(members),
        }

    def result(self) -> DataFrame:
        return self._plan.read().withColumns(bale_columns())


class LiveFolderTotals(StreamJob):
    """Maintain each drop folder's totals from its latest valid export. A file must not span micro-batches."""

    feeds = ("export_lines",)
    batch_by_batch = True

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        schema = (
            "folder string, file_name string, modified_at timestamp, "
            "ok_rows bigint, rejected_rows bigint, population bigint, nets bigint"
        )
        self._totals = MergedTable(output, "totals", ["folder"], schema)

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": foreach_batch_writer(lines, self._replace)}

    def _replace(self, lines: DataFrame, batch_id: int) -> None:
        invalid_files = check_headers(lines.where(is_csv())).where(
            F.col("missing_for_facility_plan") != ""
        )
        valid_files = (
            summarize_export_files(lines)
            .join(parse_export_layouts(lines), FILE_KEY)
            .where(has_columns(*FACILITY_PLAN_REQUIRED_COLUMNS))
        )
        stored_files = self._totals.read(matching=valid_files).select(
            *FILE_KEY, "modified_at"
        )
        # Parse only files that supersede the stored one. Stored files have a null layout and are filtered out.
        latest_files = get_latest_files(
            valid_files.unionByName(stored_files, allowMissingColumns=True)
        ).where(F.isnotnull("places"))
        latest_files, _ = run_concurrently(
            lines.sparkSession,
            lambda: materialize(latest_files),
            lambda: self.output.write_batch("unusable", batch_id, invalid_files),
        )

        file_totals = (
            parse_exports(lines, latest_files)
            .groupBy(FILE_KEY)
            .agg(
                F.count_if(is_valid_record()).alias("ok_rows"),
                F.count_if(~is_valid_record()).alias("rejected_rows"),
                total("members").alias("population"),
                F.sum(nets_for("members")).alias("nets"),
            )
        )
        self._totals.merge(
            batch_id, latest_files.join(file_totals, FILE_KEY, "left").fillna(0)
        )

    def result(self) -> DataFrame:
        return self._totals.read().drop("modified_at").withColumns(bale_columns())


class WatchedDropFolders(LiveFolderTotals):
    """A `LiveFolderTotals` that reads CSV files directly from a directory tree. Each export needs a unique name."""

    def open_feeds(self, root: str) -> list[DataFrame]:
        reader = (
            self.output.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(**MAX_FILE_AGE_OPTIONS)
        )
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
        files = reader.load(
            literal(root), pathGlobFilter=f"*{CSV_SUFFIX}", recursiveFileLookup=True
        )
        # Stream only the paths so that reading a large file can still be split across tasks.
        return [files.select("path")]

    def writers(self, files: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": foreach_batch_writer(files, self._read_and_replace)}

    def _read_and_replace(self, files: DataFrame, batch_id: int) -> None:
        if paths := [path for (path,) in files.collect()]:
            self._replace(
                materialize(read_csv_lines(files.sparkSession, *paths)), batch_id
            )
