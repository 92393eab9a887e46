"""Streaming jobs over registrations: form deduplication, hourly district totals and worker sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from catchwork.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    is_within_seconds_after,
    micros_between,
    epoch_period_index,
)
from catchwork.functions.nets import nets_for
from catchwork.functions.numbers import total
from catchwork.functions.text import or_empty
from catchwork.sinks.merged import MergedTable
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.exports import EXPORT_HEADERS
from catchwork.sources.tables import SCHEMAS
from catchwork.storage import materialize, read_parquet
from catchwork.streaming.job import (
    StreamJob,
    append_writer,
    foreach_batch_writer,
    upsert_writer,
    deduplicate_stream,
)

FORM_COLUMNS = [*EXPORT_HEADERS, "registered_at"]
ON_TIME_HOURS = 72
DISTRICT_REPLICATION_FACTOR = 16
SESSION_GAP = 30 * MINUTE

_SESSION_SCHEMA = "created_by string, started_at timestamp, ended_at timestamp, registrations bigint, nets bigint"


class DistinctForms(StreamJob):
    """Deduplicate forms, no matter how often or how late a device resends them. Corrections are kept."""

    feeds = ("registrations",)

    def writers(self, registrations: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "forms": append_writer(
                deduplicate_stream(registrations.select(FORM_COLUMNS)),
                self.output.path("forms"),
            )
        }

    def result(self) -> DataFrame:
        forms = read_parquet(
            self.output.spark, [self.output.path("forms")], SCHEMAS["registrations"]
        )
        return forms.select(FORM_COLUMNS)


class HourlyDistrictRegistrations(StreamJob):
    """Aggregate registrations by district and visit hour, quarantining rows that are late or have invalid timestamps.

    Lateness is determined from each row's own timestamps rather than a watermark, so arrival order does not matter.
    """

    feeds = ("registrations",)

    def __init__(self, output: OutputFolder, catchments: DataFrame):
        super().__init__(output)
        schema = "district string, hour_start timestamp, registrations bigint, population bigint, nets bigint"
        self._hours = MergedTable(output, "hours", ["district", "hour_start"], schema)
        by_unit_name = catchments.groupBy(F.col("unit_name").alias("org_unit_name"))
        salt = F.explode(F.sequence(F.lit(0), F.lit(DISTRICT_REPLICATION_FACTOR - 1)))
        self._districts = materialize(
            by_unit_name.agg(F.min("district").alias("district")).withColumn(
                "copy", salt
            )
        )

    def writers(self, registrations: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = is_within_seconds_after(
            "registered_at", "synced_at", ON_TIME_HOURS * HOUR
        )
        reason = (
            F.when(F.isnull("registered_at"), "no_visit_time")
            .when(F.col("registered_at") > F.col("synced_at"), "clock_ahead")
            .otherwise("late")
        )
        quarantined = registrations.where(~is_on_time).withColumn("reason", reason)

        hour_start = F.timestamp_seconds(
            epoch_period_index("registered_at", HOUR) * HOUR
        )
        measures = {
            "registrations": F.count("*"),
            "population": total("members"),
            "nets": F.sum(nets_for("members")),
        }
        # Streaming has no adaptive query execution, so salt the join key to avoid skew from high-volume catchments.
        hourly_totals = (
            registrations.where(is_on_time)
            .withColumn(
                "copy", F.pmod(F.hash("row_order"), DISTRICT_REPLICATION_FACTOR)
            )
            .join(self._districts, ["org_unit_name", "copy"], "left")
            .groupBy(
                or_empty("district").alias("district"), hour_start.alias("hour_start")
            )
            .agg(*(expr.alias(name) for name, expr in measures.items()))
        )
        return {
            "hours": upsert_writer(hourly_totals, self._hours),
            "set_aside": foreach_batch_writer(
                quarantined,
                lambda df, batch_id: self.output.write_batch("set_aside", batch_id, df),
            ),
        }

    def result(self) -> DataFrame:
        return self._hours.read()


class WorkerSessions(StreamJob):
    """Group each worker's registrations into sessions with at most 30 minutes between consecutive visits.

    A row may arrive weeks late and merge two sessions. Visits in the same 30-minute bucket always share a session, so
    the state holds one aggregate per worker and bucket, and sessions are rebuilt from those after every micro-batch.
    """

    feeds = ("registrations",)

    def writers(self, registrations: DataFrame) -> dict[str, DataStreamWriter]:
        time_buckets = (
            registrations.dropna(subset=["created_by", "registered_at"])
            .groupBy(
                "created_by",
                epoch_period_index("registered_at", SESSION_GAP).alias("half_hour"),
            )
            .agg(
                F.min("registered_at").alias("first_at"),
                F.max("registered_at").alias("ended_at"),
                F.count("*").alias("registrations"),
                F.sum(nets_for("members")).alias("nets"),
            )
        )
        return {
            "outings": foreach_batch_writer(time_buckets, self._replace, "complete")
        }

    def _replace(self, time_buckets: DataFrame, batch_id: int) -> None:
        worker_window = Window.partitionBy("created_by").orderBy("half_hour")
        gap_micros = micros_between(F.lag("ended_at").over(worker_window), "first_at")
        is_session_start = F.coalesce(
            gap_micros > SESSION_GAP * MICROS_PER_SECOND, F.lit(True)
        )
        sessions = (
            time_buckets.withColumn(
                "opens_at", F.when(is_session_start, F.col("first_at"))
            )
            .withColumn("started_at", F.max("opens_at").over(worker_window))
            .groupBy("created_by", "started_at")
            .agg(
                F.max("ended_at").alias("ended_at"),
                *(F.sum(name).alias(name) for name in ("registrations", "nets")),
            )
        )
        self.output.write("outings", sessions)

    def result(self) -> DataFrame:
        if self.output.has("outings"):
            return self.output.read("outings", _SESSION_SCHEMA)
        return self.output.spark.createDataFrame([], _SESSION_SCHEMA)
