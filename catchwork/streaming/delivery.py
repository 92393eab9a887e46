"""Streaming jobs that monitor bulk imports. Responses are logged days late, so neither job sets a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from catchwork.functions.clock import (
    DAY,
    is_within_seconds_after,
    epoch_period_index,
    seconds_between,
)
from catchwork.plans.delivery.outcomes import CREATED, OK, is_server_failure
from catchwork.sinks.merged import MergedTable
from catchwork.sinks.outbox import USER_FUZZY
from catchwork.sinks.tables import OutputFolder
from catchwork.storage import materialize
from catchwork.streaming.job import (
    StreamJob,
    foreach_batch_writer,
    upsert_writer,
    deduplicate_stream,
)


class DeliveryRates(StreamJob):
    """Count attempts, rejections and server failures per job over a one-hour window sliding every 15 minutes."""

    feeds = ("responses",)

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        schema = "job string, window_start timestamp, attempts bigint, answered_ok bigint, refused bigint, faults bigint"
        self._windows = MergedTable(output, "windows", ["job", "window_start"], schema)

    def writers(self, responses: DataFrame) -> dict[str, DataStreamWriter]:
        is_success = F.col("http_status").isin(OK, CREATED)
        window_counts = (
            deduplicate_stream(
                responses.select("response_id", "job", "sent_at", "http_status")
            )
            .groupBy("job", F.window("sent_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(is_success).alias("answered_ok"),
                F.count_if(~is_success & ~is_server_failure()).alias("refused"),
                F.count_if(is_server_failure()).alias("faults"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return {"windows": upsert_writer(window_counts, self._windows)}

    def result(self) -> DataFrame:
        return self._windows.read().withColumn(
            "fault_share", F.col("faults") / F.col("attempts")
        )


class AccountTurnaround(StreamJob):
    """Match each account request to its first successful response within a day, regardless of arrival order.

    Successful responses are deduplicated before the stream-stream join on request and day.
    """

    feeds = ("roster_fuzzy", "responses")

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        schema = "row_order bigint, district string, submitted_at timestamp, created_at timestamp"
        self._requests = MergedTable(output, "requests", ["row_order"], schema)

    def writers(
        self, roster: DataFrame, responses: DataFrame
    ) -> dict[str, DataStreamWriter]:
        requests = roster.select("row_order", "district", "submitted_at")
        day = epoch_period_index("submitted_at", DAY)
        created = responses.where(
            (F.col("job") == USER_FUZZY) & (F.col("http_status") == CREATED)
        )
        successes = deduplicate_stream(
            created.select("source_row", "sent_at").toDF("row_order", "created_at")
        )
        matched = (
            requests.withColumn("day", F.explode(F.array(day, day + 1)))
            .join(
                successes.withColumn("day", epoch_period_index("created_at", DAY)),
                ["row_order", "day"],
            )
            .where(is_within_seconds_after("submitted_at", "created_at", DAY))
        )
        return {
            "requests": foreach_batch_writer(
                matched.drop("day").unionByName(requests, allowMissingColumns=True),
                self._note,
            )
        }

    def _note(self, updates: DataFrame, batch_id: int) -> None:
        def keep_earliest_success(df: DataFrame) -> DataFrame:
            return df.groupBy("row_order", "district", "submitted_at").agg(
                F.min("created_at").alias("created_at")
            )

        updates = materialize(keep_earliest_success(updates))
        self._requests.merge(
            batch_id,
            keep_earliest_success(
                updates.unionByName(self._requests.read(matching=updates))
            ),
        )

    def result(self) -> DataFrame:
        return self._requests.read().select(
            "row_order",
            "district",
            "created_at",
            seconds_between("submitted_at", "created_at").alias("wait_seconds"),
            F.isnull("created_at").alias("overdue"),
        )
