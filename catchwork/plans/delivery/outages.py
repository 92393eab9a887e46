"""Detect target system outages from the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.clock import HOUR, epoch_period_index
from catchwork.operators.ordering import add_row_numbers
from catchwork.plans.delivery.outcomes import is_server_failure, request_key
from catchwork.storage import materialize


def find_outages(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive UTC hours with a server failure rate of at least 50%, and count affected requests."""
    flagged = responses.withColumns(
        {"hour": epoch_period_index("sent_at", HOUR), "fault": is_server_failure()}
    )
    # Wrap the request key in a struct so the join still matches when `batch_id` is null.
    key_struct = F.struct(*request_key(responses)).alias("request")
    attempts = materialize(
        flagged.select("response_id", key_struct, "hour", "fault").distinct()
    )
    hours = attempts.groupBy("hour").agg(
        (2 * F.count_if("fault") >= F.count("*")).alias("bad")
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive outage hours.
    outage_id = F.col("hour") - F.col("position")
    outage_hours = add_row_numbers(materialize(hours.where("bad")), ["hour"]).select(
        "hour", outage_id.alias("outage")
    )

    request_stats = (
        attempts.join(outage_hours, "hour")
        .groupBy("outage", "request")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("responses"),
            F.count_if("fault").alias("faults"),
        )
    )
    last_attempts = attempts.groupBy("request").agg(F.max("hour").alias("last_try"))
    not_retried = (F.col("faults") == F.col("responses")) & (
        F.col("last_try") == F.col("last_hour")
    )
    return (
        request_stats.join(last_attempts, "request")
        .groupBy("outage")
        .agg(
            F.timestamp_seconds(F.min("first_hour") * HOUR).alias("started_at"),
            F.timestamp_seconds((F.max("last_hour") + 1) * HOUR).alias("ended_at"),
            F.sum("responses").alias("responses"),
            F.sum("faults").alias("faults"),
            F.count_if(F.col("faults") > 0).alias("requests_hit"),
            F.count_if(not_retried).alias("not_retried"),
        )
        .drop("outage")
    )
