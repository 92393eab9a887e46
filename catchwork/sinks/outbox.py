"""Outbox of JSON requests for a separate sender to deliver in waves. This module does not send requests.

Row numbers, and therefore request IDs, restart in every roster, hierarchy and set of concept files. `batch_id`
disambiguates them: a sender may skip a request only if it has sent one with the same `batch_id` and `request_id`.

Account requests can contain passwords, so treat the outbox as a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.sinks.tables import OutputFolder

USER_FUZZY = "user_fuzzy"
USER_EXACT = "user_exact"
LOCATION = "location"
CONCEPT = "concept"
CONCEPT_LINKS = "concept_links"


def to_outbox_requests(
    df: DataFrame,
    job: str,
    source_row_column: str,
    wave: Column | int = 0,
    *target_columns: str,
) -> DataFrame:
    """Build outbox rows from a job's `payload` column. `request_id` is deterministic for the same input.

    For update requests, `target_columns` identify the resource to update and are included in the output.
    """
    return df.select(
        F.lit(job).alias("job"),
        F.col(source_row_column).alias("source_row"),
        F.sha2(F.concat_ws(":", F.lit(job), source_row_column), 256).alias(
            "request_id"
        ),
        F.lit(wave).alias("wave"),
        *target_columns,
        "payload",
    )


def with_batch_id(requests: DataFrame, batch_id: str | None) -> DataFrame:
    """Add a `batch_id` column to the requests."""
    return requests.withColumn("batch_id", F.lit(batch_id).cast("string"))


def write_outbox(output: OutputFolder, requests: DataFrame) -> DataFrame:
    """Overwrite the outbox, partitioned by job and wave, and return the requests read back from storage.

    Requests without a `batch_id` column default to the output folder's batch ID.
    """
    batch_requests = (
        requests
        if "batch_id" in requests.columns
        else with_batch_id(requests, output.batch_id())
    )
    return output.write("outbox", batch_requests, partition_by=["job", "wave"]).drop(
        "batch_id"
    )
