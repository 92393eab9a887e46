"""Derive one outcome per request from a log that contains retries, duplicates and non-JSON response bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.json_fields import (
    parse_strict_json,
    get_json_string,
    get_json_text,
)
from catchwork.functions.text import or_empty
from catchwork.operators.keyed import top_n_per_group
from catchwork.sinks.outbox import CONCEPT, LOCATION, USER_EXACT, USER_FUZZY
from catchwork.sinks.tables import OutputFolder
from catchwork.storage import materialize

OK, CREATED, FIRST_SERVER_FAULT = 200, 201, 500
UNKNOWN_ERROR = "Unknown error"
REQUEST_KEY = ["job", "source_row"]


def is_server_failure() -> Column:
    """Return true for a timeout or server error, as opposed to a rejected request."""
    return F.coalesce(F.col("http_status") >= FIRST_SERVER_FAULT, F.lit(True))


def is_shared_log(responses: DataFrame) -> bool:
    """Return whether the log has a `batch_id` column. A log without one is assumed to cover a single batch."""
    return "batch_id" in responses.columns


def request_key(responses: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a request in this log."""
    return (
        ["job", "batch_id", "source_row"] if is_shared_log(responses) else REQUEST_KEY
    )


def responses_for_batch_id(batch_id: str | None, responses: DataFrame) -> DataFrame:
    """Filter a shared log to the given batch. A single-batch log is returned unchanged."""
    return (
        responses.where(F.col("batch_id") == batch_id)
        if is_shared_log(responses)
        else responses
    )


def responses_for_batch(batch_folder: OutputFolder, responses: DataFrame) -> DataFrame:
    """Return the responses for the batch associated with an output folder."""
    return responses_for_batch_id(batch_folder.batch_id(), responses)


def judge_responses(responses: DataFrame) -> DataFrame:
    """Add a `success` flag to each response and extract its `uuid` or `error`."""
    job = F.col("job")
    status = F.col("http_status")
    success = F.col("success")
    # Require a UUID: child locations need it to reference their parent, and a login page also returns HTTP 200.
    location_ok = status.isin(OK, CREATED) & (
        get_json_string("document", "$.uuid") != ""
    )
    fallback = F.lit(UNKNOWN_ERROR)
    error = (
        F.when(
            job == USER_FUZZY,
            F.coalesce(get_json_text("document", "$.message"), fallback),
        )
        .when(
            job == USER_EXACT,
            F.coalesce(
                get_json_text("document", "$.response.errorReports[0].message"),
                fallback,
            ),
        )
        .when(
            job == CONCEPT,
            F.coalesce(get_json_text("document", "$.error.message"), "body"),
        )
        .otherwise(F.col("body"))
    )
    return (
        responses.withColumn("document", parse_strict_json("body"))
        .withColumn(
            "success",
            F.coalesce(
                F.when(job == LOCATION, location_ok).otherwise(status == CREATED),
                F.lit(False),
            ),
        )
        .withColumns(
            {
                "uuid": F.when(success, get_json_text("document", "$.uuid")),
                "error": F.when(~success, error),
            }
        )
        .drop("document")
    )


def request_outcomes(
    responses: DataFrame, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Derive each request's `outcome` from its first successful response, or its last response if none succeeded."""
    attempt = F.struct("sent_at", "response_id", "http_status", "uuid", "error")
    success = F.col("success")
    selected_attempt = F.coalesce(F.min(F.when(success, attempt)), F.max(attempt))
    return (
        judge_responses(responses)
        .groupBy(*key)
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.when(F.bool_or(success), "created").otherwise("failed").alias("outcome"),
            selected_attempt["http_status"].alias("http_status"),
            selected_attempt["uuid"].alias("created_uuid"),
            selected_attempt["error"].alias("error"),
            F.min(F.when(success, F.col("sent_at"))).alias("created_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def with_delivery_status(
    requests: DataFrame, responses: DataFrame, job: str, join_key: str
) -> DataFrame:
    """Add each request's `delivery` (created, failed or pending), `created_uuid`, `created_at` and `error`."""
    outcomes = request_outcomes(responses.where(F.col("job") == job)).select(
        F.col("source_row").alias(join_key),
        F.col("outcome").alias("delivery"),
        "created_uuid",
        "created_at",
        "error",
    )
    return requests.join(outcomes, join_key, "left").fillna("pending", "delivery")


def most_common_errors(responses: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the most common final errors of each job's failed requests. Shared-log examples include their batch ID."""
    examples = {"example_row": F.min("source_row")}
    if is_shared_log(responses):
        examples["example_batch"] = F.min(F.struct("source_row", "batch_id"))[
            "batch_id"
        ]
    error_counts = (
        request_outcomes(responses, request_key(responses))
        .where(F.col("outcome") == "failed")
        .groupBy("job", or_empty("error").alias("error"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("attempts").alias("attempts"),
            *(example.alias(name) for name, example in examples.items()),
        )
    )
    error_counts = materialize(error_counts)
    failure_totals = error_counts.groupBy("job").agg(F.sum("requests").alias("failed"))
    share = F.col("requests") / F.col("failed")
    return (
        top_n_per_group(error_counts, ["job"], [F.desc("requests"), "error"], top_n)
        .join(failure_totals, "job")
        .select(
            "job",
            "place",
            "error",
            "requests",
            "attempts",
            share.alias("share"),
            *examples,
        )
    )
