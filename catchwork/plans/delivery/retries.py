"""Choose the next action for each failed request, since only some failures are retryable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.clock import MICROS_PER_SECOND, MINUTE
from catchwork.plans.delivery.outcomes import (
    is_server_failure,
    request_key,
    request_outcomes,
)

# HTTP statuses that indicate throttling or an auth failure rather than an invalid request.
THROTTLED_STATUS_CODES = (408, 429)
AUTH_ERROR_STATUS_CODES = (401, 403)

INITIAL_BACKOFF = MINUTE
MAX_BACKOFF_EXPONENT = 10


def plan_retries(responses: DataFrame) -> DataFrame:
    """Return the next `action` for every failed request, based on its last response.

    - 'retry': server error or throttling; `retry_at` uses exponential backoff, doubling with each attempt
    - 'verify': the request timed out or got a 2xx that did not confirm creation, so the record may already exist
    - 'authorise': the sender failed authentication or lacks permission
    - 'correct': the request itself was rejected and would fail again if resent unchanged
    """
    status = F.col("http_status")
    action = (
        F.when(status.isNull() | status.between(200, 299), "verify")
        .when(is_server_failure() | status.isin(*THROTTLED_STATUS_CODES), "retry")
        .when(status.isin(*AUTH_ERROR_STATUS_CODES), "authorise")
        .otherwise("correct")
    )
    backoff = INITIAL_BACKOFF * F.pow(
        2, F.least(F.col("attempts") - 1, F.lit(MAX_BACKOFF_EXPONENT))
    ).cast("bigint")
    retry_at = F.timestamp_micros(
        F.unix_micros("last_sent_at") + backoff * MICROS_PER_SECOND
    )
    key = request_key(responses)
    failed = request_outcomes(responses, key).where(F.col("outcome") == "failed")
    return failed.select(
        *key,
        "attempts",
        "http_status",
        action.alias("action"),
        F.when(action == "retry", retry_at).alias("retry_at"),
    )
