"""Reconcile imports against a shared delivery log. Row numbers restart per batch, so request keys include the batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.operators.columns import require_columns
from catchwork.operators.keyed import join_lookup
from catchwork.plans.delivery.outcomes import request_outcomes
from catchwork.session import run_concurrently
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize_with_metrics

BATCH_KEY = ["job", "batch_id"]
RECORD_KEY = [*BATCH_KEY, "record_no"]


def _with_record_no(df: DataFrame) -> DataFrame:
    """Rename `source_row`, used by outboxes and their logs, to `record_no` if needed, and validate the key columns."""
    renamed = (
        df
        if "record_no" in df.columns
        else df.withColumnRenamed("source_row", "record_no")
    )
    return require_columns(renamed, RECORD_KEY)


def batch_outcomes(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Derive each request's `attempts`, `outcome` (created, failed or pending) and `error` from its responses.

    Responses with a null `batch_id` or `record_no` do not match any request.
    """
    responses = join_lookup(
        log, requests.select(BATCH_KEY).distinct(), BATCH_KEY, "semi"
    )
    outcomes = request_outcomes(responses, RECORD_KEY).select(
        *RECORD_KEY, "attempts", "outcome", "error"
    )
    return (
        requests.select(RECORD_KEY)
        .join(outcomes, RECORD_KEY, "left")
        .fillna({"attempts": 0, "outcome": "pending"})
    )


def _replace_batches(
    folder: OutputFolder, table_name: str, df: DataFrame, batches: DataFrame
) -> None:
    if folder.has(table_name):
        df = df.unionByName(
            join_lookup(folder.read(table_name), batches, BATCH_KEY, "anti"),
            allowMissingColumns=True,
        )
    folder.write(table_name, df.sortWithinPartitions(*RECORD_KEY))


def run_import_reconciliation(
    spark: SparkSession, requests: Source, responses: Source, output: str
) -> DataFrame:
    """Reconcile the requests of one or more batches against a shared log, and return their outcomes.

    Both inputs need `job`, `batch_id` and either `record_no` or `source_row`. The `outcomes` table and the `outbox`
    of outstanding requests are overwritten for these batches only; all other batches are preserved.
    """
    requests_df, log = (
        _with_record_no(load_table(spark, source, "responses"))
        for source in (requests, responses)
    )
    outcomes, null_count = materialize_with_metrics(
        batch_outcomes(requests_df, log), F.count_if(F.isnull("batch_id"))
    )
    if null_count:
        raise ValueError(
            f"{null_count} request(s) name no batch, so no answer in a shared log can be told to be theirs"
        )
    outstanding = requests_df.join(
        outcomes.where(F.col("outcome") == "created"), RECORD_KEY, "anti"
    )
    folder = OutputFolder(spark, output)
    batches = outcomes.select(BATCH_KEY).distinct()
    run_concurrently(
        spark,
        lambda: _replace_batches(folder, "outcomes", outcomes, batches),
        lambda: _replace_batches(folder, "outbox", outstanding, batches),
    )
    return outcomes
