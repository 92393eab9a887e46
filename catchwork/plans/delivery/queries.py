"""Run the delivery jobs on a directory of tables. Any output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.functions.clock import DEFAULT_RUN_AT
from catchwork.plans.delivery import failures, outages, outcomes, rebuild, retries
from catchwork.sources.tables import read_table, read_tables
from catchwork.storage import scratch_folder


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per request, with the assigned UUID or the error message."""
    responses = read_table(spark, data_dir, "responses")
    return outcomes.request_outcomes(responses, outcomes.request_key(responses)).drop(
        "created_at", "last_sent_at"
    )


def delivery_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common errors among each job's failed requests."""
    return outcomes.most_common_errors(read_table(spark, data_dir, "responses"))


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage periods of the target systems."""
    return outages.find_outages(read_table(spark, data_dir, "responses"))


def delivery_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and when to retry each failed request."""
    return retries.plan_retries(read_table(spark, data_dir, "responses"))


def request_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all outstanding requests to the outbox and return them."""
    output = scratch_folder(spark, "outbox")
    return rebuild.run_outbox_rebuild(
        spark, data_dir, output, DEFAULT_RUN_AT, derive_passwords=True
    )


def import_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every account, location and concept that could not be created, with its name and error."""
    sources = read_tables(
        spark, data_dir, "roster_fuzzy", "roster_exact", "org_units", "concept_lines"
    )
    responses = read_table(spark, data_dir, "responses")
    return failures.run_failure_report(
        spark, responses, scratch_folder(spark, "failures"), *sources
    )
