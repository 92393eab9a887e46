"""Reconcile a sent batch of account requests with its responses and export the login handout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.plans.accounts.fuzzy import PLAN, reconcile_batch, requested_accounts
from catchwork.plans.accounts.passwords import (
    password_warnings,
    requested_password,
    write_warnings,
)
from catchwork.plans.delivery.outcomes import responses_for_batch, request_outcomes
from catchwork.sinks.handout import append_to_handout, read_handout
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import Source, load_table


def account_outcomes(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each planned account with its `outcome`: created, failed, or pending if there is no response yet.

    A later failure never overrides a success. The payload, which contains the password, is excluded.
    """
    accounts, job = requested_accounts(plan)
    outcomes = request_outcomes(responses.where(F.col("job") == job)).withColumnRenamed(
        "source_row", "row_order"
    )
    # Only plans built from an exact roster can have username conflicts.
    conflict = F.col("conflict") if "conflict" in plan.columns else F.lit(False)
    return accounts.join(outcomes, "row_order", "left").select(
        *(
            "row_order",
            "first_name",
            "surname",
            "username",
            conflict.alias("conflict"),
            "unit_id",
        ),
        F.coalesce(outcomes["outcome"], F.lit("pending")).alias("outcome"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        *("http_status", "created_at", "error"),
    )


def run_account_reconciliation(
    spark: SparkSession, batch: str, responses: Source, output: str
) -> DataFrame:
    """Overwrite and return the account outcomes table for a provisioned exact or fuzzy `batch`."""
    batch_dir = OutputFolder(spark, batch)
    outcomes = account_outcomes(
        batch_dir.read(PLAN),
        responses_for_batch(batch_dir, load_table(spark, responses, "responses")),
    )
    return OutputFolder(spark, output).write("outcomes", outcomes)


def run_ledger_handout(
    spark: SparkSession,
    batch: str,
    responses: Source,
    output: str,
    with_passwords: bool = False,
) -> DataFrame:
    """Append the created accounts of a `batch` to the ledger and its CSV handout, and return the full handout.

    The Password column is empty unless `with_passwords` is set. This job never writes passwords to the ledger.
    Accounts created without a password are listed in `warnings`, in the batch's `created` subfolder.
    """
    batch_dir = OutputFolder(spark, batch)
    ledger_dir = OutputFolder(spark, output)
    reconciled, _ = reconcile_batch(
        batch_dir, load_table(spark, responses, "responses"), ledger_dir
    )
    successes = reconciled.where(F.col("delivery") == "created")
    created = batch_dir.read(PLAN).join(
        successes.select("row_order"), "row_order", "semi"
    )
    password = requested_password() if with_passwords else F.lit(None).cast("string")
    append_to_handout(
        ledger_dir,
        created.withColumns(
            {"password": password, "org_unit_name": F.col("unit_name")}
        ),
    )
    write_warnings(batch_dir.folder("created"), password_warnings(created))
    return read_handout(ledger_dir)
