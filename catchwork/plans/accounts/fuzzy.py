"""Provision accounts from district rosters with full names and free-text catchment names.

Each output folder holds one batch. Its plan is built once and then reused, so a rerun requests
the same usernames even if the users snapshot now includes the batch's own accounts.
A rerun with a different roster, scorer or password rule is rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.names import name_columns
from catchwork.functions.payloads import ENTRY_AND_VIEW_ACCESS, build_user_payload
from catchwork.functions.text import is_blank, words
from catchwork.operators.name_matching import ACCEPTED_SCORE, EDIT, SCORERS, Scorer
from catchwork.plans.accounts.matching import match_catchments
from catchwork.plans.accounts.passwords import (
    PasswordPolicy,
    password_warnings,
    requested_password,
    write_warnings,
)
from catchwork.plans.accounts.usernames import assign_usernames, unique_usernames
from catchwork.plans.delivery.outcomes import responses_for_batch, with_delivery_status
from catchwork.plans.hierarchy.catchments import (
    extract_catchments,
    read_extracts,
    stored_extracts,
)
from catchwork.session import run_concurrently
from catchwork.sinks.ledger import append_to_ledger
from catchwork.sinks.outbox import (
    USER_EXACT,
    USER_FUZZY,
    to_outbox_requests,
    write_outbox,
)
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.rosters import FUZZY_ROSTER, load_roster
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

PLAN = "plan"
_ACCOUNT_COLUMNS = (
    "unit_id",
    "unit_name",
    "facility",
    "first_name",
    "surname",
    "username",
    "payload",
)
_LEDGER_COLUMNS = (
    "row_order",
    "facility",
    "full_name",
    "username",
    "org_unit_name",
    "phone",
    "email",
    "created_at",
)


class RejectedRowsError(ValueError):
    """Raised in strict mode when any roster row is rejected."""


def is_planned() -> Column:
    """True for plan rows that produce an account request."""
    return F.col("outcome") == "planned"


def match_roster(
    roster: DataFrame, catchments: DataFrame, scorer: Scorer = EDIT, floor: int = 0
) -> DataFrame:
    """Fuzzy-match roster rows to catchments, adding the `outcome` and any `best_match` scoring at least `floor`."""
    outcome = (
        F.when(is_blank("full_name"), "blank_name")
        .when(~F.col("accepted"), "no_match")
        .otherwise("planned")
    )
    match_cols = {
        "outcome": outcome,
        "best_match": F.col("unit_name"),
        "typed_name": F.col("org_unit_name"),
    }
    return materialize(
        match_catchments(roster, catchments, scorer, floor).withColumns(match_cols)
    )


def plan_fuzzy_accounts(
    matched: DataFrame, existing_users: DataFrame, passwords: PasswordPolicy
) -> DataFrame:
    """Return each matched roster row with its `outcome` and, for 'planned' rows, the unit, username and payload."""
    accounts = (
        matched.join(
            assign_usernames(matched.where(is_planned()), existing_users),
            "row_order",
            "left",
        )
        .withColumns(name_columns(words("full_name")))
        .withColumn(
            "payload",
            build_user_payload(passwords.column(matched), ENTRY_AND_VIEW_ACCESS),
        )
    )
    return accounts.select(
        "row_order",
        "outcome",
        "score",
        *(
            F.when(is_planned(), F.col(column)).alias(column)
            for column in _ACCOUNT_COLUMNS
        ),
        *("best_match", "typed_name", "district", "full_name", "email", "phone"),
    )


def account_requests(plan: DataFrame) -> DataFrame:
    """Build outbox rows for the planned accounts."""
    return to_outbox_requests(plan.where(is_planned()), USER_FUZZY, "row_order")


def rejected_rows(plan: DataFrame) -> DataFrame:
    """Return the rejected rows with their `reason` and best match, if any."""
    return plan.where(~is_planned()).select(
        "row_order",
        F.col("outcome").alias("reason"),
        "district",
        "full_name",
        "typed_name",
        "best_match",
        "score",
    )


def _raise_on_rejects(rows: DataFrame) -> None:
    if first_reject := rejected_rows(rows).orderBy("row_order").first():
        raise RejectedRowsError(
            f"Row {first_reject.row_order} is rejected as {first_reject.reason}: "
            f"{first_reject.typed_name!r} is closest to {first_reject.best_match!r}, with a score of {first_reject.score}"
        )


def stage_fuzzy_plan(
    batch: OutputFolder,
    roster: DataFrame,
    catchments: Callable[[], DataFrame],
    existing_users: DataFrame,
    passwords: PasswordPolicy,
    scorer: str = "edit",
    strict: bool = False,
    least_score: int = 0,
) -> DataFrame:
    """Return the batch's stored plan, building it first if no previous run completed it.

    A failed `strict` run writes nothing.
    """
    if not 0 <= least_score <= ACCEPTED_SCORE:
        raise ValueError(
            f"The least score to look for must lie between 0 and {ACCEPTED_SCORE}"
        )
    plan_exists = batch.has(PLAN)
    rows = (
        batch.read(PLAN)
        if plan_exists
        else match_roster(roster, catchments(), SCORERS[scorer], least_score)
    )
    if strict:
        _raise_on_rejects(rows)
    batch.claim(roster, scorer=scorer, passwords=passwords.rule)
    return (
        rows
        if plan_exists
        else batch.write(PLAN, plan_fuzzy_accounts(rows, existing_users, passwords))
    )


def publish_plan(batch: OutputFolder, plan: DataFrame) -> None:
    """Write a plan's rejects, warnings and outbox."""
    run_concurrently(
        batch.spark,
        lambda: batch.write("rejects", rejected_rows(plan)),
        lambda: write_warnings(batch, password_warnings(plan)),
        lambda: write_outbox(batch, account_requests(plan)),
    )


def _load_catchments(spark: SparkSession, org_units: Source) -> DataFrame:
    if (
        not isinstance(org_units, DataFrame)
        and stored_extracts(OutputFolder(spark, org_units)).exists()
    ):
        return read_extracts(OutputFolder(spark, org_units))
    return extract_catchments(load_snapshot(spark, org_units, "org_units"))


def run_fuzzy_provisioning(
    spark: SparkSession,
    roster: Source,
    org_units: Source,
    existing_users: Source,
    output: str,
    run_at: datetime,
    scorer: str = "edit",
    derive_passwords: bool = False,
    strict: bool = False,
    least_score: int = 0,
) -> DataFrame:
    """Generate account requests with unique usernames from district rosters, and return each row's outcome.

    `org_units` is the org unit hierarchy or the output folder of a catchment extract. `scorer` is 'edit' or 'blocks'.
    With `strict`, any rejected row raises an error and nothing is written. A rejected row reports its best match only
    if it scores at least `least_score`; a higher value skips the costliest searches without affecting any account.
    """
    batch = OutputFolder(spark, output)
    plan = stage_fuzzy_plan(
        batch,
        load_roster(spark, roster, FUZZY_ROSTER),
        lambda: _load_catchments(spark, org_units),
        load_snapshot(spark, existing_users, "existing_users"),
        PasswordPolicy(run_at, derive_passwords),
        scorer,
        strict,
        least_score,
    )
    publish_plan(batch, plan)
    return plan.select("row_order", "outcome", "score", *_ACCOUNT_COLUMNS)


def created_accounts(reconciled: DataFrame, with_passwords: bool = False) -> DataFrame:
    """Return ledger entries for the planned accounts whose `delivery` status is 'created'."""
    password_cols = ["password"] if with_passwords else []
    created = reconciled.where(F.col("delivery") == "created").withColumnRenamed(
        "unit_name", "org_unit_name"
    )
    return created.select(*_LEDGER_COLUMNS, *password_cols)


def requested_accounts(plan: DataFrame) -> tuple[DataFrame, str]:
    """Return the requested accounts in a stored exact or fuzzy plan, and the job they were sent under."""
    if "outcome" in plan.columns:
        return plan.where(is_planned()), USER_FUZZY
    return plan, USER_EXACT


def reconcile_batch(
    batch: OutputFolder,
    responses: DataFrame,
    ledger_dir: OutputFolder,
    with_passwords: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Append a batch's created accounts to the ledger and write its failures.

    Returns the planned rows with their `delivery` status, and the full ledger.
    """
    accounts, job = requested_accounts(batch.read(PLAN))
    # The payload contains the password, which must not be written to the scratch folder unless the ledger stores it.
    accounts = (
        accounts.withColumn("password", requested_password())
        if with_passwords
        else accounts
    ).drop("payload")
    reconciled = materialize(
        with_delivery_status(
            accounts, responses_for_batch(batch, responses), job, "row_order"
        )
    )
    failures = reconciled.where(F.col("delivery") == "failed").select(
        "row_order", "full_name", "username", "error"
    )
    ledger, _ = run_concurrently(
        batch.spark,
        lambda: append_to_ledger(
            ledger_dir, created_accounts(reconciled, with_passwords)
        ),
        lambda: batch.write("failures", failures),
    )
    return reconciled, ledger


def run_ledger_update(
    spark: SparkSession,
    batch: str,
    responses: Source,
    output: str,
    with_passwords: bool = False,
) -> DataFrame:
    """Append the created accounts of a provisioned `batch` to the ledger in `output`, and return the ledger.

    Supports both exact and fuzzy batches. Failed accounts are written to the batch's folder.
    """
    responses_df = load_table(spark, responses, "responses")
    _, ledger = reconcile_batch(
        OutputFolder(spark, batch),
        responses_df,
        OutputFolder(spark, output),
        with_passwords,
    )
    return ledger


def run_username_allocation(
    spark: SparkSession, roster: Source, existing_users: Source, output: str
) -> DataFrame:
    """Write and return an unused, unique username for each roster row with a name, regardless of its catchment."""
    roster_df = load_roster(spark, roster, FUZZY_ROSTER)
    blank_name_rows = roster_df.where(is_blank("full_name"))
    usernames, _ = OutputFolder(spark, output).write_all(
        usernames=unique_usernames(
            roster_df, load_snapshot(spark, existing_users, "existing_users")
        ),
        rejects=blank_name_rows.select(
            "row_order", *FUZZY_ROSTER.headers, F.lit("blank_name").alias("reason")
        ),
    )
    return usernames
