"""Provision accounts from a roster with separate name columns and exact unit and group names.

Users are retained even when their unit or group lookup finds no match.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.payloads import FULL_ACCESS, build_user_payload
from catchwork.functions.text import is_blank, strip
from catchwork.operators.columns import true_condition_names
from catchwork.operators.keyed import first_by_name, join_lookup
from catchwork.plans.accounts.fuzzy import PLAN
from catchwork.plans.accounts.passwords import (
    PasswordPolicy,
    is_password_missing,
    write_warnings,
)
from catchwork.plans.accounts.usernames import capped_usernames
from catchwork.plans.hierarchy.units import flatten_units
from catchwork.session import run_concurrently
from catchwork.sinks.outbox import USER_EXACT, to_outbox_requests, write_outbox
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.rosters import EXACT_ROSTER, load_roster
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source

_ACCOUNT_COLUMNS = (
    "row_order",
    "first_name",
    "surname",
    "username",
    "conflict",
    "unit_id",
    "n_matches",
    "group_id",
    "payload",
)


def is_name_missing() -> Column:
    """True if the first name or the surname is blank."""
    return is_blank("first_name") | is_blank("surname")


def filter_named_rows(roster: DataFrame) -> DataFrame:
    """Keep rows that have both a first name and a surname, and strip both columns."""
    return roster.where(~is_name_missing()).withColumns(
        {name: strip(name) for name in ("first_name", "surname")}
    )


def with_unit_and_group(
    roster: DataFrame, org_units: DataFrame, user_groups: DataFrame
) -> DataFrame:
    """Add the first unit matching `level_5`, its `facility` and `n_matches`, and the first matching group ID."""
    units = first_by_name(
        flatten_units(org_units), "unit_name", "unit_id", "parent_name"
    )
    units = units.withColumnsRenamed(
        {"unit_name": "level_5", "parent_name": "facility"}
    )
    groups = first_by_name(user_groups, "group_name", "group_id").drop("n_matches")
    with_unit = join_lookup(roster, units, "level_5").fillna(0, "n_matches")
    return join_lookup(with_unit, groups, "group_name")


def plan_exact_accounts(
    roster: DataFrame,
    org_units: DataFrame,
    user_groups: DataFrame,
    existing_users: DataFrame,
    password_policy: PasswordPolicy,
) -> DataFrame:
    """Return each roster row that has both names, with its username, unit, group and request payload."""
    named_rows = filter_named_rows(roster)
    ledger_cols = {
        "full_name": F.concat_ws(" ", "first_name", "surname"),
        "unit_name": F.when(F.isnotnull("unit_id"), F.col("level_5")),
    }
    return (
        with_unit_and_group(named_rows, org_units, user_groups)
        .join(capped_usernames(named_rows, existing_users), "row_order")
        .withColumn(
            "payload", build_user_payload(password_policy.column(roster), FULL_ACCESS)
        )
        .withColumns(ledger_cols)
        .select(
            *_ACCOUNT_COLUMNS,
            "level_5",
            "group_name",
            "email",
            "phone",
            "facility",
            *ledger_cols,
        )
    )


def plan_warnings(plan: DataFrame) -> DataFrame:
    """Return one row per planned account and problem: a missing unit, group or password, or a username conflict."""
    checks = {
        "unknown_unit": F.isnull("unit_id"),
        "unknown_group": F.isnotnull("group_name") & F.isnull("group_id"),
        "username_taken": F.col("conflict"),
        "no_password": is_password_missing(),
    }
    problem = F.explode(true_condition_names(checks))
    return plan.select(
        "row_order", problem.alias("problem"), "username", "level_5", "group_name"
    )


def stage_exact_plan(
    batch: OutputFolder,
    roster: DataFrame,
    org_units: DataFrame,
    user_groups: DataFrame,
    existing_users: DataFrame,
    password_policy: PasswordPolicy,
) -> DataFrame:
    """Return the batch's stored plan, building it first if no previous run completed it."""
    batch.claim(roster, passwords=password_policy.rule)
    return batch.stage(
        PLAN,
        lambda: plan_exact_accounts(
            roster, org_units, user_groups, existing_users, password_policy
        ),
    )


def run_exact_provisioning(
    spark: SparkSession,
    roster: Source,
    org_units: Source,
    user_groups: Source,
    existing_users: Source,
    output: str,
    run_at: datetime,
    derive_passwords: bool = False,
) -> DataFrame:
    """Generate account requests from a roster of exact names and return the planned accounts.

    Each output folder holds one batch, and reruns reuse its stored plan.
    """
    roster_df = load_roster(spark, roster, EXACT_ROSTER)
    batch = OutputFolder(spark, output)
    plan = stage_exact_plan(
        batch,
        roster_df,
        load_snapshot(spark, org_units, "org_units"),
        load_snapshot(spark, user_groups, "user_groups"),
        load_snapshot(spark, existing_users, "existing_users"),
        PasswordPolicy(run_at, derive_passwords),
    )
    rejects = roster_df.where(is_name_missing()).select(
        "row_order", *EXACT_ROSTER.headers, F.lit("blank_name").alias("reason")
    )
    run_concurrently(
        spark,
        lambda: batch.write("rejects", rejects),
        lambda: write_warnings(batch, plan_warnings(plan)),
        lambda: write_outbox(batch, to_outbox_requests(plan, USER_EXACT, "row_order")),
    )
    return plan.select(*_ACCOUNT_COLUMNS)
