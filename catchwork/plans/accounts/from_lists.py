"""Provision accounts using catchment lists corrected by district offices instead of the org unit hierarchy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.plans.accounts.fuzzy import (
    PLAN,
    is_planned,
    publish_plan,
    stage_fuzzy_plan,
)
from catchwork.plans.accounts.passwords import PasswordPolicy
from catchwork.session import run_concurrently
from catchwork.sinks.catchment_lists import read_catchment_lists
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.rosters import FUZZY_ROSTER, load_roster
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source


def list_usage(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each list record's number of planned `accounts` and their earliest roster row as `first_row`.

    If a list has duplicates of a unit ID and name, the accounts go to the first record, which wins the tie-break.
    """
    unit_key = F.struct("unit_id", "unit_name").alias("unit")
    aggregates = F.count("*").alias("accounts"), F.min("row_order").alias("first_row")
    account_counts = (
        plan.where(is_planned()).groupBy("district", unit_key).agg(*aggregates)
    )
    first_positions = records.groupBy("district", unit_key).agg(
        F.min("position").alias("position")
    )
    usage = first_positions.join(account_counts, ["district", "unit"]).drop("unit")
    return records.join(usage, ["district", "position"], "left").fillna(0, "accounts")


def _require_same_records(batch: OutputFolder, records: DataFrame) -> None:
    """Validate that any stored plan was built from the same list records, since reruns reuse it."""
    lists_dir = batch.folder("_lists")
    if batch.has(PLAN) and lists_dir.batch_id() is None:
        raise ValueError(
            f"{batch.root} holds a plan that was made from the tree; give each run its own output folder"
        )
    lists_dir.claim(records)


def run_list_provisioning(
    spark: SparkSession,
    roster: Source,
    catchment_lists: str,
    existing_users: Source,
    output: str,
    run_at: datetime,
    scorer: str = "edit",
    derive_passwords: bool = False,
    least_score: int = 0,
) -> DataFrame:
    """Generate account requests by matching rosters to district CSV lists, and return account counts per record.

    Ties go to the earlier record. Records without an ID are excluded from matching and reported in `list_problems`.
    Each output folder holds one batch, so use a new folder after editing the lists.
    """
    batch = OutputFolder(spark, output)
    records = read_catchment_lists(spark, catchment_lists)
    roster_df = load_roster(spark, roster, FUZZY_ROSTER)
    users = load_snapshot(spark, existing_users, "existing_users")
    _require_same_records(batch, records)
    candidates = records.dropna(subset="unit_id").withColumnRenamed(
        "position", "row_order"
    )
    password_policy = PasswordPolicy(run_at, derive_passwords)
    plan = stage_fuzzy_plan(
        batch,
        roster_df,
        lambda: candidates,
        users,
        password_policy,
        scorer,
        least_score=least_score,
    )
    usage, *_ = run_concurrently(
        spark,
        lambda: batch.write("list_usage", list_usage(records, plan)),
        lambda: batch.write(
            "list_problems",
            records.where(F.isnull("unit_id")).withColumn("problem", F.lit("no_id")),
        ),
        lambda: publish_plan(batch, plan),
    )
    return usage
