"""End-to-end onboarding for all districts: extract catchments, plan accounts and reconcile deliveries."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.plans.accounts.fuzzy import (
    is_planned,
    publish_plan,
    reconcile_batch,
    stage_fuzzy_plan,
)
from catchwork.plans.accounts.passwords import PasswordPolicy
from catchwork.plans.hierarchy.catchments import (
    read_extracts,
    run_catchment_extract,
    stored_extracts,
)
from catchwork.session import run_concurrently
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.rosters import FUZZY_ROSTER, load_roster
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

# Maps each progress column to the roster row state it counts.
_COUNTED_STATES = {
    "blank_names": "blank_name",
    "unmatched": "no_match",
    "created": "created",
    "failed": "failed",
    "pending": "pending",
}


def district_progress(
    catchments: DataFrame, plan: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count each district's catchments and its requested accounts by state."""
    dfs = (
        catchments.select("district"),
        plan.where(~is_planned()).select("district", F.col("outcome").alias("state")),
        deliveries.select("district", F.col("delivery").alias("state"), "unit_id"),
    )
    state = F.col("state")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("district")
        .agg(
            F.count_if(state.isNull()).alias("catchments"),
            F.count(state).alias("requested"),
            *(
                F.count_if(state == value).alias(column)
                for column, value in _COUNTED_STATES.items()
            ),
            F.count_distinct(F.when(state == "created", F.col("unit_id"))).alias(
                "staffed_catchments"
            ),
        )
    )


def run_district_onboarding(
    spark: SparkSession,
    roster: Source,
    org_units: Source,
    existing_users: Source,
    output: str,
    run_at: datetime,
    responses: Source | None = None,
    scorer: str = "edit",
    derive_passwords: bool = False,
    least_score: int = 0,
) -> DataFrame:
    """Extract, plan and reconcile for all districts, and return each district's progress.

    A rerun skips the extract and plan stages if they have completed, but always repeats reconciliation.
    """
    batch = OutputFolder(spark, output)
    roster_df = load_roster(spark, roster, FUZZY_ROSTER)
    users = load_snapshot(spark, existing_users, "existing_users")

    extract_folder = batch.folder("extract")
    if not (
        stored_extracts(extract_folder).exists() and extract_folder.has("problems")
    ):
        run_catchment_extract(spark, org_units, extract_folder.root)
    # The extracts are many small files, so materialize them to avoid rereading them in every step.
    catchments = materialize(read_extracts(extract_folder))

    password_policy = PasswordPolicy(run_at, derive_passwords)
    plan = stage_fuzzy_plan(
        batch,
        roster_df,
        lambda: catchments,
        users,
        password_policy,
        scorer,
        least_score=least_score,
    )

    delivery_log = load_table(spark, responses, "responses")
    (deliveries, _), _ = run_concurrently(
        spark,
        lambda: reconcile_batch(batch, delivery_log, batch),
        lambda: publish_plan(batch, plan),
    )
    return batch.write("progress", district_progress(catchments, plan, deliveries))
