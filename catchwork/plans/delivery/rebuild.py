"""Rebuild a single outbox of all outstanding requests after an interruption."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.operators.name_matching import ACCEPTED_SCORE
from catchwork.plans.accounts.exact import stage_exact_plan
from catchwork.plans.accounts.fuzzy import account_requests, stage_fuzzy_plan
from catchwork.plans.accounts.passwords import PasswordPolicy
from catchwork.plans.concepts.importing import concept_requests, plan_concepts
from catchwork.plans.delivery.outcomes import (
    REQUEST_KEY,
    responses_for_batch_id,
    request_key,
    request_outcomes,
)
from catchwork.plans.hierarchy.catchments import extract_catchments
from catchwork.plans.locations import sync
from catchwork.session import run_concurrently
from catchwork.sinks.outbox import (
    USER_EXACT,
    USER_FUZZY,
    to_outbox_requests,
    with_batch_id,
    write_outbox,
)
from catchwork.sinks.tables import OutputFolder, batch_digest
from catchwork.sources.concept_files import load_concept_lines
from catchwork.sources.rosters import EXACT_ROSTER, FUZZY_ROSTER, load_roster
from catchwork.sources.tables import read_tables, table_path


def unfinished_requests(
    request_dfs: Iterable[DataFrame], responses: DataFrame
) -> DataFrame:
    """Union the jobs' requests and return those not reported as created, with their `attempts` so far."""
    key = request_key(responses)
    outcomes = request_outcomes(responses, key).select(*key, "outcome", "attempts")
    return (
        reduce(DataFrame.unionByName, request_dfs)
        .join(outcomes, key, "left")
        .where(~F.col("outcome").eqNullSafe("created"))
        .fillna(0, "attempts")
        .select(*REQUEST_KEY, "request_id", "wave", "attempts", "payload", "batch_id")
    )


def run_outbox_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_at: datetime,
    derive_passwords: bool = False,
    scorer: str = "edit",
) -> DataFrame:
    """Overwrite the outbox with all outstanding account, location and concept requests, and return it.

    Account plans are stored in the `user_fuzzy` and `user_exact` subfolders. Existing plans are
    reused unchanged, so a retried request keeps the same username. Given the same tables and
    options, every request gets the batch ID that its original job assigned.
    """
    units, users, groups, locations, responses = read_tables(
        spark,
        data_dir,
        "org_units",
        "existing_users",
        "user_groups",
        "locations",
        "responses",
    )
    folder = OutputFolder(spark, output)
    password_policy = PasswordPolicy(run_at, derive_passwords)

    def rebuild_fuzzy_accounts() -> DataFrame:
        roster = load_roster(spark, table_path(data_dir, "roster_fuzzy"), FUZZY_ROSTER)
        batch = folder.folder(USER_FUZZY)
        inputs = (roster, lambda: extract_catchments(units), users, password_policy)
        plan = stage_fuzzy_plan(batch, *inputs, scorer, least_score=ACCEPTED_SCORE)
        return with_batch_id(account_requests(plan), batch.batch_id())

    def rebuild_exact_accounts() -> DataFrame:
        roster = load_roster(spark, table_path(data_dir, "roster_exact"), EXACT_ROSTER)
        batch = folder.folder(USER_EXACT)
        plan = stage_exact_plan(batch, roster, units, groups, users, password_policy)
        return with_batch_id(
            to_outbox_requests(plan, USER_EXACT, "row_order"), batch.batch_id()
        )

    def rebuild_locations() -> DataFrame:
        batch_id = sync.tree_batch_id(units)
        plan = sync.plan_locations(sync.build_unit_hierarchy(units), locations)
        return with_batch_id(
            sync.build_location_requests(
                sync.resume_locations(plan, responses_for_batch_id(batch_id, responses))
            ),
            batch_id,
        )

    def rebuild_concepts() -> DataFrame:
        lines = load_concept_lines(spark, table_path(data_dir, "concept_lines"))
        return with_batch_id(
            concept_requests(plan_concepts(lines)), batch_digest(lines)
        )

    request_dfs = run_concurrently(
        spark,
        rebuild_fuzzy_accounts,
        rebuild_exact_accounts,
        rebuild_locations,
        rebuild_concepts,
    )
    return write_outbox(folder, unfinished_requests(request_dfs, responses))
