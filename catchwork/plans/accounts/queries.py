"""Account jobs that run on a directory of tables. All output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.functions.clock import DEFAULT_RUN_AT
from catchwork.operators.name_matching import ACCEPTED_SCORE, BLOCKS, EDIT, Scorer
from catchwork.plans.accounts import (
    access,
    exact,
    follow_up,
    from_lists,
    fuzzy,
    matching,
    onboarding,
    roster_checks,
    usernames,
)
from catchwork.plans.accounts.passwords import PasswordPolicy
from catchwork.plans.hierarchy.catchments import extract_catchments, run_catchment_list
from catchwork.session import run_concurrently
from catchwork.sources.tables import read_table, read_tables
from catchwork.storage import scratch_folder

# Default options for queries that do not report the scores of rejected rows.
_PROVISIONING_DEFAULTS = {"derive_passwords": True, "least_score": ACCEPTED_SCORE}


def _provision(
    spark: SparkSession, data_dir: str, batch_dir: str, **options: int
) -> DataFrame:
    tables = read_tables(spark, data_dir, "roster_fuzzy", "org_units", "existing_users")
    return fuzzy.run_fuzzy_provisioning(
        spark, *tables, batch_dir, DEFAULT_RUN_AT, **_PROVISIONING_DEFAULTS | options
    )


def _provision_exact(spark: SparkSession, data_dir: str, batch_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "roster_exact", "org_units", "user_groups", "existing_users"
    )
    return exact.run_exact_provisioning(
        spark, *tables, batch_dir, DEFAULT_RUN_AT, derive_passwords=True
    )


def _best_matches(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    roster, org_units = read_tables(spark, data_dir, "roster_fuzzy", "org_units")
    matched = matching.match_catchments(roster, extract_catchments(org_units), scorer)
    return matched.select(
        "row_order", "unit_id", "unit_name", "score", "n_tied", "accepted"
    )


def provision_users_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account requests from the district rosters of full names and manually entered catchments."""
    return _provision(
        spark, data_dir, scratch_folder(spark, "fuzzy-accounts"), least_score=0
    )


def created_users_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the district rosters' accounts, reconcile them with the delivery log and return the ledger."""
    batch_dir = scratch_folder(spark, "fuzzy-accounts")
    _provision(spark, data_dir, batch_dir)
    responses = read_table(spark, data_dir, "responses")
    return fuzzy.run_ledger_update(
        spark, batch_dir, responses, scratch_folder(spark, "ledger")
    )


def provision_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account requests from the roster of split names and exact unit and group names."""
    return _provision_exact(spark, data_dir, scratch_folder(spark, "exact-accounts"))


def reconcile_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery status (created, failed or pending) of each account in the exact roster."""
    batch_dir = scratch_folder(spark, "exact-accounts")
    _provision_exact(spark, data_dir, batch_dir)
    return follow_up.run_account_reconciliation(
        spark, batch_dir, read_table(spark, data_dir, "responses"), batch_dir
    )


def ledger_handout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the district rosters' created accounts and passwords to the CSV handout and read it back."""
    batch_dir = scratch_folder(spark, "fuzzy-accounts")
    _provision(spark, data_dir, batch_dir)
    responses = read_table(spark, data_dir, "responses")
    return follow_up.run_ledger_handout(
        spark,
        batch_dir,
        responses,
        scratch_folder(spark, "ledger"),
        with_passwords=True,
    )


def catchment_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan accounts from the districts' CSV catchment lists and return each list record with its accounts."""
    roster, org_units, users = read_tables(
        spark, data_dir, "roster_fuzzy", "org_units", "existing_users"
    )
    lists_dir = scratch_folder(spark, "catchment-lists")
    batch_dir = scratch_folder(spark, "fuzzy-accounts")
    run_catchment_list(spark, org_units, lists_dir)
    return from_lists.run_list_provisioning(
        spark,
        roster,
        lists_dir,
        users,
        batch_dir,
        DEFAULT_RUN_AT,
        **_PROVISIONING_DEFAULTS,
    )


def district_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's progress after extracting, planning and reconciling."""
    *tables, responses = read_tables(
        spark, data_dir, "roster_fuzzy", "org_units", "existing_users", "responses"
    )
    batch_dir = scratch_folder(spark, "onboarding")
    return onboarding.run_district_onboarding(
        spark, *tables, batch_dir, DEFAULT_RUN_AT, responses, **_PROVISIONING_DEFAULTS
    )


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best match for each roster catchment name within its district, using the edit score."""
    return _best_matches(spark, data_dir, EDIT)


def fuzzy_match_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best match for each roster catchment name within its district, using the block score."""
    return _best_matches(spark, data_dir, BLOCKS)


def fuzzy_match_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three catchments for each roster row with a rejected or tied match."""
    roster, org_units = read_tables(spark, data_dir, "roster_fuzzy", "org_units")
    return matching.shortlist_catchments(roster, extract_catchments(org_units))


def fuzzy_match_nationwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best acceptable nationwide match for each roster catchment name."""
    matched = matching.match_nationwide(
        *read_tables(spark, data_dir, "roster_fuzzy", "org_units")
    )
    return matched.select("row_order", "unit_id", "score")


def unplaced_unit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely catchment for each household registration unit name missing from the hierarchy."""
    return matching.match_unknown_unit_names(
        *read_tables(spark, data_dir, "registrations", "org_units")
    )


def allocate_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a readable, available and unique username to every requested account."""
    tables = read_tables(spark, data_dir, "roster_fuzzy", "existing_users")
    return fuzzy.run_username_allocation(
        spark, *tables, scratch_folder(spark, "usernames")
    )


def username_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which candidate usernames already exist or are shared by multiple roster rows."""
    return usernames.check_availability(
        *read_tables(spark, data_dir, "roster_fuzzy", "existing_users")
    )


def roster_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both rosters and return the problems found in each row."""
    tables = read_tables(
        spark, data_dir, "roster_fuzzy", "roster_exact", "org_units", "user_groups"
    )
    return roster_checks.run_roster_validation(
        spark, *tables, scratch_folder(spark, "roster-problems")
    )


def roster_path_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who would get the wrong unit from a lookup by leaf unit name alone."""
    return roster_checks.resolve_paths(
        *read_tables(spark, data_dir, "roster_exact", "org_units")
    )


def roster_repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag people on the exact roster who already have an account or are listed more than once."""
    tables = read_tables(spark, data_dir, "roster_exact", "org_units", "existing_users")
    return roster_checks.find_duplicate_requests(*tables)


def cross_roster_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames that both the fuzzy and exact plans would request."""
    fuzzy_roster, exact_roster = read_tables(
        spark, data_dir, "roster_fuzzy", "roster_exact"
    )
    units, groups, users = read_tables(
        spark, data_dir, "org_units", "user_groups", "existing_users"
    )
    password_policy = PasswordPolicy(DEFAULT_RUN_AT)
    matched = fuzzy.match_roster(
        fuzzy_roster, extract_catchments(units), floor=ACCEPTED_SCORE
    )
    plans = run_concurrently(
        spark,
        lambda: fuzzy.plan_fuzzy_accounts(matched, users, password_policy),
        lambda: exact.plan_exact_accounts(
            exact_roster, units, groups, users, password_policy
        ),
    )
    return roster_checks.find_username_conflicts(*plans)


def org_unit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child catchments of each facility named in the exact roster."""
    return roster_checks.catchments_of_facilities(
        *read_tables(spark, data_dir, "roster_exact", "org_units")
    )


def worker_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each worker's account and the registrations made outside its catchments."""
    return access.audit_workers(
        *read_tables(spark, data_dir, "registrations", "existing_users", "org_units")
    )


def user_access_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the organisation hierarchy each account can access."""
    return access.access_scopes(
        *read_tables(spark, data_dir, "existing_users", "org_units")
    )
