"""Individual provisioning steps that run on a directory of tables, for tracing a roster row through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.clock import DEFAULT_RUN_AT
from catchwork.functions.names import name_columns
from catchwork.functions.text import is_blank, words
from catchwork.operators.keyed import repartition_by_key
from catchwork.operators.name_matching import (
    ACCEPTED_SCORE,
    NAME_KEY,
    SCORERS,
    find_acceptable_pairs,
)
from catchwork.plans.accounts import exact, fuzzy, matching, usernames
from catchwork.plans.accounts.passwords import PasswordPolicy
from catchwork.plans.delivery.outcomes import with_delivery_status
from catchwork.plans.hierarchy.catchments import extract_catchments
from catchwork.sinks.ledger import append_to_ledger
from catchwork.sinks.outbox import USER_FUZZY
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import read_table, read_tables

_DERIVED_PASSWORDS = PasswordPolicy(DEFAULT_RUN_AT, derive=True)


def _load_roster_and_catchments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    roster, org_units = read_tables(spark, data_dir, "roster_fuzzy", "org_units")
    return roster, extract_catchments(org_units)


def _planned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = fuzzy.match_roster(
        *_load_roster_and_catchments(spark, data_dir), floor=ACCEPTED_SCORE
    )
    plan = fuzzy.plan_fuzzy_accounts(
        matched, read_table(spark, data_dir, "existing_users"), _DERIVED_PASSWORDS
    )
    return plan.where(fuzzy.is_planned())


def name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank full name into a first name and a surname."""
    named_rows = read_table(spark, data_dir, "roster_fuzzy").where(
        ~is_blank("full_name")
    )
    return named_rows.select("row_order", "full_name").withColumns(
        name_columns(words("full_name"))
    )


def initial_password(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived initial password for each named row."""
    names = name_parts(spark, data_dir)
    return names.select("row_order", _DERIVED_PASSWORDS.column(names).alias("password"))


def username_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate usernames for each named row, numbered by preference."""
    return usernames.candidates(read_table(spark, data_dir, "roster_fuzzy"))


def username_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate username already exists."""
    return usernames.lookup_candidate_owners(
        *read_tables(spark, data_dir, "roster_fuzzy", "existing_users")
    )


def allocate_usernames_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign usernames for the exact roster, with the numeric suffix capped at '1'."""
    roster, users = read_tables(spark, data_dir, "roster_exact", "existing_users")
    return usernames.capped_usernames(exact.filter_named_rows(roster), users)


def score_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's roster/catchment name pairs accepted by either scorer, with both scores."""
    roster, catchments = _load_roster_and_catchments(spark, data_dir)
    names = (
        matching.with_match_keys(roster, F.col("district")).select(NAME_KEY).distinct()
    )
    choices = matching.distinct_choices(
        matching.candidate_units(catchments, F.col("district"))
    )
    edit_pairs, block_pairs = (
        find_acceptable_pairs(names, choices, scorer).drop("score")
        for scorer in SCORERS.values()
    )
    pairs = repartition_by_key(
        edit_pairs.union(block_pairs), *edit_pairs.columns
    ).distinct()
    scores = (
        scorer.pair(F.col("name"), F.col("choice")).alias(f"{name}_score")
        for name, scorer in SCORERS.items()
    )
    return pairs.select(F.col("scope").alias("district"), "name", "choice", *scores)


def attach_org_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit and facility for each roster row with an accepted match."""
    matched = matching.match_catchments(
        *_load_roster_and_catchments(spark, data_dir), floor=ACCEPTED_SCORE
    )
    return matched.where("accepted").select(
        "row_order", "unit_id", "unit_name", "facility"
    )


def user_payload_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request payload for each planned row of the district rosters."""
    return _planned_accounts(spark, data_dir).select("row_order", "payload")


def user_payload_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request payload for each named row of the exact roster."""
    tables = read_tables(
        spark, data_dir, "roster_exact", "org_units", "user_groups", "existing_users"
    )
    return exact.plan_exact_accounts(*tables, _DERIVED_PASSWORDS).select(
        "row_order", "payload"
    )


def created_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned accounts that the delivery log reports as created."""
    responses = read_table(spark, data_dir, "responses")
    return fuzzy.created_accounts(
        with_delivery_status(
            _planned_accounts(spark, data_dir), responses, USER_FUZZY, "row_order"
        )
    )


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the created accounts to a new ledger and read it back."""
    return append_to_ledger(
        OutputFolder.scratch(spark, "ledger"), created_users(spark, data_dir)
    )
