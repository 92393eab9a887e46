"""Roster validation checks that run before any account is requested."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.numbers import total
from catchwork.functions.text import fold, is_blank
from catchwork.operators.columns import true_condition_names
from catchwork.operators.keyed import keep_first, join_lookup
from catchwork.operators.trees import build_ancestor_chains
from catchwork.plans.accounts.exact import is_name_missing, with_unit_and_group
from catchwork.plans.hierarchy.catchments import district_roots
from catchwork.plans.hierarchy.units import (
    CATCHMENT_LEVEL,
    FACILITY_LEVEL,
    find_units,
    flatten_units,
    units_by_name,
)
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.rosters import EXACT_ROSTER, FUZZY_ROSTER, load_roster
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source
from catchwork.storage import materialize

EMAIL_PATTERN = r"(?U)\A[^@\s]++@[^@\s]++\z"
UPPER_LEVELS = ("level_1", "level_2", "level_3", "level_4")


def _with_first_duplicate_row(roster: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `first_row` to rows that have duplicates; the struct key makes the join null-safe."""
    keyed_roster = roster.withColumn("form", F.struct(*columns))
    key_counts = keyed_roster.groupBy("form").agg(
        F.min("row_order").alias("first_row"), F.count("*").alias("copies")
    )
    return join_lookup(keyed_roster, key_counts.where(F.col("copies") > 1), "form")


def _build_problem_rows(
    df: DataFrame, roster_type: str, roster_checks: dict[str, Column]
) -> DataFrame:
    common_checks = {
        "no_role": is_blank("role_id"),
        "bad_email": ~F.col("email").rlike(EMAIL_PATTERN),
        "repeated": F.col("first_row") < F.col("row_order"),
    }
    problem = F.explode(true_condition_names(roster_checks | common_checks))
    return df.select(
        F.lit(roster_type).alias("roster"), "row_order", problem.alias("problem")
    )


def fuzzy_roster_problems(
    roster: DataFrame, org_units: DataFrame, user_groups: DataFrame
) -> DataFrame:
    """Validate a district roster and return one row per problem found."""
    enriched = join_lookup(
        _with_first_duplicate_row(roster, FUZZY_ROSTER.headers),
        district_roots(org_units),
        "district",
    )
    checks = {
        "blank_name": is_blank("full_name"),
        "blank_unit": is_blank("org_unit_name"),
        "unknown_district": F.isnull("root_id"),
        "unknown_group": F.isnotnull("group_id") & F.isnull("group_name"),
    }
    return _build_problem_rows(
        enriched.join(user_groups.select("group_id", "group_name"), "group_id", "left"),
        "fuzzy",
        checks,
    )


def exact_roster_problems(
    roster: DataFrame, org_units: DataFrame, user_groups: DataFrame
) -> DataFrame:
    """Validate an exact roster and return one row per problem found."""
    enriched = with_unit_and_group(
        _with_first_duplicate_row(roster, EXACT_ROSTER.headers), org_units, user_groups
    )
    checks = {
        "blank_name": is_name_missing(),
        "blank_unit": is_blank("level_5"),
        "unknown_unit": ~is_blank("level_5") & (F.col("n_matches") == 0),
        "unknown_group": F.isnotnull("group_name") & F.isnull("group_id"),
    }
    return _build_problem_rows(enriched, "exact", checks)


def run_roster_validation(
    spark: SparkSession,
    fuzzy_roster: Source,
    exact_roster: Source,
    org_units: Source,
    user_groups: Source,
    output: str,
) -> DataFrame:
    """Validate both roster types, then write and return the problems found."""
    snapshots = load_snapshot(spark, org_units, "org_units"), load_snapshot(
        spark, user_groups, "user_groups"
    )
    fuzzy_problems = fuzzy_roster_problems(
        load_roster(spark, fuzzy_roster, FUZZY_ROSTER), *snapshots
    )
    exact_problems = exact_roster_problems(
        load_roster(spark, exact_roster, EXACT_ROSTER), *snapshots
    )
    return OutputFolder(spark, output).write(
        "problems", fuzzy_problems.unionByName(exact_problems)
    )


def resolve_paths(roster: DataFrame, org_units: DataFrame) -> DataFrame:
    """Resolve each row's full path to a unit and compare it with a lookup by leaf name alone.

    Many paths and many units can share a leaf name. To limit join fan-out, each path is joined on its
    leaf name and its least frequent ancestor name, then filtered on its remaining ancestor names.
    """
    path_key = ["level_5", "wanted"]
    paths = roster.select(
        "row_order", "level_5", F.array_compact(F.array(*UPPER_LEVELS)).alias("wanted")
    )
    unit = F.get("chain", 0)
    chain_names = F.col("chain.unit_name")
    units = build_ancestor_chains(
        flatten_units(org_units), "unit_name", "row_order"
    ).select(
        unit["unit_name"].alias("level_5"),
        F.struct(unit["row_order"].alias("row_order"), "unit_id").alias("unit"),
        F.array_distinct(F.slice(chain_names, 2, F.size(chain_names))).alias("above"),
    )
    candidates = join_lookup(
        units, roster.select("level_5").distinct(), "level_5", "semi"
    )
    lineages = materialize(
        candidates.groupBy("level_5", "above").agg(
            F.count("*").alias("units"), F.min("unit").alias("unit")
        )
    )

    blocking_key = ["level_5", "anchor"]
    unit_ancestors = lineages.withColumn("anchor", F.explode("above"))
    path_ancestors = (
        paths.select(path_key).distinct().withColumn("anchor", F.explode("wanted"))
    )
    ancestor_counts = join_lookup(
        path_ancestors, unit_ancestors.groupBy(blocking_key).count(), blocking_key
    )
    rarest_ancestors = keep_first(ancestor_counts, path_key, ["count", "anchor"])
    path_matches = (
        rarest_ancestors.join(unit_ancestors, blocking_key)
        .where(F.size(F.array_except("wanted", "above")) == 0)
        .groupBy(path_key)
        .agg(
            F.sum("units").alias("n_fitting"), F.min("unit")["unit_id"].alias("unit_id")
        )
    )
    name_matches = lineages.groupBy("level_5").agg(
        total("units").alias("n_named"), F.min("unit")["unit_id"].alias("first_hit_id")
    )

    has_no_ancestors = F.size("wanted") == 0
    verdict = (
        F.when(F.isnull("first_hit_id"), "unknown")
        .when(F.isnull("unit_id"), "path_mismatch")
        .when(F.col("unit_id") == F.col("first_hit_id"), "same")
        .otherwise("corrected")
    )
    return (
        join_lookup(join_lookup(paths, name_matches, "level_5"), path_matches, path_key)
        .withColumn(
            "n_fitting",
            F.when(has_no_ancestors, F.col("n_named")).otherwise(F.col("n_fitting")),
        )
        .withColumn(
            "unit_id",
            F.when(has_no_ancestors, F.col("first_hit_id")).otherwise(F.col("unit_id")),
        )
        .fillna(0, ["n_named", "n_fitting"])
        .select(
            "row_order",
            "n_named",
            "n_fitting",
            "first_hit_id",
            "unit_id",
            verdict.alias("verdict"),
        )
    )


def _person_key() -> Column:
    """Build the composite key that identifies a person: normalised name and unit ID."""
    return F.struct(
        fold("first_name").alias("first_name"),
        fold("surname").alias("surname"),
        "unit_id",
    )


def find_username_conflicts(fuzzy_plan: DataFrame, exact_plan: DataFrame) -> DataFrame:
    """Return the usernames requested by both plans; whichever request is sent later will be rejected.

    Rejection is correct when `same_person` is true; otherwise, replan the account after the other batch is delivered.
    """
    fuzzy_requests = fuzzy_plan.select(
        "username", F.col("row_order").alias("fuzzy_row"), _person_key().alias("holder")
    )
    return exact_plan.join(fuzzy_requests, "username").select(
        F.col("row_order").alias("exact_row"),
        "fuzzy_row",
        "username",
        (_person_key() == F.col("holder")).alias("same_person"),
    )


def find_duplicate_requests(
    roster: DataFrame, org_units: DataFrame, existing_users: DataFrame
) -> DataFrame:
    """Flag rows whose person already has an account or appears earlier in the roster."""
    person_key = _person_key()
    keyed_roster = join_lookup(
        roster, units_by_name(org_units, "level_5"), "level_5"
    ).select(
        "row_order",
        F.when(~is_name_missing() & F.isnotnull("unit_id"), person_key).alias("person"),
    )
    accounts = existing_users.withColumn("unit_id", F.explode("unit_ids")).select(
        person_key.alias("person"), "user_id"
    )
    person_lookup = (
        keyed_roster.unionByName(accounts, allowMissingColumns=True)
        .groupBy("person")
        .agg(F.min("row_order").alias("first_row"), F.min("user_id").alias("user_id"))
        .dropna(subset="first_row")
    )
    verdict = (
        F.when(F.isnull("person"), "unchecked")
        .when(F.isnotnull("user_id"), "has_account")
        .when(F.col("first_row") != F.col("row_order"), "repeat")
        .otherwise("new")
    )
    return join_lookup(keyed_roster, person_lookup, "person").select(
        "row_order", verdict.alias("verdict"), "first_row", "user_id"
    )


def catchments_of_facilities(roster: DataFrame, org_units: DataFrame) -> DataFrame:
    """Return the child catchments of each facility named in the roster."""
    request_counts = (
        roster.dropna(subset="level_4")
        .groupBy(F.col("level_4").alias("requested_name"))
        .agg(F.count("*").alias("requests"))
    )
    facilities = (
        find_units(org_units, unit_level=FACILITY_LEVEL)
        .select("unit_id", "unit_name")
        .toDF("parent_id", "requested_name")
    )
    catchments = find_units(org_units, unit_level=CATCHMENT_LEVEL).join(
        facilities, "parent_id"
    )
    # Use inner and anti joins: an outer join could not split a skewed name's catchments across tasks.
    matched = join_lookup(catchments, request_counts, "requested_name", "inner")
    unmatched = request_counts.join(
        catchments.select("requested_name").distinct(), "requested_name", "anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "requested_name", "unit_id", "unit_name", "parent_id", "parent_name", "requests"
    )
