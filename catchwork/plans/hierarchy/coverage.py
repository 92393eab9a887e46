"""Registration coverage and net demand across the organisation hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.names import facility_of
from catchwork.functions.nets import bale_columns, nets_for
from catchwork.functions.numbers import total
from catchwork.functions.text import strip
from catchwork.operators.keyed import first_by_name, join_lookup
from catchwork.operators.trees import build_ancestor_chains
from catchwork.plans.hierarchy.units import (
    CATCHMENT_LEVEL,
    find_units,
    flatten_units,
    units_by_name,
    with_parent_unit,
)
from catchwork.session import run_concurrently
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

_MEASURES = ["registrations", "households", "population", "nets"]


def registrations_per_name(registrations: DataFrame) -> DataFrame:
    """Count registrations per `org_unit_name`."""
    return registrations.groupBy("org_unit_name").agg(
        F.count("*").alias("registrations")
    )


def roll_up_demand(registrations: DataFrame, org_units: DataFrame) -> DataFrame:
    """Aggregate households, population and nets for each unit, including its descendants.

    Totals are pre-aggregated by unit name and then rolled up. This double-counts only households
    registered under multiple names, so just those few are propagated individually as a correction.
    """
    per_household = registrations.groupBy("org_unit_name", "household_id").agg(
        F.count("*").alias("registrations"),
        F.isnotnull("household_id").cast("bigint").alias("households"),
        total("members").alias("population"),
        F.sum(nets_for("members")).alias("nets"),
    )
    per_household, chains = run_concurrently(
        org_units.sparkSession,
        lambda: materialize(per_household),
        lambda: build_ancestor_chains(flatten_units(org_units)),
    )
    chains_by_name = (
        units_by_name(org_units, "org_unit_name")
        .join(chains, "unit_id")
        .select("org_unit_name", "chain")
    )

    def explode_ancestors(df: DataFrame) -> DataFrame:
        return (
            df.join(chains_by_name, "org_unit_name")
            .withColumn("unit_id", F.explode("chain.unit_id"))
            .drop("chain")
        )

    sum_exprs = [total(measure).alias(measure) for measure in _MEASURES]
    multi_unit_households = (
        per_household.dropna(subset="household_id")
        .groupBy("household_id")
        .count()
        .where(F.col("count") > 1)
    )
    corrections = (
        explode_ancestors(
            join_lookup(per_household, multi_unit_households, "household_id", "semi")
        )
        .groupBy("unit_id", "household_id")
        .agg((1 - F.count("*")).alias("households"))
    )
    totals = (
        explode_ancestors(per_household.groupBy("org_unit_name").agg(*sum_exprs))
        .unionByName(corrections, allowMissingColumns=True)
        .groupBy("unit_id")
        .agg(*sum_exprs)
    )
    units = org_units.select("unit_id", "unit_name", "unit_level")
    return (
        units.join(totals, "unit_id", "left")
        .fillna(0, _MEASURES)
        .withColumns(bale_columns())
    )


def run_need_rollup(
    spark: SparkSession, registrations: Source, org_units: Source, output_dir: str
) -> DataFrame:
    """Write and return the demand per unit. Also write the unit names that have no match in the hierarchy."""
    registrations_df = load_table(spark, registrations, "registrations")
    units_df = load_snapshot(spark, org_units, "org_units")
    unmatched_names = registrations_per_name(registrations_df).join(
        units_by_name(units_df, "org_unit_name"), "org_unit_name", "anti"
    )
    demand, _ = OutputFolder(spark, output_dir).write_all(
        need=roll_up_demand(registrations_df, units_df), unplaced=unmatched_names
    )
    return demand


def check_facility_names(registrations: DataFrame, org_units: DataFrame) -> DataFrame:
    """Check whether the facility parsed from each catchment name matches the catchment's parent unit."""
    units = first_by_name(
        with_parent_unit(org_units), "unit_name", "unit_id", "parent_unit_name"
    )
    units = units.withColumnsRenamed(
        {"unit_name": "org_unit_name", "parent_unit_name": "tree_facility"}
    )
    registration_counts = registrations_per_name(
        registrations.dropna(subset="org_unit_name")
    )
    verdict = (
        F.when(F.col("n_matches") == 0, "unknown_unit")
        .when(F.col("n_matches") > 1, "ambiguous")
        .when(F.isnull("tree_facility"), "no_parent")
        .when(F.col("facility") == strip("tree_facility"), "agrees")
        .otherwise("differs")
    )
    return (
        registration_counts.withColumn("facility", facility_of("org_unit_name"))
        .join(units, "org_unit_name", "left")
        .fillna(0, "n_matches")
        .select(
            "org_unit_name",
            "registrations",
            "facility",
            "n_matches",
            "unit_id",
            "tree_facility",
            verdict.alias("verdict"),
        )
    )


def user_unit_assignments(existing_users: DataFrame) -> DataFrame:
    """Return one row per `user_id` and distinct assigned `unit_id`."""
    return existing_users.select(
        "user_id",
        F.explode(F.array_distinct(F.array_compact("unit_ids"))).alias("unit_id"),
    )


def coverage_gaps(
    org_units: DataFrame, registrations: DataFrame, existing_users: DataFrame
) -> DataFrame:
    """Return catchment areas with no registrations or no user account."""
    registration_counts = registrations_per_name(registrations).withColumnRenamed(
        "org_unit_name", "unit_name"
    )
    account_counts = (
        user_unit_assignments(existing_users)
        .groupBy("unit_id")
        .agg(F.count("*").alias("accounts"))
    )
    no_registrations = F.col("registrations") == 0
    no_account = F.col("accounts") == 0
    gap = (
        F.when(no_registrations & no_account, "both")
        .when(no_registrations, "no_registrations")
        .otherwise("no_account")
    )
    return (
        join_lookup(
            find_units(org_units, unit_level=CATCHMENT_LEVEL),
            registration_counts,
            "unit_name",
        )
        .join(account_counts, "unit_id", "left")
        .fillna(0, ["registrations", "accounts"])
        .where(no_registrations | no_account)
        .select(
            "unit_id",
            "unit_name",
            "parent_id",
            "registrations",
            "accounts",
            gap.alias("gap"),
        )
    )
