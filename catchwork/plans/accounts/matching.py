"""Fuzzy matching of manually entered names to catchment areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.nets import nets_for
from catchwork.functions.text import match_text
from catchwork.operators.keyed import keep_first, join_lookup, top_n_per_group
from catchwork.operators.name_matching import (
    ACCEPTED_SCORE,
    EDIT,
    NAME_KEY,
    Scorer,
    find_accepted_choices,
    find_best_choices,
    find_top_pairs,
)
from catchwork.plans.hierarchy.units import CATCHMENT_LEVEL, find_units, units_by_name
from catchwork.storage import materialize

CHOICE_KEY = ["scope", "choice"]
_UNIT_ORDER = ["rank", "unit_id"]


def with_match_keys(roster: DataFrame, scope: Column) -> DataFrame:
    """Add the match keys to the roster: the search `scope` and the normalised `name`."""
    return roster.withColumns({"scope": scope, "name": match_text("org_unit_name")})


def candidate_units(catchments: DataFrame, scope: Column) -> DataFrame:
    """Return catchments as match candidates, with their `scope`, normalised name (`choice`) and `facility`."""
    return catchments.select(
        scope.alias("scope"),
        match_text("unit_name").alias("choice"),
        F.col("row_order").alias("rank"),
        "unit_id",
        "unit_name",
        F.col("parent_name").alias("facility"),
    )


def distinct_choices(units: DataFrame) -> DataFrame:
    """Deduplicate candidates by scope and normalised name, keeping the first and the group size as `copies`."""
    return materialize(keep_first(units, CHOICE_KEY, _UNIT_ORDER, copies=F.count("*")))


def match_catchments(
    roster: DataFrame, catchments: DataFrame, scorer: Scorer = EDIT, floor: int = 0
) -> DataFrame:
    """Match each roster row to the best catchment in its district, adding `score`, `n_tied` and `accepted`.

    A row whose best score is below `floor` is left unmatched, which avoids a full scan of its district.
    """
    keyed_roster = with_match_keys(roster, F.col("district"))
    choices = distinct_choices(candidate_units(catchments, F.col("district")))
    best_matches = find_best_choices(
        keyed_roster.select(NAME_KEY).distinct(), choices, scorer, floor
    ).join(choices, CHOICE_KEY)
    return keyed_roster.join(best_matches, NAME_KEY, "left").select(
        *roster.columns,
        "unit_id",
        "unit_name",
        "facility",
        "score",
        F.coalesce("n_tied", F.lit(0)).alias("n_tied"),
        F.coalesce(F.col("score") >= ACCEPTED_SCORE, F.lit(False)).alias("accepted"),
    )


def shortlist_catchments(
    roster: DataFrame, catchments: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` catchments for each roster row with a rejected or tied match, for manual review."""
    keyed_roster = with_match_keys(roster, F.col("district"))
    units = materialize(candidate_units(catchments, F.col("district")))
    choices = distinct_choices(units)
    reason = F.when(F.col("score") < ACCEPTED_SCORE, "low_score").when(
        F.col("n_tied") > 1, "tie"
    )
    best_matches = find_best_choices(keyed_roster.select(NAME_KEY).distinct(), choices)
    to_review = materialize(
        best_matches.select(*NAME_KEY, reason.alias("reason")).dropna()
    )

    top_pairs = find_top_pairs(to_review, choices, places=top_n).drop("rank")
    top_units = top_n_per_group(units, CHOICE_KEY, _UNIT_ORDER, top_n).drop("place")
    candidates = join_lookup(top_pairs, top_units, CHOICE_KEY, "inner")
    shortlists = top_n_per_group(
        candidates, NAME_KEY, [F.desc("score"), *_UNIT_ORDER], top_n
    ).join(to_review, NAME_KEY)
    return join_lookup(keyed_roster, shortlists, NAME_KEY, "inner").select(
        "row_order", "place", "reason", "unit_id", "unit_name", "facility", "score"
    )


def match_nationwide(df: DataFrame, org_units: DataFrame) -> DataFrame:
    """Add the best nationwide catchment match for each `org_unit_name`, or nulls if none is acceptable."""
    global_scope = F.lit("")
    keyed_df = with_match_keys(df, global_scope)
    choices = distinct_choices(
        candidate_units(find_units(org_units, unit_level=CATCHMENT_LEVEL), global_scope)
    )
    matches = find_accepted_choices(keyed_df.select(NAME_KEY).distinct(), choices).join(
        choices, CHOICE_KEY
    )
    return keyed_df.join(matches.drop("scope"), "name", "left").select(
        *df.columns, "unit_id", "unit_name", "score"
    )


def match_unknown_unit_names(
    registrations: DataFrame, org_units: DataFrame
) -> DataFrame:
    """Match registered unit names missing from the hierarchy to catchments, with registration and net totals."""
    grouped = registrations.dropna(subset="org_unit_name").groupBy("org_unit_name")
    name_totals = grouped.agg(
        F.count("*").alias("registrations"), F.sum(nets_for("members")).alias("nets")
    )
    unknown_names = name_totals.join(
        units_by_name(org_units, "org_unit_name"), "org_unit_name", "anti"
    )
    return match_nationwide(materialize(unknown_names), org_units)
