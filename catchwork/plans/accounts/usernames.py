"""Batch username allocation for a roster, without querying the target system for each name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwork.functions.names import capped_username_candidates, username_candidates
from catchwork.functions.text import is_blank, words
from catchwork.operators.columns import with_columns_evaluated_once
from catchwork.operators.keyed import keep_first, join_lookup
from catchwork.operators.ordering import add_row_numbers, add_running_totals
from catchwork.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_CHOICES = 3
_DIGITS = "0123456789"
# Longer numeric suffixes exceed any number that a roster could need.
_MAX_DIGITS = 18


def generate_username_choices(roster: DataFrame) -> DataFrame:
    """Return `row_order` and the candidate usernames (`choices`) for every row that has a name."""
    named_rows = with_columns_evaluated_once(
        roster.where(~is_blank("full_name")), words=words(F.lower("full_name"))
    )
    return named_rows.select(
        "row_order", username_candidates(F.col("words")).alias("choices")
    )


def candidates(roster: DataFrame) -> DataFrame:
    """Explode each row's username choices into one row per `candidate`, with a 1-based `choice_no`."""
    exploded = generate_username_choices(roster).select(
        "row_order", F.posexplode("choices").alias("choice_no", "candidate")
    )
    return exploded.withColumn("choice_no", F.col("choice_no") + 1)


def lookup_candidate_owners(roster: DataFrame, existing_users: DataFrame) -> DataFrame:
    """Return the `candidates` with a `taken` flag and the existing owner's user ID, if any."""
    owners = existing_users.groupBy(F.col("username").alias("candidate")).agg(
        F.min("user_id").alias("holder_id")
    )
    return join_lookup(candidates(roster), owners, "candidate").select(
        "row_order",
        "choice_no",
        "candidate",
        F.isnotnull("holder_id").alias("taken"),
        "holder_id",
    )


def check_availability(roster: DataFrame, existing_users: DataFrame) -> DataFrame:
    """Extend `lookup_candidate_owners` with the number of roster rows that share each candidate."""
    row_candidates = generate_username_choices(roster).select(
        F.explode(F.array_distinct("choices")).alias("candidate")
    )
    candidate_owners = lookup_candidate_owners(roster, existing_users)
    candidate_counts = row_candidates.groupBy("candidate").agg(
        F.count("*").alias("wanted_by")
    )
    return join_lookup(candidate_owners, candidate_counts, "candidate").select(
        *candidate_owners.columns, "wanted_by"
    )


def unique_usernames(roster: DataFrame, existing_users: DataFrame) -> DataFrame:
    """Extend `assign_usernames` with each row's `first_choice`."""
    first_choices = generate_username_choices(roster).select(
        "row_order", F.get("choices", 0).alias("first_choice")
    )
    return first_choices.join(assign_usernames(roster, existing_users), "row_order")


def assign_usernames(roster: DataFrame, existing_users: DataFrame) -> DataFrame:
    """Assign an available, unique `username` to every row that has a name, keyed by `row_order`.

    All rows try their first choice, then unassigned rows try their second, and so on; conflicts are
    resolved by lowest `row_order`. Remaining rows get their last choice with the smallest unused numeric suffix.
    """
    row_choices = generate_username_choices(roster)
    # An existing username can only conflict if it matches a candidate once trailing digits are stripped.
    roots = row_choices.select(F.explode("choices").alias("wish")).select(
        F.rtrim("wish", F.lit(_DIGITS)).alias("root")
    )
    keyed_users = existing_users.withColumn("root", F.rtrim("username", F.lit(_DIGITS)))
    potential_conflicts = join_lookup(keyed_users, roots.distinct(), "root", "semi")
    reserved = potential_conflicts.select(
        "username", F.lit(None).cast("bigint").alias("row_order")
    )

    unassigned = row_choices
    for choice_index in range(MAX_CHOICES):
        requests = unassigned.where(F.size("choices") > choice_index).select(
            F.get("choices", choice_index), "row_order", F.lit(True)
        )
        owners = keep_first(
            reserved.withColumn("is_bid", F.lit(False)).union(requests),
            ["username"],
            ["is_bid", "row_order"],
        )
        # The first round also materializes the existing usernames; later rounds only their new assignments.
        newly_reserved = materialize(
            (owners.where("is_bid") if choice_index else owners).drop("is_bid")
        )
        reserved = reserved.union(newly_reserved) if choice_index else newly_reserved
        unassigned = row_choices.join(reserved, "row_order", "anti")

    all_usernames = _assign_numbered_usernames(
        reserved,
        unassigned.select("row_order", F.element_at("choices", -1).alias("stem")),
    )
    return all_usernames.dropna(subset="row_order")


def _assign_numbered_usernames(reserved: DataFrame, unassigned: DataFrame) -> DataFrame:
    """Return the `reserved` usernames plus a numbered username for each unassigned row.

    Different stems can produce the same username, e.g. 'ab' + '11' and 'ab1' + '1'. On a collision, the
    stems with fewer trailing digits keep their suffixes and the others are retried.
    """
    stem_digits = _count_trailing_digits("stem")
    # Window partitions stay small: a username has at most one row per trailing digit.
    has_conflict = F.count("*").over(Window.partitionBy("username")) > 1
    while True:
        proposed, min_conflict_digits = materialize_with_metrics(
            _assign_free_suffixes(unassigned, reserved).withColumn(
                "is_contested", has_conflict
            ),
            F.min(F.when(F.col("is_contested"), stem_digits)),
        )
        if min_conflict_digits is None:
            return reserved.union(proposed.select(reserved.columns))
        reserved = reserved.union(
            proposed.where(stem_digits <= min_conflict_digits).select(reserved.columns)
        )
        unassigned = proposed.where(stem_digits > min_conflict_digits)


def _count_trailing_digits(text: Column | str) -> Column:
    return F.length(text) - F.length(F.rtrim(text, F.lit(_DIGITS)))


def _used_suffixes(reserved: DataFrame) -> DataFrame:
    """Return every split of each reserved username into a `stem` and a numeric suffix (`used`)."""
    suffix_length = F.col("digits")
    suffix = F.right("username", suffix_length)
    return (
        reserved.where(_count_trailing_digits("username") > 0)
        .withColumn(
            "digits",
            F.explode(
                F.sequence(
                    F.lit(1),
                    F.least(_count_trailing_digits("username"), F.lit(_MAX_DIGITS)),
                )
            ),
        )
        .where(~suffix.startswith("0"))
        .select(
            F.left("username", F.length("username") - suffix_length).alias("stem"),
            suffix.cast("bigint").alias("used"),
        )
    )


def _assign_free_suffixes(unassigned: DataFrame, reserved: DataFrame) -> DataFrame:
    """Assign the n-th unused suffix to each stem's n-th unassigned row: n plus the count of used suffixes skipped."""
    combined = unassigned.select("row_order", "stem").unionByName(
        _used_suffixes(reserved), allowMissingColumns=True
    )
    is_used = F.isnotnull("used")
    flagged, row_count = materialize_with_count(combined.withColumn("waits", ~is_used))
    ranked = add_row_numbers(
        flagged, ["used", "row_order"], ["stem", "waits"], "rank", row_count
    )
    # The k-th used suffix u has u - k unused suffixes below it, so rows from position u - k + 1 onward skip it.
    position = F.when(is_used, F.col("used") - F.col("rank") + 1).otherwise(
        F.col("rank")
    )
    with_positions = materialize(ranked.withColumn("turn", position))
    with_offsets = add_running_totals(
        with_positions,
        {"skipped": is_used},
        ["turn", "waits", "rank"],
        ["stem"],
        row_count,
    )
    username = F.concat("stem", F.col("turn") + F.col("skipped"))
    return with_offsets.where("waits").select(
        username.alias("username"), "row_order", "stem"
    )


def capped_usernames(roster: DataFrame, existing_users: DataFrame) -> DataFrame:
    """Assign usernames from first name and surname, returning `row_order`, `username` and `conflict`.

    A row advances to its next candidate if the current one exists or is requested by an earlier row, until
    no row advances. Rows never backtrack, so the result matches sequential allocation in roster order.
    """
    choices = capped_username_candidates("first_name", "surname")
    requests = roster.select(
        "row_order", choices.alias("choices"), F.lit(0).alias("place")
    )
    existing = existing_users.select("username", F.lit(True).alias("exists"))
    should_retry = F.col("conflict") & (F.col("place") < MAX_CHOICES - 1)
    while True:
        requests = requests.withColumn("username", F.get("choices", "place"))
        owners = (
            requests.select("username", "row_order")
            .unionByName(existing, allowMissingColumns=True)
            .groupBy("username")
            .agg(F.when(F.count("exists") == 0, F.min("row_order")).alias("holder"))
        )
        has_conflict = ~F.equal_null("holder", "row_order")
        flagged = join_lookup(requests, owners, "username").withColumn(
            "conflict", has_conflict
        )
        flagged, retry_row_count = materialize_with_metrics(
            flagged, F.count_if(should_retry)
        )
        if not retry_row_count:
            return flagged.select("row_order", "username", "conflict")
        requests = flagged.select(
            "row_order",
            "choices",
            (F.col("place") + should_retry.cast("int")).alias("place"),
        )
