"""Detect duplicate households, registered by multiple workers or under multiple IDs, that would be oversupplied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.names import normalize_card_number
from catchwork.functions.nets import bale_columns
from catchwork.functions.numbers import total
from catchwork.functions.text import fold, is_blank
from catchwork.operators.graphs import connected_components
from catchwork.operators.key_filter import KeyBloomFilter
from catchwork.operators.keyed import join_in_blocks, keep_last, join_lookup
from catchwork.operators.near_duplicates import find_pairs_within_edit_distance
from catchwork.plans.distribution.facility import with_net_demand
from catchwork.plans.distribution.worker import latest_per_worker
from catchwork.storage import materialize

# A card number shared by more households than this is treated as a placeholder, such as '0'.
MAX_HOUSEHOLDS_PER_CARD = 10


def find_shared_households(registrations: DataFrame) -> DataFrame:
    """Return households registered by multiple workers, with the nets in excess of the latest registration."""
    return (
        with_net_demand(
            latest_per_worker(registrations.where(F.isnotnull("household_id")))
        )
        .groupBy("household_id")
        .agg(
            F.count("*").alias("workers"),
            F.count_distinct("facility").alias("facilities"),
            F.sum("nets").alias("nets"),
            F.max("row_order").alias("last_row"),
            F.max_by("created_by", "row_order").alias("last_creator"),
            (F.sum("nets") - F.max_by("nets", "row_order")).alias("surplus_nets"),
        )
        .where(F.col("workers") > 1)
    )


def find_similar_head_names(registrations: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return household pairs in the same village whose head names are within edit distance `max_edits`."""
    latest = keep_last(
        registrations.where(F.isnotnull("household_id")), ["household_id"]
    )
    village_key = F.struct("org_unit_name", fold("village").alias("village"))
    households = materialize(
        latest.where(
            F.isnotnull("org_unit_name") & ~is_blank("village") & ~is_blank("head_name")
        ).select(
            "household_id",
            "head_id",
            village_key.alias("place"),
            fold("head_name").alias("text"),
        )
    ).withColumn("block", F.xxhash64("place"))

    # Deduplicate names within each block so that a name shared by many households is compared only once.
    name_counts = materialize(households.groupBy("block", "text").count())
    duplicate_names = name_counts.where(F.col("count") > 1)
    exact_matches = duplicate_names.select("block", "text", "text", F.lit(0))
    name_pairs = find_pairs_within_edit_distance(
        name_counts.drop("count"), max_edits
    ).union(exact_matches)
    for side, count_col in (("a", "left_rows"), ("b", "right_rows")):
        name_pairs = name_pairs.join(
            duplicate_names.toDF("block", f"text_{side}", count_col),
            ["block", f"text_{side}"],
            "left",
        )
    name_pairs = materialize(name_pairs.fillna(1, ["left_rows", "right_rows"]))

    # Most households have no match, so prune them with a Bloom filter before the joins.
    candidates = KeyBloomFilter(
        name_pairs.select("block", F.explode(F.array("text_a", "text_b")).alias("text"))
    ).passing(households)

    def build_join_side(side: str) -> DataFrame:
        household = F.struct("household_id", "head_id", "place")
        side_households = candidates.select(
            "block", F.col("text").alias(f"text_{side}"), household.alias(side)
        )
        return name_pairs.join(side_households, ["block", f"text_{side}"])

    id_a = F.col("a.household_id")
    id_b = F.col("b.household_id")
    return (
        join_in_blocks(
            build_join_side("a"),
            build_join_side("b"),
            ["block", "text_a", "text_b", "distance"],
            "a",
            "b",
        )
        .where(
            (F.col("a.place") == F.col("b.place"))
            & ((F.col("distance") > 0) | (id_a < id_b))
        )
        .select(
            F.least(id_a, id_b).alias("household_a"),
            F.greatest(id_a, id_b).alias("household_b"),
            "distance",
            F.coalesce(F.col("a.head_id") == F.col("b.head_id"), F.lit(False)).alias(
                "same_head_id"
            ),
        )
    )


def identity_clusters(registrations: DataFrame) -> DataFrame:
    """Cluster household IDs that are linked, directly or transitively, by their heads' identity card numbers."""
    valid_registrations = registrations.where(F.isnotnull("household_id"))
    household_cards = materialize(
        valid_registrations.select(
            "household_id", normalize_card_number("head_id").alias("card")
        ).distinct()
    )
    shared_cards = (
        household_cards.where(F.isnotnull("card"))
        .groupBy("card")
        .agg(
            F.count("*").alias("households"),
            F.min("household_id").alias("first_holder"),
        )
        .where(F.col("households").between(2, MAX_HOUSEHOLDS_PER_CARD))
    )
    edges = join_lookup(household_cards, shared_cards, "card", "inner").where(
        F.col("household_id") != F.col("first_holder")
    )
    components = materialize(
        connected_components(
            edges.select("household_id", "first_holder").toDF("source", "target")
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    cluster_members = join_lookup(components, clusters, "component").withColumnRenamed(
        "node", "household_id"
    )
    return (
        household_cards.select("household_id")
        .distinct()
        .join(cluster_members, "household_id", "left")
        .select(
            "household_id",
            F.coalesce("cluster_id", "household_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def plan_families(registrations: DataFrame) -> DataFrame:
    """Compute demand per facility using only each family's latest registration across all its household IDs.

    A row without a household ID cannot be linked to another, so it counts as a separate family.
    `nets_saved` is the reduction compared with the facility plan.
    """
    demand = with_net_demand(registrations).select(
        "row_order", "household_id", "facility", "members", "nets"
    )
    is_missing_id = is_blank("household_id")
    households = keep_last(demand.where(~is_missing_id), ["household_id"])
    clustered = households.join(identity_clusters(registrations), "household_id")
    deduplicated = (
        keep_last(clustered, ["cluster_id"])
        .select(demand.columns)
        .unionByName(demand.where(is_missing_id))
    )

    is_supplied = F.col("supplied")
    return (
        demand.withColumn("supplied", F.lit(False))
        .unionByName(deduplicated.withColumn("supplied", F.lit(True)))
        .groupBy("facility")
        .agg(
            F.count_if(~is_supplied).alias("registrations"),
            F.count_if(is_supplied).alias("families"),
            total("members", is_supplied).alias("population"),
            total("nets", is_supplied).alias("nets"),
            (total("nets", ~is_supplied) - total("nets", is_supplied)).alias(
                "nets_saved"
            ),
        )
        .withColumns(bale_columns())
    )
