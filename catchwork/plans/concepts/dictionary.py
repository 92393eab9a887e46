"""Link resolution and name conflict detection for stored concepts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.text import fold, parse_list_items
from catchwork.operators.graphs import topological_levels, shortest_distances
from catchwork.operators.keyed import join_lookup
from catchwork.operators.near_duplicates import find_pairs_by_trigram_similarity
from catchwork.storage import materialize

# Maps each link type to the column that lists its targets by name.
LINK_COLUMNS = {"answer": "answers", "member": "set_members"}


def resolve_links(
    concepts: DataFrame, link_types: Sequence[str] = tuple(LINK_COLUMNS)
) -> DataFrame:
    """Resolve each distinct item in a concept's link lists to the first concept with that name, if any."""
    link_map = F.create_map(
        *(
            expr
            for link_type in link_types
            for expr in (F.lit(link_type), parse_list_items(LINK_COLUMNS[link_type]))
        )
    )
    items = (
        concepts.select("row_order", F.explode(link_map).alias("link", "items"))
        .select("row_order", "link", F.posexplode("items").alias("place", "item"))
        .groupBy("row_order", "link", "item")
        .agg((F.min("place") + 1).alias("position"))
    )
    targets = concepts.groupBy(fold("concept_name").alias("item")).agg(
        F.min("row_order").alias("target_row"), F.count("*").alias("n_matches")
    )
    return (
        join_lookup(items, targets, "item")
        .fillna(0, "n_matches")
        .select(*items.columns, "target_row", "n_matches")
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select("row_order", "target_row").toDF("source", "target").dropna()


def expand_sets(concepts: DataFrame) -> DataFrame:
    """Expand each concept set into its direct and transitive members."""
    memberships = shortest_distances(
        _links_to_edges(resolve_links(concepts, ["member"]))
    ).toDF("set_row", "member_row", "distance")
    sets = memberships.select(
        F.col("set_row").alias("member_row"), F.lit(True).alias("is_set")
    ).distinct()
    members = (
        concepts.select("row_order", "concept_name")
        .toDF("member_row", "member_name")
        .join(sets, "member_row", "left")
    )
    return join_lookup(memberships, members, "member_row").select(
        *memberships.columns, "member_name", F.isnull("is_set").alias("is_leaf")
    )


def compute_import_waves(concepts: DataFrame) -> DataFrame:
    """Assign import waves in topological order; concepts in or dependent on a cycle are marked `blocked`."""
    links = materialize(
        resolve_links(concepts).select("row_order", "item", "target_row").distinct()
    )
    link_counts = links.groupBy("row_order").agg(
        F.count("target_row").alias("dependencies"),
        F.count_if(F.isnull("target_row")).alias("unresolved"),
    )
    waves = topological_levels(_links_to_edges(links)).withColumnRenamed(
        "source", "row_order"
    )
    wave = F.when(F.col("dependencies") == 0, 0).otherwise(F.col("wave"))
    return (
        concepts.join(link_counts, "row_order", "left")
        .join(waves, "row_order", "left")
        .fillna(0, ["dependencies", "unresolved"])
        .select(
            "row_order",
            "dependencies",
            "unresolved",
            wave.isNull().alias("blocked"),
            wave.alias("wave"),
        )
    )


def find_name_conflicts(concepts: DataFrame) -> DataFrame:
    """Return the terms used as a name or synonym by more than one concept."""
    terms = F.array_distinct(
        F.concat(F.array(fold("concept_name")), parse_list_items("synonyms"))
    )
    concept_terms = concepts.select(
        "row_order", "concept_class", F.posexplode(terms).alias("place", "term")
    )
    return (
        concept_terms.where(F.col("term") != "")
        .groupBy("term")
        .agg(
            F.count("*").alias("concepts"),
            F.count_if(F.col("place") == 0).alias("as_name"),
            F.min("row_order").alias("first_row"),
            F.count_distinct(F.nullif(fold("concept_class"), F.lit(""))).alias(
                "classes"
            ),
        )
        .where(F.col("concepts") > 1)
    )


def find_similar_names(
    concepts: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return every pair of distinct names with a trigram similarity of at least `threshold`."""
    names = concepts.select(fold("concept_name").alias("text"))
    return find_pairs_by_trigram_similarity(names, threshold).toDF(
        "term_a", "term_b", "similarity"
    )
