"""Connected components, shortest paths and topological levels over a (`source`, `target`) edge list."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.operators.keyed import join_lookup
from catchwork.storage import materialize

_MAX_STEPS = 10**9


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return `node` and `component` for every node with an edge. A component's ID is one of its node IDs.

    Each iteration merges every node into its lowest-hash neighbour (possibly itself) and continues with
    the remaining edges (randomised contraction; Bögeholz, Brand and Todor, 2020). The graph shrinks by a
    constant fraction each time, so even a long chain needs only O(log n) iterations.
    The first iteration merges only into targets, which immediately collapses a star pointing at one hub.
    """
    mappings = []
    edges = checkpoint(edges.select("source", "target"))
    for seed in count():
        endpoints = F.array("source", "target")
        candidates = endpoints if seed else F.array("target")
        neighbours_df = edges.select(
            F.explode(endpoints).alias("node"), candidates.alias("choices")
        ).select("node", F.explode("choices").alias("neighbour"))
        representative = F.min_by(
            "neighbour", F.struct(F.xxhash64("neighbour", F.lit(seed)), "neighbour")
        )
        mapping_df = checkpoint(
            neighbours_df.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping_df)
        edges = checkpoint(
            edges.join(mapping_df.toDF("source", "one"), "source")
            .join(mapping_df.toDF("target", "other"), "target")
            .where(F.col("one") != F.col("other"))
            .select(
                F.least("one", "other").alias("source"),
                F.greatest("one", "other").alias("target"),
            )
            .distinct()
        )
        if edges.isEmpty():
            return reduce(_compose_component_mappings, reversed(mappings))


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    return join_lookup(earlier, later.toDF("component", "final"), "component").select(
        "node", F.coalesce("final", "component").alias("component")
    )


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` for every `source`, `target` pair connected by a path of at least one edge.

    Once all distances up to `max_distance` are known, any longer shortest path passes through a node at
    exactly that distance. Extending only those pairs doubles `max_distance` in each iteration.
    """
    distances_df = materialize(
        edges.select("source", "target").distinct().withColumn("distance", F.lit(1))
    )
    max_distance = 1
    while not (
        frontier_df := distances_df.where(F.col("distance") == max_distance)
    ).isEmpty():
        extended_df = (
            frontier_df.select("source", F.col("target").alias("via"))
            .join(distances_df.toDF("via", "target", "rest"), "via")
            .select(
                "source", "target", (F.col("rest") + max_distance).alias("distance")
            )
        )
        shortest_df = (
            distances_df.unionByName(extended_df)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        distances_df = materialize(shortest_df)
        max_distance *= 2
    return distances_df


def topological_levels(edges: DataFrame) -> DataFrame:
    """Return the topological level (`wave`) of every `source` node, where `source` depends on `target`.

    Nodes without dependencies are level 0, and every other node is one level above its highest dependency.
    The level is null for nodes in or dependent on a cycle. Each iteration resolves dependencies on finished
    nodes and bypasses nodes with one unresolved dependency (pointer jumping), halving every linear chain.
    """
    # Each row places its source at least `steps` levels above its target, or above level 0 if the target is null.
    dependencies_df = materialize(
        edges.select("source", "target", F.lit(1).alias("steps"))
    )
    is_unresolved = F.isnotnull("target")
    unresolved_count = None
    while True:
        nodes_df = dependencies_df.groupBy("source").agg(
            F.count("target").alias("open_needs"),
            F.max("steps").alias("wave"),
            F.max("target").alias("next_target"),
            F.max(F.when(is_unresolved, F.col("steps"))).alias("next_steps"),
        )
        previous_count = unresolved_count
        unresolved_count = nodes_df.where(F.col("open_needs") > 0).count()
        if unresolved_count in (0, previous_count):
            return nodes_df.select(
                "source", F.when(F.col("open_needs") == 0, F.col("wave")).alias("wave")
            )
        dependencies_df = materialize(_compress_dependencies(dependencies_df, nodes_df))


def _compress_dependencies(
    dependencies_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Replace each target that has at most one unresolved dependency with that target's own dependencies."""

    def build_dependency(target: Column, extra_steps: Column) -> Column:
        # Cap the step count, which would otherwise double indefinitely in a cycle.
        steps = F.least(
            F.col("steps") + F.coalesce(extra_steps, F.lit(0)), F.lit(_MAX_STEPS)
        )
        return F.struct(target.alias("target"), steps.alias("steps"))

    direct_deps = F.array(build_dependency(F.col("target"), F.lit(0)))
    transitive_deps = F.array(
        build_dependency(F.lit(None), F.col("wave")),
        build_dependency(F.col("next_target"), F.col("next_steps")),
    )
    return (
        join_lookup(
            dependencies_df, nodes_df.withColumnRenamed("source", "target"), "target"
        )
        .select(
            "source",
            F.inline(
                F.when(F.col("open_needs") > 1, direct_deps).otherwise(transitive_deps)
            ),
        )
        .groupBy("source", "target")
        .agg(F.max("steps").alias("steps"))
    )
