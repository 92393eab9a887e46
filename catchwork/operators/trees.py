"""Ancestor traversal for parent-pointer hierarchies that may contain multiple roots, orphans and cycles.

All traversals use pointer jumping, so the number of passes is logarithmic in the depth. `find_nearest_ancestor` keeps
constant state per unit at any depth. Use `build_ancestor_chains` only when the result needs every ancestor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

JUMPS_PER_PASS = 3


def find_nearest_ancestor(units: DataFrame, until: Column | None = None) -> DataFrame:
    """Follow `parent_id` from each `unit_id` to the nearest unit, including itself, where `until` is not null.

    Adds that value as `found`, the path length as `steps`, and whether the path terminates as `ends`. A path also
    terminates, with a null `found`, at a unit whose parent is null or unknown. A path that enters a cycle does not
    terminate, and keeps a distant ancestor in `above`.
    """
    until = F.lit(None).cast("boolean") if until is None else until
    next_ancestor = F.when(until.isNull(), F.col("parent_id"))
    active = units.withColumns(
        {"found": until, "steps": F.lit(0), "above": next_ancestor}
    )
    is_done = F.isnull("above")
    has_ancestor = F.isnotnull("upper")
    jump_updates = {
        "found": F.when(has_ancestor, F.col("upper.found")).otherwise(F.col("found")),
        "steps": F.when(
            has_ancestor, F.col("steps") + 1 + F.col("upper.steps")
        ).otherwise(F.col("steps")),
        "above": F.col("upper.above"),
    }
    completed, depth_covered = [], 1
    while True:
        all_units = reduce(DataFrame.unionByName, completed, active)
        lookup = all_units.select("unit_id", F.struct(*jump_updates)).toDF(
            "above", "upper"
        )
        for _ in range(JUMPS_PER_PASS):
            active = (
                active.join(lookup, "above", "left")
                .withColumns(jump_updates)
                .drop("upper")
            )
        state, n_active, max_steps = materialize_with_metrics(
            active, F.count("above"), F.max(F.when(is_done, F.col("steps")))
        )
        depth_covered *= JUMPS_PER_PASS + 1
        # All shorter paths have terminated. If none has the longest length covered so far, no longer one can terminate.
        if not n_active or (max_steps or 0) < depth_covered - 2:
            return reduce(DataFrame.unionByName, completed, state).withColumn(
                "ends", is_done
            )
        completed.append(state.where(is_done))
        active = state.where(~is_done)


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Self-join the pointers from `unit_id` to `above` so that each spans twice the distance."""
    return (
        jumps.toDF("unit_id", "via")
        .join(jumps.toDF("via", "above"), "via")
        .select("unit_id", "above")
    )


def flag_cycle_members(paths: DataFrame) -> DataFrame:
    """Return the non-terminating rows of `find_nearest_ancestor`, with `in_ring` true for cycle members.

    Units that only descend from a cycle get false. The jump targets are exactly the cycle members once no two of
    them jump to the same unit.
    """
    non_terminating = paths.where(~F.col("ends"))
    jumps = non_terminating.select("unit_id", "above")
    while True:
        jumps = jumps.join(
            jumps.select(F.col("above").alias("unit_id")).distinct(), "unit_id", "semi"
        )
        in_degrees, max_in_degree = materialize_with_metrics(
            jumps.groupBy("above").count(), F.max("count")
        )
        if max_in_degree in (None, 1):
            cycle_members = in_degrees.select(
                F.col("above").alias("unit_id"), F.lit(True).alias("in_ring")
            )
            return non_terminating.join(cycle_members, "unit_id", "left").fillna(
                False, "in_ring"
            )
        jumps = materialize(_double_jumps(_double_jumps(jumps)))


def propagate_to_ancestors(df: DataFrame, unit_col: str, edges: DataFrame) -> DataFrame:
    """Return each row of `df` plus one copy per ancestor of its unit, with `unit_col` set to that ancestor.

    The rows of `df` must be distinct. `edges` has two columns: a unit and its parent. Only the copies are
    generated; full ancestor chains are never built.
    """
    jumps, n_edges = materialize_with_count(edges.toDF("unit_id", "above"))
    n_jumps, jump_length = n_edges, 1
    while n_jumps and jump_length <= n_edges:
        with_ancestor = df.join(jumps.toDF(unit_col, "_above"), unit_col, "left")
        df = with_ancestor.withColumn(
            unit_col, F.explode(F.array_compact(F.array(unit_col, "_above")))
        ).select(df.columns)
        jumps, n_jumps = materialize_with_count(_double_jumps(jumps))
        # Duplicates only arise in cycles, where jumps always remain, so skip deduplication once none are left.
        df = df.distinct() if n_jumps else df
        jump_length = 2 * jump_length
    return df


def build_ancestor_chains(units: DataFrame, *extra_cols: str) -> DataFrame:
    """Build each unit's ancestor chain from a table of `unit_id` and `parent_id`.

    Returns `unit_id` and:

    - `chain`: the unit followed by its ancestors, without duplicates, as structs of `unit_id` and `extra_cols`
    - `rooted`: whether the chain ends at a unit whose parent is null or unknown, rather than in a cycle
    - `in_ring`: whether the unit itself is part of a cycle

    Each pass extends every chain with the chains built so far, quadrupling the depth covered. Two passes
    cover a depth of 16 and five a depth of 1,024. There is no depth limit.
    """
    chains = units.select(
        "unit_id",
        F.array(F.struct("unit_id", *extra_cols)).alias("chain"),
        F.col("parent_id").alias("above"),
        F.lit(False).alias("in_ring"),
    )
    return _complete_chains(chains).select(
        "unit_id", "chain", F.isnull("above").alias("rooted"), "in_ring"
    )


def _complete_chains(chains: DataFrame) -> DataFrame:
    """Extend each chain until it terminates or closes a cycle. `above` is the parent of a chain's last unit.

    Only the frontier (the units at which a chain stopped) enters the next pass. It is small in a wide tree.
    """
    extended = materialize(_extend_chains(chains, chains, JUMPS_PER_PASS))
    if extended.where(
        F.isnotnull("above") & ~F.array_contains("chain.unit_id", F.col("above"))
    ).isEmpty():
        return extended
    frontier = extended.join(
        extended.select(F.col("above").alias("unit_id")).distinct(), "unit_id", "semi"
    )
    return _extend_chains(extended, _complete_chains(frontier), jumps=1)


def _extend_chains(chains: DataFrame, known_chains: DataFrame, jumps: int) -> DataFrame:
    """Extend each chain `jumps` times by appending its next ancestor's chain from `known_chains`."""
    lookup = known_chains.select("unit_id", "chain", "above").toDF(
        "above", "upper_chain", "upper_above"
    )
    for _ in range(jumps):
        chains = chains.join(lookup, "above", "left").select(
            "unit_id",
            F.coalesce(F.concat("chain", "upper_chain"), "chain").alias("chain"),
            F.col("upper_above").alias("above"),
            "in_ring",
        )
    ancestor_ids = F.array_append(
        F.slice("chain.unit_id", 2, F.size("chain")), F.col("above")
    )
    is_own_ancestor = F.coalesce(
        F.array_contains(ancestor_ids, F.col("unit_id")), F.lit(False)
    )
    # A chain has no new units after its first duplicate, so its distinct units form a prefix.
    deduplicated_chain = F.slice("chain", 1, F.size(F.array_distinct("chain.unit_id")))
    is_rooted = F.isnull("above")
    return chains.withColumns(
        {
            "chain": F.when(is_rooted, F.col("chain")).otherwise(deduplicated_chain),
            "in_ring": ~is_rooted & (F.col("in_ring") | is_own_ancestor),
        }
    )
