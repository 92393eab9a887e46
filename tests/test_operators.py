"""Test the generic operators against Spark window functions and pure Python reference implementations."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from catchwork.operators import graphs, keyed, near_duplicates, ordering
from catchwork.operators.batches import split_by_key, split_by_time
from catchwork.operators.trees import (
    build_ancestor_chains,
    propagate_to_ancestors,
    find_nearest_ancestor,
    flag_cycle_members,
)
from catchwork.storage import materialize
from tests.brute_force import levenshtein
from tests.support import collect_sorted

SIZE = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame larger than one slice, with half its rows in one group and some null group and sort keys."""
    row_id = F.col("id")
    group = F.when(row_id % 2 == 0, "hot").when(
        row_id % 5 > 0, F.concat(F.lit('\U0001f3e0"'), row_id % 997)
    )
    timestamp = F.when(row_id % 7 > 0, F.timestamp_micros(F.xxhash64("id") % 500))
    return spark.range(SIZE).select(
        "id",
        group.alias("group"),
        timestamp.alias("moment"),
        (row_id % 9 - 2).alias("amount"),
    )


@pytest.mark.parametrize("group", [[], ["group"]])
def test_running_totals_match_window_functions(skewed, group):
    window = Window.partitionBy(*group).orderBy("moment", "id")
    expected_df = skewed.withColumns(
        {"place": F.row_number().over(window), "total": F.sum("amount").over(window)}
    )
    actual_df = ordering.add_running_totals(
        skewed, {"place": F.lit(1), "total": F.col("amount")}, ["moment", "id"], group
    )
    assert collect_sorted(actual_df, "id place total") == collect_sorted(
        expected_df, "id place total"
    )


def test_lag_crosses_slice_boundaries(skewed):
    expected_df = skewed.withColumn(
        "before", F.lag("id").over(Window.partitionBy("group").orderBy("moment", "id"))
    )
    actual_df = ordering.with_lag(
        skewed, {"before": F.col("id")}, ["moment", "id"], ["group"]
    )
    assert collect_sorted(actual_df, "id before") == collect_sorted(
        expected_df, "id before"
    )


def test_row_numbering_distributes_skewed_group_across_tasks(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordering.add_row_numbers(skewed, ["id"], ["group"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = (
        numbered_df.where("group = 'hot'")
        .groupBy("task")
        .agg(F.count_distinct("position").alias("rows"))
    )
    assert max(collect_sorted(rows_per_task, "rows"))[0] < SIZE / 2 * 0.4


def test_group_lookup_shares_row_numbering_shuffle(skewed):
    labels_df = materialize(
        skewed.select("group").distinct().withColumn("label", F.xxhash64("group"))
    )
    actual_df = ordering.GroupNumbering(skewed, ["moment", "id"], ["group"]).numbered(
        labels_df
    )
    position = F.row_number().over(Window.partitionBy("group").orderBy("moment", "id"))
    expected_df = skewed.withColumns(
        {"position": position, "label": F.xxhash64("group")}
    )
    assert (
        actual_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_sorted(actual_df, "id position label") == collect_sorted(
        expected_df, "id position label"
    )


def test_slice_sizes_are_bounded_regardless_of_input_partitioning(
    skewed, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "50"})
    monkeypatch.setattr(ordering, "LEAST_SLICE_ROWS", 100)
    sliced_dfs = (
        ordering._RangeSlices(
            skewed.repartition(num_partitions), ["group"], ["id"], None, 0
        ).rows
        for num_partitions in (2, 40)
    )
    sizes_from_2, sizes_from_40 = (
        collect_sorted(df.groupBy("_slice").count()) for df in sliced_dfs
    )
    assert sizes_from_2 == sizes_from_40 and len(sizes_from_2) == pytest.approx(
        SIZE / 100, rel=0.12
    )
    assert max(row_count for _, row_count in sizes_from_2) < 400


def test_row_numbering_avoids_collect_and_keeps_plan_size_constant(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "collect", None)
    small_df, large_df = (
        ordering.add_row_numbers(spark.range(size), ["id"], size=size)
        for size in (30_000, 30_000_000)
    )
    plan_lengths = [
        len(df._jdf.queryExecution().optimizedPlan().toString())
        for df in (small_df, large_df)
    ]
    assert plan_lengths[1] == pytest.approx(plan_lengths[0], rel=0.05)


def test_join_lookup_allows_aqe_skew_join(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = keyed.join_lookup(skewed, skewed.groupBy("group").count(), "group")
    assert len(joined_df.collect()) == SIZE
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_keep_last_preserves_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), (None, 3, "y")],
        "key string, row_order int, value string",
    )
    assert collect_sorted(keyed.keep_last(df, ["key"], rows=F.count("*"))) == [
        (None, 3, "y", 1),
        ("a", 2, None, 2),
    ]


def test_batches_contain_each_row_exactly_once(skewed):
    df = skewed.withColumn("arrival", F.timestamp_seconds(F.col("id") % 100))
    for batches in (
        split_by_time(df, "arrival", 3),
        split_by_key(df, ["group"], 3),
        split_by_time(df, "arrival", 1),
    ):
        ids = [collect_sorted(batch, "id") for batch in batches]
        assert all(ids)
        assert sorted(sum(ids, [])) == [(row_id,) for row_id in range(SIZE)]


def _make_cyclic_parent_map() -> dict[int, int | None]:
    """Build a parent map with a long chain, a large cycle with a long tail, and random branches."""
    rng = Random(1)
    parents = {unit: unit - 1 for unit in range(150)}
    parents |= {unit: 200 + (unit + 1) % 100 for unit in range(200, 300)}
    parents |= {
        unit: rng.choice([None, rng.randrange(400), rng.randrange(300, 400)])
        for unit in range(300, 400)
    }
    return (
        parents
        | {unit: unit - 1 for unit in range(401, 1_100)}
        | {400: 200, 1_100: 1_100}
    )


def _ancestor_chain(parents: dict[int, int | None], unit: int) -> list[int]:
    chain = {unit: None}
    while (unit := parents[unit]) in parents and unit not in chain:
        chain[unit] = None
    return list(chain)


def test_ancestor_chains_handle_long_paths_and_cycles(spark):
    parents = {
        unit: parent for unit, parent in _make_cyclic_parent_map().items() if unit < 400
    }

    def build_expected_row(unit: int) -> tuple:
        chain = _ancestor_chain(parents, unit)
        return (
            unit,
            chain,
            parents[chain[-1]] not in parents,
            parents[chain[-1]] == unit,
        )

    actual_df = build_ancestor_chains(
        spark.createDataFrame(parents.items(), "unit_id int, parent_id int")
    )
    assert collect_sorted(actual_df.withColumn("chain", F.col("chain.unit_id"))) == [
        build_expected_row(unit) for unit in sorted(parents)
    ]


@pytest.mark.parametrize(
    "marked", [[], [3, 77, 310, 333, 1_000]], ids=["to_the_root", "to_a_mark"]
)
def test_nearest_ancestor_matches_sequential_traversal(spark, marked):
    parents = _make_cyclic_parent_map()
    expected_resolved = []
    expected_cyclic = []
    for unit in sorted(parents):
        chain = _ancestor_chain(parents, unit)
        if (
            nearest := next(
                (ancestor for ancestor in chain if ancestor in marked), None
            )
        ) is not None:
            expected_resolved.append((unit, nearest, chain.index(nearest)))
        elif parents[chain[-1]] not in parents:
            expected_resolved.append((unit, None, len(chain) - 1))
        else:
            expected_cyclic.append((unit, parents[chain[-1]] == unit))
    units = spark.createDataFrame(parents.items(), "unit_id int, parent_id int")
    ancestors_df = find_nearest_ancestor(
        units,
        F.when(F.col("unit_id").isin(marked), F.col("unit_id")) if marked else None,
    )
    assert (
        collect_sorted(ancestors_df.where("ends"), "unit_id found steps")
        == expected_resolved
    )
    assert (
        collect_sorted(flag_cycle_members(ancestors_df), "unit_id in_ring")
        == expected_cyclic
    )


@pytest.mark.parametrize("depth", [2, 3, 4, 15])
def test_path_ending_at_iteration_boundary_is_not_treated_as_cycle(spark, depth):
    units = spark.range(depth + 1).selectExpr("id AS unit_id", "id - 1 AS parent_id")
    assert collect_sorted(find_nearest_ancestor(units), "steps ends") == [
        (steps, True) for steps in range(depth + 1)
    ]


def test_rows_propagate_to_each_ancestor_exactly_once(spark):
    parents = {
        unit: parent
        for unit, parent in _make_cyclic_parent_map().items()
        if 0 < unit < 300
    } | {0: None}
    edges_df = spark.createDataFrame(parents.items(), "unit int, parent int").dropna()
    df = spark.createDataFrame(
        [(unit, unit) for unit in (0, 1, 149, 250)], "start int, unit int"
    )
    expected = [
        (start, unit)
        for start in (0, 1, 149, 250)
        for unit in sorted(_ancestor_chain(parents, start))
    ]
    assert collect_sorted(propagate_to_ancestors(df, "unit", edges_df)) == expected


def _edges(spark, edges):
    return spark.createDataFrame(edges, "source int, target int")


def _distances(edges: list[tuple[int, int]], source: int) -> dict[int, int]:
    distances, frontier, distance = {}, {source}, 0
    while frontier := {
        target
        for start, target in edges
        if start in frontier and target not in distances
    }:
        distance += 1
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_connected_components_handle_long_chains(spark):
    rng = Random(2)
    edges = [(node, node + 1) for node in range(200)]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(110)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    actual_df = (
        graphs.connected_components(_edges(spark, edges))
        .groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
    )
    expected = {frozenset(_distances(undirected_edges, node)) for node, _ in edges}
    assert sorted(
        sorted(nodes) for (nodes,) in collect_sorted(actual_df, "nodes")
    ) == sorted(map(sorted, expected))


def test_shortest_distances_match_breadth_first_search(spark):
    rng = Random(3)
    edges = [(node, (node + 1) % 21) for node in range(21)]
    edges += [(rng.randrange(21, 60), rng.randrange(60)) for _ in range(60)]
    expected = [
        (source, *entry)
        for source in range(60)
        for entry in sorted(_distances(edges, source).items())
    ]
    assert collect_sorted(graphs.shortest_distances(_edges(spark, edges))) == expected


def test_topological_levels_use_longest_path_and_are_null_for_cycles(spark):
    dag_edges = [(node, node - step) for node in range(1, 12) for step in (1, node)]
    cyclic_edges = [(20, 21), (21, 20), (22, 20), (22, 3), (23, 23)]
    expected = [(node, node) for node in range(1, 12)] + [
        (node, None) for node in range(20, 24)
    ]
    assert (
        collect_sorted(
            graphs.topological_levels(_edges(spark, dag_edges + cyclic_edges))
        )
        == expected
    )


def test_topological_levels_handle_long_chain_with_random_branches(spark):
    rng = Random(9)
    edges = [(node, node - 1) for node in range(1, 500)]
    edges += [(node, rng.randrange(node)) for node in range(500, 600) for _ in range(3)]
    levels = {0: 0}
    for source, target in edges:
        levels[source] = max(levels.get(source, 0), levels[target] + 1)
    assert (
        collect_sorted(graphs.topological_levels(_edges(spark, edges)))
        == sorted(levels.items())[1:]
    )


@pytest.mark.parametrize(
    ("max_edits", "bucket_texts"), [(1, 1_000), (2, 1_000), (3, 1_000), (1, 2), (2, 2)]
)
def test_edit_distance_join_finds_all_pairs_within_max_edits(
    spark, monkeypatch, max_edits, bucket_texts
):
    monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", bucket_texts)
    rng = Random(4)
    texts = {
        (rng.randrange(2), "".join(rng.choices("abé", k=rng.randint(1, 10))))
        for _ in range(400)
    }
    expected = {
        (block, frozenset([left, right]), levenshtein(left, right))
        for (block, left), (right_block, right) in combinations(texts, 2)
        if block == right_block and levenshtein(left, right) <= max_edits
    }
    actual = collect_sorted(
        near_duplicates.find_pairs_within_edit_distance(
            spark.createDataFrame(texts, "block int, text string"), max_edits
        )
    )
    assert len(actual) == len(expected)
    assert {
        (block, frozenset(pair), distance) for block, *pair, distance in actual
    } == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
def test_trigram_join_finds_every_similar_pair(spark, threshold):
    rng = Random(5)
    base_texts = ["".join(rng.choices("abcdefgh", k=130)) for _ in range(3)] + [
        "a" * 9,
        "ab" * 9,
    ]
    texts = sorted(
        {
            base[start:end]
            for base in base_texts
            for start in (0, 2)
            for end in [*range(12), *range(12, 130, 3)]
        }
    )
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    jaccard_scores = {
        (a, b): Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    }
    actual_df = near_duplicates.find_pairs_by_trigram_similarity(
        spark.createDataFrame([(text,) for text in texts], "text string"), threshold
    )
    assert collect_sorted(actual_df) == [
        (*pair, float(score))
        for pair, score in jaccard_scores.items()
        if score >= threshold
    ]
