"""Test fuzzy matching of household head names in typical and oversized villages. All names are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random

from catchwork.operators import near_duplicates
from catchwork.plans.households.duplicates import find_similar_head_names
from tests.brute_force import levenshtein
from tests.support import collect_sorted, make_table


def test_names_in_typical_village_are_not_replicated_per_signature(spark, shuffles):
    rng = Random(1)
    head_names = ["".join(rng.choices("abcdefghijklmnop", k=14)) for _ in range(400)]
    rows = [
        (f"H{i}", "Hill", f"v{i % 20}", name)
        for i, name in enumerate([*head_names, head_names[0][1:]])
    ]
    pairs = find_similar_head_names(
        make_table(
            spark,
            "registrations",
            "household_id org_unit_name village head_name",
            *rows,
        )
    )
    assert max(row_count for _, row_count in shuffles(pairs)) <= len(rows)
    assert collect_sorted(pairs) == [("H0", "H400", 1, False)]


def test_edit_distance_join_handles_mix_of_oversized_and_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", 100)
    rng = Random(2)
    texts = {
        (int(i < 50), "".join(rng.choices("abé", k=rng.randint(1, 10))))
        for i in range(300)
    }
    actual = collect_sorted(
        near_duplicates.find_pairs_within_edit_distance(
            spark.createDataFrame(texts, "block int, text string"), 3
        )
    )
    assert sorted(
        (block, *sorted(pair), distance) for block, *pair, distance in actual
    ) == [
        (block, left, right, distance)
        for (block, left), (right_block, right) in combinations(sorted(texts), 2)
        if block == right_block and (distance := levenshtein(left, right)) <= 3
    ]
