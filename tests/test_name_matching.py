"""Test that the similarity join returns the same results as brute-force pairwise comparison."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from catchwork.operators import name_matching
from catchwork.operators.prefix_search import PrefixTree
from catchwork.operators.score_tiles import NOT_SCORED, block_tile, edit_tile
from catchwork.plans.accounts import steps
from catchwork.plans.accounts.matching import match_unknown_unit_names
from tests import brute_force
from tests.brute_force import normalise_text
from tests.support import collect_sorted, read_rows, make_table, write_tables

REFERENCE_SCORERS = {"edit": brute_force.edit_score, "blocks": brute_force.block_score}
QUERY_SCHEMA = "scope string, name string, floor int"
TEXTS = strategies.lists(
    strategies.text("ab é\U00020000", max_size=18)
    | strategies.text("ab", min_size=31, max_size=67),
    min_size=1,
    max_size=4,
)


@given(TEXTS, TEXTS)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_edit_tile_matches_brute_force(names, choices):
    expected = [
        [brute_force.edit_score(name, choice) for choice in choices] for name in names
    ]
    assert edit_tile(names, choices, places=len(choices)).tolist() == expected


@pytest.mark.parametrize("scorer", REFERENCE_SCORERS)
@given(
    TEXTS, TEXTS, strategies.integers(1, 3), strategies.sampled_from([0, 50, 80, 100])
)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_tiles_score_all_top_k_choices_meeting_min_score(
    scorer, names, choices, top_k, min_score
):
    for name, row in zip(
        names, name_matching.SCORERS[scorer].tile(names, choices, top_k, min_score)
    ):
        expected = [REFERENCE_SCORERS[scorer](name, choice) for choice in choices]
        cutoff = max(min_score, min(sorted(expected)[-top_k:]))
        assert all(
            actual == score or (actual == NOT_SCORED and score < cutoff)
            for actual, score in zip(row, expected)
        )


@given(TEXTS, TEXTS)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_block_tile_prunes_only_choices_below_best_score(names, choices):
    for name, row in zip(names, block_tile(names, choices, 1)):
        expected = [brute_force.block_score(name, choice) for choice in choices]
        assert all(
            actual == score or (actual == -1 and score < max(expected))
            for actual, score in zip(row, expected)
        )


@pytest.fixture(scope="module")
def spellings(spark):
    """Generate choices and truncated or misspelled names. The small alphabet makes ties common."""
    rng = Random(6)
    texts = sorted(
        {"".join(rng.choices("abcde", k=rng.randint(5, 24))) for _ in range(90)}
        | {"", "xy"}
    )
    choices = [
        ("large", text, rng.randrange(10**6), rng.randint(1, 3)) for text in texts
    ]
    choices.append(("small", "abcde", 1, 1))

    def add_typos(text: str) -> str:
        letters = list(text[rng.choice([0, 0, 3]) :] + rng.choice(["", "", "zzz"]))
        for _ in range(rng.randrange(6)):
            position = rng.randint(0, len(letters))
            letters[position : position + rng.randrange(2)] = rng.choice(["", "a", "e"])
        return "".join(letters)

    names = sorted(
        {("large", add_typos(text)) for text in texts * 2}
        | {("large", ""), ("small", "abd"), ("none", "abc")}
    )
    return (
        names,
        choices,
        spark.createDataFrame(names, "scope string, name string"),
        spark.createDataFrame(
            choices, "scope string, choice string, rank bigint, copies bigint"
        ),
    )


def _expected_best(names, choices, score_fn) -> list[tuple]:
    expected = []
    for scope, name in names:
        scored = [
            (score_fn(name, text), -rank, text, copies)
            for choice_scope, text, rank, copies in choices
            if choice_scope == scope
        ]
        if scored:
            best, _, text, _ = max(scored)
            expected.append(
                (
                    scope,
                    name,
                    text,
                    best,
                    sum(copies for score, *_, copies in scored if score == best),
                )
            )
    return expected


@pytest.fixture(params=[16, 512], ids=["index_and_many_tiles", "one_tile"])
def both_paths(request, monkeypatch):
    for limit in ("INDEXED_CHOICES", "TILE_NAMES", "TILE_CHOICES"):
        monkeypatch.setattr(name_matching, limit, request.param)
    monkeypatch.setattr(name_matching, "CHOICES_PER_EDIT", 4)


@pytest.mark.parametrize("scorer", REFERENCE_SCORERS)
def test_best_choices_match_brute_force(spellings, both_paths, scorer):
    names, choices, *dfs = spellings
    actual_df = name_matching.find_best_choices(*dfs, name_matching.SCORERS[scorer])
    assert collect_sorted(
        actual_df, "scope name choice score n_tied"
    ) == _expected_best(names, choices, REFERENCE_SCORERS[scorer])


def test_accepted_choices_match_brute_force(spellings, both_paths):
    names, choices, *dfs = spellings
    expected = [
        row[:4]
        for row in _expected_best(names, choices, brute_force.edit_score)
        if row[3] >= 80
    ]
    assert (
        collect_sorted(
            name_matching.find_accepted_choices(*dfs), "scope name choice score"
        )
        == expected
    )


def test_block_matches_equal_brute_force_within_district(query_rows, datasets, dataset):
    row_order = {
        unit["unit_id"]: unit["row_order"]
        for unit in read_rows(datasets[dataset], "org_units")
    }
    units_by_district = defaultdict(list)
    for unit in sorted(
        query_rows("district_catchments", dataset),
        key=lambda unit: row_order[unit["unit_id"]],
    ):
        units_by_district[unit["district"]].append(unit)

    expected = []
    for row in read_rows(datasets[dataset], "roster_fuzzy"):
        units = units_by_district[row["district"]]
        scores = [
            brute_force.block_score(
                normalise_text(row["org_unit_name"]), normalise_text(unit["unit_name"])
            )
            for unit in units
        ]
        best = max(scores, default=None)
        unit = units[scores.index(best)] if units else {}
        expected.append(
            (
                row["row_order"],
                unit.get("unit_id"),
                unit.get("unit_name"),
                best,
                scores.count(best),
                (best or 0) >= 80,
            )
        )
    assert sorted(
        tuple(row.values()) for row in query_rows("fuzzy_match_blocks", dataset)
    ) == sorted(expected)


@pytest.mark.parametrize("dataset", ["campaign", "awkward"])
def test_nationwide_matches_equal_brute_force(query_rows, datasets, dataset):
    roster = read_rows(datasets[dataset], "roster_fuzzy")
    units = [
        unit
        for unit in read_rows(datasets[dataset], "org_units")
        if unit["unit_level"] == 5
    ]
    units.sort(key=lambda unit: unit["row_order"])
    choices = [normalise_text(unit["unit_name"]) for unit in units]
    score_matrix = edit_tile(
        [normalise_text(row["org_unit_name"]) for row in roster],
        choices,
        places=len(choices),
    )
    expected = [
        (
            row["row_order"],
            *(
                (units[scores.argmax()]["unit_id"], scores.max())
                if scores.max() >= 80
                else (None, None)
            ),
        )
        for row, scores in zip(roster, score_matrix)
    ]
    assert sorted(
        tuple(row.values()) for row in query_rows("fuzzy_match_nationwide", dataset)
    ) == sorted(expected)


def test_unknown_unit_names_match_best_acceptable_catchment(query_rows, datasets):
    units = sorted(
        read_rows(datasets["awkward"], "org_units"), key=lambda unit: unit["row_order"]
    )
    catchments = [unit for unit in units if unit["unit_level"] == 5]
    sizes = defaultdict(list)
    for row in read_rows(datasets["awkward"], "registrations"):
        sizes[row["org_unit_name"]].append(row["members"] or 0)

    expected = []
    for name in sizes.keys() - {None, *(unit["unit_name"] for unit in units)}:
        scores = [
            brute_force.edit_score(
                normalise_text(name), normalise_text(unit["unit_name"])
            )
            for unit in catchments
        ]
        best = catchments[scores.index(max(scores))]
        match = (
            (best["unit_id"], best["unit_name"], max(scores))
            if max(scores) >= 80
            else (None, None, None)
        )
        expected.append(
            (
                name,
                len(sizes[name]),
                sum(min(max(size + 1, 0) // 2, 4) for size in sizes[name]),
                *match,
            )
        )
    assert sorted(
        tuple(row.values()) for row in query_rows("unplaced_unit_matches", "awkward")
    ) == sorted(expected)


def test_matches_renamed_and_uppercase_catchment_names(spark):
    units = make_table(
        spark,
        "org_units",
        "unit_id unit_name unit_level",
        ("c", "Hill (Zeta)", 5),
        ("f", "Zeta", 4),
    )
    names = ["Hill (Zeta)", "HILL (ZETA)", "Old Hill (Zeta)", "Zeta", "Cove"]
    registrations = make_table(
        spark, "registrations", "org_unit_name members", *((name, 3) for name in names)
    )
    actual = collect_sorted(
        match_unknown_unit_names(registrations, units), "org_unit_name nets unit_id"
    )
    assert actual == [
        ("Cove", 2, None),
        ("HILL (ZETA)", 2, "c"),
        ("Old Hill (Zeta)", 2, "c"),
    ]


def test_pair_scores_match_reference_scorers(query_rows, dataset):
    for pair in query_rows("score_name_pairs", dataset):
        for scorer, score_fn in REFERENCE_SCORERS.items():
            assert pair[f"{scorer}_score"] == score_fn(pair["name"], pair["choice"])


def test_scores_pairs_with_multiple_edits_or_transpositions(spark, tmp_path):
    unit_names = ["Lake-DHO", "Mphandula Health Centre", "Riverside CA"]
    parents = [{"unit_level": 3}, *[{"unit_level": 5, "parent": {"id": "0"}}] * 2]
    units = [
        {"unit_id": str(n), "unit_name": name, "row_order": n, **parents[n]}
        for n, name in enumerate(unit_names)
    ]
    input_names = ["mphxndula hexlth cenxre", "Rivreside", "qqq"]
    roster = [
        {"row_order": n, "district": "Lake", "org_unit_name": name}
        for n, name in enumerate(input_names)
    ]
    pairs = steps.score_name_pairs(
        spark, write_tables(tmp_path, {"org_units": units, "roster_fuzzy": roster})
    )
    assert collect_sorted(pairs, "name edit_score blocks_score") == [
        (input_names[0], 86, 87),
        ("rivreside", 77, 89),
    ]


def test_plausible_pairs_match_with_and_without_index(spellings, both_paths):
    names, choices, *dfs = spellings
    expected = [
        (scope, name, text, score)
        for scope, name, best_choice, best_score, _ in _expected_best(
            names, choices, brute_force.edit_score
        )
        for choice_scope, text, *_ in choices
        if choice_scope == scope
        and (score := brute_force.edit_score(name, text)) >= min(best_score, 80)
        and (best_score or text == best_choice)
    ]
    assert collect_sorted(name_matching.find_plausible_pairs(*dfs)) == sorted(expected)


def test_accepted_choices_skip_full_scan_for_indexed_scopes(spellings, monkeypatch):
    scanned = []
    original_scan = name_matching.scan_leaders
    monkeypatch.setattr(name_matching, "INDEXED_CHOICES", 16)
    monkeypatch.setattr(
        name_matching,
        "scan_leaders",
        lambda *args, **kwargs: scanned.append(args[0])
        or original_scan(*args, **kwargs),
    )
    name_matching.find_accepted_choices(*spellings[2:])
    assert [collect_sorted(names_df, "scope") for names_df in scanned] == [
        [("none",), ("small",)]
    ]


@pytest.mark.parametrize("scorer", REFERENCE_SCORERS)
def test_branch_and_bound_keeps_pairs_meeting_min_score_and_prunes_most_others(
    spark, spellings, scorer
):
    names, choices, _, choices_df = spellings
    min_scores = {key: Random(key[1]).randint(50, 100) for key in names}
    queries_df = spark.createDataFrame(
        [(*key, min_score) for key, min_score in min_scores.items()], QUERY_SCHEMA
    )
    candidates = PrefixTree(choices_df).candidates(
        queries_df, name_matching.SCORERS[scorer].cluster_ceiling
    )
    candidates = set(collect_sorted(candidates, "scope name choice"))
    pairs = [
        (scope, name, text)
        for scope, name in names
        for choice_scope, text, *_ in choices
        if choice_scope == scope
    ]
    assert {
        pair
        for pair in pairs
        if REFERENCE_SCORERS[scorer](*pair[1:]) >= min_scores[pair[:2]]
    } <= candidates
    high_threshold_pairs = {pair for pair in pairs if min_scores[pair[:2]] >= 80}
    assert len(candidates & high_threshold_pairs) < 0.1 * len(high_threshold_pairs)


def test_visited_clusters_grow_sublinearly_with_choice_count(spark):
    rng = Random(8)
    syllables = [consonant + vowel for consonant in "bdgklmnrstz" for vowel in "aeiou"]

    def make_word() -> str:
        return "".join(rng.choices(syllables, k=4))

    names = spark.createDataFrame(
        [("", make_word(), 75) for _ in range(20)], QUERY_SCHEMA
    )
    visit_counts = []
    for count in (1_000, 10_000):
        choices = spark.createDataFrame(
            [("", f"{make_word()} {make_word()}") for _ in range(count)],
            ["scope", "choice"],
        )
        visit_counts.append(
            sum(
                level.count()
                for level in PrefixTree(choices).descent(
                    names, name_matching.edit_ceiling
                )
            )
        )
    assert visit_counts[1] < 3 * visit_counts[0]


def test_block_pairs_skip_full_scan_for_short_names(spellings, monkeypatch):
    names, choices, *dfs = spellings
    scanned = []
    original_scan = name_matching.scan_leaders
    monkeypatch.setattr(name_matching, "INDEXED_CHOICES", 16)
    monkeypatch.setattr(name_matching, "CHOICES_PER_EDIT", 2)
    monkeypatch.setattr(
        name_matching,
        "scan_leaders",
        lambda *args: scanned.append(args[0]) or original_scan(*args),
    )
    expected = [
        (scope, name, text, score)
        for scope, name in names
        for choice_scope, text, *_ in choices
        if choice_scope == scope
        and (score := brute_force.block_score(name, text)) >= 80
    ]
    assert collect_sorted(
        name_matching.find_acceptable_pairs(*dfs, name_matching.BLOCKS)
    ) == sorted(expected)
    assert (
        scanned[0]
        .where((F.col("scope") == "large") & F.length("name").between(1, 19))
        .isEmpty()
    )


def test_top_pairs_in_indexed_scope_match_brute_force(spellings, monkeypatch):
    names, choices, *dfs = spellings
    monkeypatch.setattr(name_matching, "INDEXED_CHOICES", 16)
    actual = defaultdict(list)
    for scope, name, score, rank in collect_sorted(
        name_matching.find_top_pairs(*dfs, places=3), "scope name score rank"
    ):
        actual[scope, name].append((-score, rank))
    for scope, name in names:
        scored = [
            (-brute_force.edit_score(name, text), rank)
            for choice_scope, text, rank, _ in choices
            if choice_scope == scope
        ]
        assert sorted(actual[scope, name])[:3] == sorted(scored)[:3]


def test_name_with_many_matches_shuffles_only_best_choice(spark, monkeypatch, shuffles):
    monkeypatch.setattr(name_matching, "INDEXED_CHOICES", 16)
    names = [("", f"clini{letter}") for letter in "abcdefghijklmnopqrst"]
    choices = [("", f"{number} clinic", number, 1) for number in range(100, 400)]
    accepted_df = name_matching.find_accepted_choices(
        spark.createDataFrame(names, "scope string, name string"),
        spark.createDataFrame(
            choices, "scope string, choice string, rank bigint, copies bigint"
        ),
    )
    assert max(
        row_count
        for columns, row_count in shuffles(accepted_df)
        if {"name", "choice"} <= set(columns)
    ) < 10 * len(names)
    expected = [
        (name, "100 clinic", 100 if name == "clinic" else 83) for _, name in names
    ]
    assert collect_sorted(accepted_df, "name choice score") == expected
