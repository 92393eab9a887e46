"""Tests that the partition-based Jaccard join finds exactly the same pairs as a brute-force comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from catchwork.llm import jaccard_join, queries
from catchwork.llm.shingles import ShingleSimilarity
from catchwork.llm.statements import NEAR_DUPLICATES_SQL
from catchwork.llm.tables import read_corpus_table, stored
from catchwork.operators import keyed
from tests.llm.support import (
    run_reference_sql,
    counted,
    documents,
    edge_case_rows,
    generate_text,
    count_with_extra_columns,
)
from tests.support import data_dir, read_rows


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], [f"new{rng.randrange(10**6)}"]]
        )
    return " ".join(words)


@given(
    strategies.lists(strategies.text("aAÉé \n\x0b\xa0", max_size=40), min_size=1),
    strategies.integers(1, 5),
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    similarity = ShingleSimilarity(shingle_size)
    hashed = [set(hashes) for hashes in similarity.hashed(pa.array(texts))]
    exact = list(map(similarity.shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@pytest.mark.parametrize("percent", [80, 55])
def test_finds_all_similar_pairs_with_small_vocabulary(spark, monkeypatch, percent):
    monkeypatch.setattr(keyed, "BLOCK_ROWS", 16)
    rng = Random(percent)
    samples = (
        rng.sample(range(size + size * (100 - percent) // 130 + 1), size)
        for size in [*range(1, 45)] * 9
    )
    word_sets = sorted({frozenset(words) for words in samples}, key=sorted)
    rows = [
        (doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(word_sets)
    ]
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        documents(spark, [*rows, (999, rows[7][1])]), ShingleSimilarity(1, percent)
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(word_sets), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert len(expected) > 20 and counted(pairs_df) == Counter(expected)
    assert counted(members_df) == Counter(
        [*((doc_id, doc_id) for doc_id, _ in rows), (999, 7)]
    )


def test_components_are_transitive_and_respect_exact_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CANDIDATES_PER_SET", 0.2)
    rng, texts = Random(4), [generate_text(1, 150)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(
            generate_text(size, size), rng.randrange(size // 12 + 2), rng
        )
        for size in range(2, 90)
        for _ in "abc"
    ]
    # Threshold boundary: the shorter texts share 80 and 79 of their longer counterparts' 100 shingles.
    texts += [
        generate_text(200, 84),
        generate_text(200, 104),
        generate_text(201, 83),
        generate_text(201, 104),
        "Ab  c",
        "ab\nC",
        "É",
        "é",
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()])
    assert counted(
        jaccard_join.find_near_duplicate_components(docs_df)
    ) == run_reference_sql(NEAR_DUPLICATES_SQL, docs_df)


def test_large_cluster_deduplicates_to_one_document_with_few_comparisons(
    spark, monkeypatch
):
    candidate_dfs = []
    original_verify = jaccard_join._JaccardJoin.verified

    def record_and_verify(join, candidates, sets):
        candidate_dfs.append(stored(candidates))
        return original_verify(join, candidate_dfs[-1], sets)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verified", record_and_verify)
    rng = Random(5)
    cluster = [
        (doc_id, apply_random_edits(generate_text(6, 150), rng.randint(1, 2), rng))
        for doc_id in range(1_500)
    ]
    unrelated_rows = [
        (2_000, None),
        (2_001, ""),
        (None, generate_text(7, 30)),
        (2_002, generate_text(8, 30)),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, [*cluster, cluster[0], *unrelated_rows])
    )
    assert counted(deduplicated_df) == count_with_extra_columns(
        [cluster[0], *unrelated_rows]
    )
    assert sum(df.count() for df in candidate_dfs) < 4 * len(cluster)


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join.find_near_duplicate_components(documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql_and_brute_force(spark):
    shingle_sets = {}
    for row in read_rows(data_dir("sf0.01"), "documents"):
        words = (row["text"] or "").encode().lower().split()
        shingle_sets[row["doc_id"]] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) > 0 and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b)):
            min_id, max_id = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components.items()
    )
    assert len(set(components.values())) < len(components)
    assert (
        run_reference_sql(
            NEAR_DUPLICATES_SQL, read_corpus_table(spark, data_dir("sf0.01"))
        )
        == expected
    )
    assert counted(queries.near_duplicates(spark, data_dir("sf0.01"))) == expected
