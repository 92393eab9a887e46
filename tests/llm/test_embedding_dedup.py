"""Test the quantised search against brute-force pairwise cosine similarity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchwork.llm import embedding_dedup, queries
from catchwork.llm.embedding_dedup import find_near_duplicate_embeddings
from catchwork.llm.quantiser import train_quantiser
from catchwork.llm.vectors import l2_normalize_rows
from tests.llm.support import counted, embeddings, invalid_vectors
from tests.support import data_dir, read_rows


def rotate_to_cosines(
    points: np.ndarray, cosines: np.ndarray | float, seed: int
) -> np.ndarray:
    """Return unit vectors with the given cosine similarities to `points`, rotated in random directions."""
    noise = np.random.default_rng(seed).standard_normal(points.shape)
    orthogonal = l2_normalize_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * points + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(rows: list[tuple], threshold: float = 0.98) -> Counter:
    adjacency = np.eye(len(rows), dtype=bool)
    groups = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), []).append(index)
    for indices in groups.values():
        vectors = np.array([rows[index][1] for index in indices], np.longdouble)
        vectors = (vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))).astype(
            float
        )
        adjacency[np.ix_(indices, indices)] |= vectors @ vectors.T >= threshold
    min_ids = np.array([np.inf if row[0] is None else row[0] for row in rows])
    while not np.array_equal(
        min_ids,
        propagated := np.where(adjacency, min_ids, np.inf).min(axis=1, initial=np.inf),
    ):
        min_ids = propagated
    component_ids = [None if min_id == np.inf else int(min_id) for min_id in min_ids]
    degrees = adjacency.sum(axis=1) - 1
    return Counter(
        (row[0], degree, component_id, row[0] == component_id)
        for row, degree, component_id in zip(rows, degrees, component_ids)
    )


def make_embedding_rows() -> list[tuple]:
    """Build random vectors, borderline pairs, a chain, two adjacent clusters with outliers, duplicates and edge cases."""
    rng = np.random.default_rng(1)
    scattered = l2_normalize_rows(rng.standard_normal((700, 16)))
    pairs = rotate_to_cosines(scattered[:200], rng.uniform(0.975, 0.985, 200), 2)
    chain = np.array(
        [[np.cos(step * 0.15), np.sin(step * 0.15), *[0] * 14] for step in range(20)]
    )
    centres = np.vstack(
        [scattered[-1:], rotate_to_cosines(scattered[-1:], 0.965, 3)]
    ).repeat(150, axis=0)
    clusters = rotate_to_cosines(
        centres, rng.choice([0.9999, 0.999, 0.997, 0.99], 300), 4
    )
    vectors = np.vstack(
        [
            scattered,
            pairs,
            chain,
            clusters,
            clusters[:3].repeat(20, axis=0),
            pairs[:9],
            1e200 * pairs[:3],
        ]
    )
    rows = [
        (int(n), vector, 0)
        for n, vector in zip(rng.permutation(len(vectors)), vectors.tolist())
    ]
    rows += [
        (5_000 + n, vector, [1, None][n % 2])
        for n, vector in enumerate(clusters[:40].tolist())
    ]
    edge_cases = [
        *invalid_vectors(16),
        [],
        [0.0] * 16,
        [1.0, 0.0],
        [1.0, 0.1],
        [*clusters[0], 9.0],
        [*clusters[1], 0.0],
    ] * 2
    rows += [(6_000 + n, vector, 0) for n, vector in enumerate(edge_cases)]
    return [*rows, rows[0], (None, *rows[1][1:]), (None, None, None)]


@pytest.mark.parametrize(
    "size", [40, 1_024], ids=["crowds_levels_and_many_tiles", "plain_lists"]
)
def test_full_recall_matches_brute_force(spark, monkeypatch, size):
    for limit in ("TILE_ENTRIES", "TILE_QUERIES"):
        monkeypatch.setattr(embedding_dedup, limit, size)
    monkeypatch.setattr(embedding_dedup, "LIST_VECTORS", size // 2)
    rows = make_embedding_rows()
    result_df = find_near_duplicate_embeddings(
        embeddings(spark, rows), recall=1, sample_vectors=400
    )
    assert counted(result_df) == brute_force_dedup(rows)


def test_query_has_high_recall_and_no_false_positives(spark, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(data_dir("sf0.1"), "embeddings")
    ]
    # Avoid pairs exactly on the threshold, where floating-point rounding would decide the match.
    cosines = np.linspace(0.975, 0.99, 1_000) + 1e-12
    near_duplicates = rotate_to_cosines(
        l2_normalize_rows(np.array([row[1] for row in rows[:1_000]])), cosines, 5
    )
    rows += [
        (-1 - index, vector, rows[index][2])
        for index, vector in enumerate(near_duplicates.tolist())
    ]
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = {
        row.vec_id: row.n_links
        for row in queries.embedding_near_duplicates(spark, str(tmp_path)).collect()
    }
    expected = {vec_id: n_links for vec_id, n_links, *_ in brute_force_dedup(rows)}
    assert actual.keys() == expected.keys() and all(
        actual[vec_id] <= expected[vec_id] for vec_id in actual
    )
    assert sum(actual.values()) >= 0.99 * sum(expected.values()) > 1_000


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_reaches_target_recall_with_few_probes_and_candidates(depth):
    points = l2_normalize_rows(np.random.default_rng(6).standard_normal((4_048, 64)))
    quantiser = train_quantiser(
        points[:2_048], 0.98, depth, embedding_dedup.TARGET_RECALL, least_crowd=4
    )
    vectors = points[2_048:]
    neighbours = rotate_to_cosines(points[2_048:], 0.98, 7)
    (list_ids, codes, errors), (neighbour_list_ids, *_) = (
        quantiser.file(batch, depth) for batch in (vectors, neighbours)
    )
    probes = set(zip(*quantiser.probes(vectors, list_ids, depth)))
    neighbour_probes = set(
        zip(*quantiser.probes(neighbours, neighbour_list_ids, depth))
    )
    is_found = [
        (n, neighbour_list_ids[n]) in probes or (n, list_ids[n]) in neighbour_probes
        for n in range(len(vectors))
    ]
    assert np.mean(is_found) > 0.99
    assert len(probes) / len(vectors) < 3**depth

    for list_id in np.unique(list_ids)[:5].tolist():
        member_indices = np.flatnonzero(list_ids == list_id)
        candidates = quantiser.may_be_near(
            list_id, codes[member_indices], errors[member_indices], neighbours
        )
        assert (
            candidates[np.arange(len(member_indices)), member_indices].all()
            and candidates.mean() < 0.02
        )


@pytest.mark.parametrize("scattered", [0, 1_500])
def test_probes_cover_all_pairs_in_dense_cluster(scattered):
    rng = np.random.default_rng(8)
    points = l2_normalize_rows(rng.standard_normal((scattered + 1, 64)))
    cluster = rotate_to_cosines(
        points[:1].repeat(700, axis=0), rng.uniform(0.993, 0.999, 700), 9
    )
    sample = rng.permutation(np.vstack([points[1:], cluster]))
    quantiser = train_quantiser(
        sample, 0.98, 2, embedding_dedup.TARGET_RECALL, least_crowd=len(sample) + 1
    )
    list_ids, *_ = quantiser.file(cluster, 2)
    probes = set(zip(*quantiser.probes(cluster, list_ids, 2)))
    assert all(
        (i, list_ids[j]) in probes or (j, list_ids[i]) in probes
        for i, j in np.ndindex(700, 700)
    )


def test_constant_label_compares_all_rows(spark):
    embeddings_df = embeddings(
        spark, [(2, [1.0, 0.0], 1), (1, [3.0, 1.0], None), (3, [0.0, 1.0], 1)]
    )
    result_df = find_near_duplicate_embeddings(
        embeddings_df, cosine=0.9, label=F.lit(0)
    )
    assert counted(result_df) == Counter(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, 0), (2, [0.0], 0), (3, [1.0], None)]],
    ids=["no_rows", "no_vectors"],
)
def test_keeps_all_rows_when_no_vectors_are_usable(spark, rows):
    assert counted(
        find_near_duplicate_embeddings(embeddings(spark, rows))
    ) == brute_force_dedup(rows)
