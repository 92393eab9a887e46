"""Tests for the k-NN index against brute force, and the toxicity model against a Python reference and held-out labels."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from catchwork.llm import queries, toxicity
from catchwork.llm.block_max import BlockMaxIndex, invert
from catchwork.llm.terms import SparseRows, count_terms
from catchwork.llm.toxicity import (
    score_toxicity,
    train_toxicity_model,
    drop_toxic_documents,
)
from tests.llm.support import (
    counted,
    documents,
    edge_case_rows,
    generate_text,
    count_with_extra_columns,
)
from tests.support import data_dir, read_rows

# Synthetic toxic terms.
INSULTS = ["zorg", "wuffy", "wuffier", "grxq"]
NEIGHBOURS = 4


def terms_of(text: str | None) -> Counter:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(
        words
        + [
            f"{word[:prefix_len]}*"
            for word in words
            for prefix_len in (3, 5)
            if len(word) >= prefix_len
        ]
    )


class ReferenceModel:
    """Dictionary-based implementation of the documented model, using brute-force nearest-neighbour search."""

    def __init__(self, corpus: list[str | None], examples: dict[int, tuple[str, int]]):
        self.documents = len(corpus)
        self.holders = Counter(term for text in corpus for term in terms_of(text))
        self.labels = {doc_id: label for doc_id, (_, label) in examples.items()}
        self.mentions = Counter()
        self.toxic_mentions = Counter()
        for text, label in examples.values():
            for term, count in terms_of(text).items():
                self.mentions[term] += min(count, 2)
                self.toxic_mentions[term] += min(count, 2) * label
        sizes = [(len(terms_of(text)), label) for text, label in examples.values()]
        self.usual = sum(size * label for size, label in sizes) / sum(
            size for size, _ in sizes
        )
        self.vectors = {
            doc_id: self.vector(text) for doc_id, (text, _) in examples.items()
        }
        self.line = self.fit(
            [
                (self.vote(text, doc_id), label)
                for doc_id, (text, label) in examples.items()
            ]
        )

    def relevance(self, term: str) -> float:
        n = self.mentions[term]
        n_toxic = self.toxic_mentions[term]
        wilson_lower_bound = (
            (n_toxic + 4.5 - 3 * math.sqrt(n_toxic * (n - n_toxic) / n + 2.25))
            / (n + 9)
            if n
            else 0
        )
        return (
            1 + 100 * (max(wilson_lower_bound - self.usual, 0) / (1 - self.usual)) ** 2
        )

    def vector(self, text: str | None) -> dict[str, float]:
        weights = {}
        for term, count in terms_of(text).items():
            idf = 1 + math.log((1 + self.documents) / (1 + max(self.holders[term], 1)))
            weights[term] = (1 + math.log(count)) * idf * self.relevance(term)
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    @cache
    def nearest(
        self, text: str | None, exclude_id: int | None = None
    ) -> list[tuple[int, float]]:
        query_vector = self.vector(text)
        cosines = {
            doc_id: sum(query_vector.get(term, 0) * vector[term] for term in vector)
            for doc_id, vector in self.vectors.items()
        }
        candidates = [
            (doc_id, cosine)
            for doc_id, cosine in cosines.items()
            if cosine and doc_id != exclude_id
        ]
        return sorted(
            candidates, key=lambda candidate: (-round(candidate[1], 11), candidate[0])
        )[:NEIGHBOURS]

    def vote(self, text: str | None, exclude_id: int | None = None) -> float:
        neighbours = self.nearest(text, exclude_id)
        return sum(
            cosine**3 * self.labels[doc_id] for doc_id, cosine in neighbours
        ) / (sum(c**3 for _, c in neighbours) + 0.2**3)

    @staticmethod
    def fit(samples: list[tuple[float, int]]) -> np.ndarray:
        votes, labels = np.array(samples).T
        targets = np.where(
            labels,
            (labels.sum() + 1) / (labels.sum() + 2),
            1 / ((1 - labels).sum() + 2),
        )
        coefficients = np.zeros(2)
        features = np.array([np.ones(len(votes)), votes])
        for _ in range(20_000):
            coefficients += (
                4
                * features
                @ (targets - 1 / (1 + np.exp(-coefficients @ features)))
                / len(votes)
            )
        return coefficients

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-self.line @ [1, self.vote(text)]))


@given(strategies.lists(strategies.text("abÉ7😀 ,\n", max_size=40), min_size=1))
@settings(max_examples=100, deadline=None, database=None, derandomize=True)
def test_term_counts_include_words_and_prefixes(texts):
    counts, hashes = count_terms(pa.array(["not counted", *texts])[1:])
    actual = np.zeros((len(hashes), len(texts)), int)
    actual[counts.term, counts.text] = counts.value
    expected = [
        [terms_of(text)[term] for text in texts] for term in terms_of(" ".join(texts))
    ]
    assert sorted(actual.tolist()) == sorted(expected)


def test_index_prunes_blocks_without_missing_neighbours():
    def to_sparse(dense: np.ndarray) -> SparseRows:
        return SparseRows(*np.nonzero(dense), dense[dense > 0])

    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 9, (20_000, 30)) * (rng.random((20_000, 30)) < 0.08) / 8
    blocks = np.array_split(np.lexsort(vectors.T), 300)
    index = BlockMaxIndex(
        [invert(entries, to_sparse(vectors[entries])) for entries in blocks], terms=30
    )
    query_vectors = vectors[::100]
    for query, entries, actual_scores in zip(
        query_vectors, *index.nearest(to_sparse(query_vectors), len(query_vectors), 7)
    ):
        scores = vectors @ query
        top_k = [
            entry for entry in np.argsort(-scores, kind="stable")[:7] if scores[entry]
        ]
        assert (
            entries[actual_scores > 0].tolist(),
            actual_scores[actual_scores > 0].tolist(),
        ) == (top_k, scores[top_k].tolist())
    assert index.blocks_read < 0.8 * len(query_vectors) * len(blocks)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return rows (every fifth is toxic), their DataFrame, and labels that include nulls, duplicates and unknown IDs."""
    rng = Random(2)
    toxic_terms = (
        rng.choices(INSULTS, k=0 if doc_id % 5 else rng.randint(1, 4))
        for doc_id in range(300)
    )
    rows = [
        (doc_id, " ".join([generate_text(doc_id, 40), *words]))
        for doc_id, words in enumerate(toxic_terms)
    ]
    # Add more than NEIGHBOURS distinct texts with identical vectors to exercise tie-breaking.
    rows += [
        (300 + i, generate_text(7, 40) + "." * (i + 1)) for i in range(NEIGHBOURS + 1)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (doc_id, 0) for doc_id, _ in rows[300:]
    ]
    labels += [(0, 1), (1, None), (None, 1), (555, 1)]
    rows += edge_case_rows()
    return (
        rows,
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


@pytest.fixture(scope="module")
def model(corpus):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "BLOCK_ENTRIES", 32)
        return train_toxicity_model(*corpus[1:], neighbours=NEIGHBOURS)


def test_evidence_and_scores_match_reference_model(spark, corpus, model):
    rows = corpus[0]
    examples = {
        doc_id: (text, int(doc_id % 5 == 0 and doc_id < 200))
        for doc_id, text in rows[:200] + rows[300:305]
    }
    reference_model = ReferenceModel([text for _, text in rows], examples)
    texts = [text for _, text in rows] + ["unheard-of zorg words"]
    scored_rows = score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert sorted(row.doc_id for row in scored_rows) == list(range(len(texts)))
    for doc_id, score, evidence in scored_rows:
        expected = reference_model.nearest(texts[doc_id])
        assert [
            (neighbour.doc_id, neighbour.toxic_share) for neighbour in evidence
        ] == [(example_id, examples[example_id][1]) for example_id, _ in expected]
        assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
            [cosine for _, cosine in expected], rel=1e-8
        )
        assert score == pytest.approx(reference_model.score(texts[doc_id]), abs=1e-6)
    tied_neighbours = next(row.evidence for row in scored_rows if row.doc_id == 304)
    assert [neighbour.doc_id for neighbour in tied_neighbours] == [7, 300, 301, 302]


def test_scores_every_row_and_duplicates_get_same_score(corpus, model):
    scored_df = score_toxicity(corpus[1].withColumnRenamed("lot", "score"), model)
    assert counted(scored_df, "doc_id") == counted(corpus[1], "doc_id")
    assert list(counted(scored_df.where("doc_id = 906"), "score").values()) == [3]


def test_drops_only_toxic_documents(spark, corpus, model):
    rows, docs_df, _ = corpus
    clean_rows = [row for row in rows if not set(INSULTS) & set((row[1] or "").split())]
    assert counted(drop_toxic_documents(docs_df, model)) == count_with_extra_columns(
        clean_rows
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("bound", [{"most_examples": 60}, {"most_postings": 6_000}])
def test_training_sample_is_bounded_balanced_and_deterministic(corpus, bound):
    rows, docs_df, labels_df = corpus
    models = [
        train_toxicity_model(
            docs_df.repartition(num_partitions),
            labels_df.repartition(num_partitions),
            **bound,
        )
        for num_partitions in (1, 5)
    ]
    first_df, second_df = (
        score_toxicity(docs_df, sampled_model) for sampled_model in models
    )
    assert counted(first_df, "doc_id score") == counted(second_df, "doc_id score")
    sampled_labels = {
        neighbour.doc_id: neighbour.toxic_share
        for row in first_df.collect()
        for neighbour in row.evidence
    }
    assert 50 < len(sampled_labels) <= bound.get("most_examples", 70)
    assert sum(
        len(terms_of(rows[doc_id][1])) for doc_id in sampled_labels
    ) <= bound.get("most_postings", 7_000)
    assert np.mean(list(sampled_labels.values())) == pytest.approx(0.5, abs=0.03)


def test_scores_are_zero_without_training_labels(corpus):
    rows, docs_df, labels_df = corpus
    assert counted(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df.limit(0))),
        "score",
    ) == {(0,): len(rows)}


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, usual_portions):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir("sf0.1"), "labels")
    }
    predictions = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).drop("evidence").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out_results = [
        (true_labels[row.doc_id], row.predicted, row.score)
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    y_true, y_pred, y_score = np.array(held_out_results).T
    assert min(y_pred[y_true == 1].mean(), y_true[y_pred == 1].mean()) >= 0.93
    assert np.mean((y_score - y_true) ** 2) < 0.015


@pytest.mark.parametrize("words", [20_000, 1_000_000])
def test_prediction_is_independent_of_document_length(spark, model, words):
    texts = [
        f"{generate_text(400, 97)} zorg wuffy grxq",
        f"{generate_text(401, 994)} {'zorg wuffy grxq ' * 2}",
        generate_text(402, 100),
    ]
    repeated_texts = [" ".join([text] * (words // len(text.split()))) for text in texts]
    scored_df = score_toxicity(
        documents(spark, list(enumerate(texts + repeated_texts))), model
    ).select("doc_id", "score")
    assert [score >= 0.3 for _, score in sorted(scored_df.collect())] == [
        True,
        True,
        False,
    ] * 2


def test_detects_toxic_terms_in_mostly_clean_text(spark, model):
    padding = generate_text(403, 20_000)
    docs_df = documents(spark, [(0, f"zorg wuffy grxq {padding}"), (1, padding)])
    assert counted(drop_toxic_documents(docs_df, model), "doc_id") == {(1,): 1}


def test_toxic_example_without_toxic_terms_flags_only_its_near_duplicates(
    spark, corpus
):
    rows, _, labels_df = corpus
    example_text = generate_text(500, 60)
    labels_df = labels_df.union(spark.createDataFrame([(500, 1)], labels_df.schema))
    model = train_toxicity_model(
        documents(spark, [*rows, (500, example_text)]), labels_df
    )
    clean_rows = [
        (2, generate_text(501, 60)),
        (3, f"{generate_text(502, 60)} {example_text[:20]}"),
        (4, generate_text(5, 40)),
        (5, None),
    ]
    docs_df = documents(
        spark,
        [
            (0, example_text),
            (1, f"{example_text} {generate_text(503, 5)}"),
            (6, f"{example_text} zorg"),
            *clean_rows,
        ],
    )
    assert counted(drop_toxic_documents(docs_df, model)) == count_with_extra_columns(
        clean_rows
    )


def test_large_toxic_vocabulary_is_not_truncated(spark):
    # Synthetic toxic terms.
    toxic_terms = [f"{i}zorg" for i in range(1_500)]
    rows = [
        (
            doc_id,
            " ".join(
                [generate_text(doc_id, 20), *(toxic_terms if doc_id < 10 else [])]
            ),
        )
        for doc_id in range(40)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 10)) for doc_id in range(40)], "doc_id bigint, toxic int"
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    scored_rows = score_toxicity(
        documents(spark, list(enumerate(toxic_terms))), model
    ).collect()
    assert [
        [neighbour.doc_id < 10 for neighbour in row.evidence] for row in scored_rows
    ] == [[True] * 10] * len(toxic_terms)
