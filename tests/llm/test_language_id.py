"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catchwork.llm import language_id, queries
from catchwork.llm.language_id import identify_language, train_language_models
from tests.llm.support import counted, documents, edge_case_rows, generate_text
from tests.support import data_dir, read_rows

# Synthetic languages; the first two have identical training text.
LABELLED = [
    ("aa", generate_text(1, 400)),
    ("ab", generate_text(1, 400)),
    ("zz", "xyzzy " * 20),
    ("zz", "q"),
    ("zz", None),
    (None, "ww"),
]


def reference_bits(
    training_texts: list[str], text: str, order: int, min_context_share: float
) -> float:
    def get_context_byte_pairs(text: str) -> list[tuple]:
        padded = (None,) * order + tuple(text.encode())
        return [
            (padded[pos : pos + order], padded[pos + order])
            for pos in range(len(padded) - order)
        ]

    context_tree = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_tree[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in (
            context_tree[context[start:]] for start in range(order + 1)
        ):
            if (
                byte_counts
                and byte_counts.total() >= min_context_share * context_tree[()].total()
            ):
                total = sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                ) + len(byte_counts)
                bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
                if byte in byte_counts:
                    break
                excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(LABELLED, "lang string, text string").withColumn(
        "count", F.lit("clashing")
    )


@pytest.mark.parametrize(("order", "least_share"), [(5, 0), (3, 0.002)])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    labelled, monkeypatch, order, least_share
):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 97)
    models = train_language_models(labelled, order, least_share)
    texts = ["", "x", generate_text(1, 30), "xyzzy 語", "", generate_text(2, 60)]
    training_sets = [
        [text for lang, text in LABELLED if lang == target_lang and text]
        for target_lang in ("aa", "ab", "zz")
    ]
    expected = [
        [reference_bits(samples, text, order, least_share) for samples in training_sets]
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )

    prefix = generate_text(1, 3).encode()
    bits = models.code_lengths(
        pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))])
    )
    assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx(1)


def test_handles_edge_case_texts_and_ties(spark, labelled):
    models = train_language_models(labelled)
    rows = [(1, "xyzzy"), (2, "12 !?"), *edge_case_rows()]
    actual = identify_language(
        documents(spark, rows).withColumnRenamed("row", "score"), models
    ).collect()
    predictions = {row.text: (row.lang_pred, round(row.score, 3)) for row in actual}
    assert len(actual) == len(rows)
    assert [predictions[text] for text in (None, "", " \n\t", "12 !?")] == [
        ("und", 0)
    ] * 4
    assert (predictions["xyzzy"], predictions[generate_text(903, 30_000)]) == (
        ("zz", 1),
        ("aa", 0.5),
    )
    assert identify_language(documents(spark, []), models).collect() == []


def test_language_is_undetermined_without_training_labels(spark, labelled):
    result_df = identify_language(
        documents(spark, [(1, "word")]), train_language_models(labelled.limit(0))
    )
    assert counted(result_df, "lang_pred score") == Counter([("und", 0)])


def test_raises_when_context_trees_are_too_large_to_collect(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_TREE_ENTRIES", 10)
    with pytest.raises(ValueError, match="least_share"):
        train_language_models(labelled)


def test_predicts_language_of_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir("sf0.01"), "documents")
    }
    predictions = queries.predicted_languages(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
