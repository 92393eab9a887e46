"""Tests that each pipeline stage removes only the content it targets. The toxic term is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import counted, documents, edge_case_rows, generate_text

CLEAN = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(80)]
TOXIC = [(doc_id, f"{generate_text(doc_id, 120)} zorg") for doc_id in range(100, 120)]
EXACT_COPY = (200, CLEAN[1][1].replace(" ", "\n "))
NEAR_COPY = (201, f"{CLEAN[2][1]} and more")
SHARED_PASSAGE_DOCS = [
    (
        doc_id,
        f"{generate_text(doc_id, 80)}{delimiter}{generate_text(300, 60)}{delimiter}",
    )
    for doc_id, delimiter in ((202, "<"), (203, ">"))
]


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labelled_df = docs_df.where(F.col("doc_id").between(0, 114))
    labelled_df.select(
        "doc_id", (F.col("doc_id") >= 100).cast("int").alias("toxic")
    ).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


@pytest.fixture
def stage_results(monkeypatch) -> list:
    """Capture the output DataFrame of each pipeline stage as it runs."""
    results = []
    original_stored = corpus_pipeline.stored
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df, **kwargs: results.append(original_stored(df, **kwargs))
        or results[-1],
    )
    return results


def test_each_stage_produces_expected_output(spark, tmp_path, stage_results):
    rows = [
        *CLEAN,
        *TOXIC,
        EXACT_COPY,
        NEAR_COPY,
        *SHARED_PASSAGE_DOCS,
        *edge_case_rows(),
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    snapshots = [
        Counter(rows),
        *(counted(df, "doc_id text") for df in stage_results[:4]),
    ]
    edge_case_duplicates = [
        (None, None),
        (902, ""),
        (None, generate_text(902, 60)),
        *[(906, generate_text(904, 60))] * 2,
    ]
    expected_removed = [
        TOXIC,
        [EXACT_COPY, *edge_case_duplicates],
        [NEAR_COPY],
        SHARED_PASSAGE_DOCS,
    ]
    assert [before - after for before, after in zip(snapshots, snapshots[1:])] == list(
        map(Counter, expected_removed)
    )
    assert snapshots[4] - snapshots[0] == Counter(
        (doc_id, generate_text(doc_id, 80) + 2 * text[-1])
        for doc_id, text in SHARED_PASSAGE_DOCS
    )

    schema = spark.read.parquet(str(tmp_path / "documents.parquet")).schema
    assert all(df.schema == schema for df in stage_results[:4])
    assert stage_results[3].where(~F.equal_null("n_chars", F.length("text"))).isEmpty()
    assert counted(packed_df.where("piece = 0"), "doc_id") == counted(
        stage_results[3], "doc_id"
    )


def test_all_stages_handle_empty_corpus(spark, tmp_path, stage_results):
    corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert [df.count() for df in stage_results] == [0] * len(corpus_pipeline.STAGES)
