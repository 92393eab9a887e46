"""Supervised TF-IDF weighting, where labels can boost a term but never remove it (Debole and Sebastiani, 2003).

Regardless of text length, a term's weight is

    (1 + ln count) * (1 + ln((1 + documents) / (1 + documents with the term))) * relevance

Document counts cover the whole corpus. Relevance is 1 unless the labelled examples show that the term is associated
with the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.llm.arrays import rebatch_by_bytes, readable_text
from catchwork.llm.tables import stored
from catchwork.llm.terms import (
    BATCH_SIZE_FRACTION,
    SparseRows,
    count_terms,
    find_sorted_indices,
)

# A term's association with the label counts only where it exceeds chance by more than this many standard errors.
WILSON_Z_SCORE = 3.0
# Relevance boost for a term that occurs only in positive examples, at full confidence.
MAX_RELEVANCE_GAIN = 100.0

TERM_COUNTS_SCHEMA = "terms array<bigint>, counts array<int>"


@dataclass(frozen=True)
class CorpusFrequencies:
    """Corpus size (`documents`) and the document frequency (`texts`) of each `term` found in multiple documents."""

    documents: int
    repeated_terms: DataFrame

    def with_idf(self, df: DataFrame) -> DataFrame:
        """Add the `idf` of each row's `term`. Terms missing from the corpus get a document frequency of 1."""
        idf = 1 + F.log((1 + self.documents) / (1 + F.coalesce("texts", F.lit(1))))
        return (
            df.join(self.repeated_terms.hint("merge"), "term", "left")
            .withColumn("idf", idf)
            .drop("texts")
        )


def _count_docs_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", BATCH_SIZE_FRACTION):
        counts, hashes = count_terms(batch["text"])
        yield pa.record_batch([hashes, np.bincount(counts.term)], ["term", "texts"])


def compute_document_frequencies(docs: DataFrame) -> CorpusFrequencies:
    """Compute document frequencies, materializing them in shared storage because they grow with the corpus."""
    partial_counts = docs.select(readable_text().alias("text")).mapInArrow(
        _count_docs_per_term, "term bigint, texts bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    return CorpusFrequencies(docs.count(), stored(totals.where(F.col("texts") > 1)))


def explode_terms(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode the `terms` and `counts` arrays into rows of `term` and `count`, retaining `keep_columns`."""
    return df.select(
        *keep_columns, F.inline(F.arrays_zip("terms", "counts")).alias("term", "count")
    )


def _relevance(total_count: Column, positive_count: Column, base_rate: float) -> Column:
    """Compute relevance from the Wilson lower bound on the fraction of a term's occurrences that have the label."""
    rate = positive_count / total_count
    z2_over_n = WILSON_Z_SCORE**2 / total_count
    lower_bound = (
        rate
        + z2_over_n / 2
        - F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    ) / (1 + z2_over_n)
    association = F.when(
        lower_bound > base_rate, (lower_bound - base_rate) / (1 - base_rate)
    ).otherwise(0.0)
    return 1 + MAX_RELEVANCE_GAIN * association * association


def compute_term_weights(
    examples: DataFrame, label_column: str, base_rate: float, corpus: CorpusFrequencies
) -> DataFrame:
    """Compute the `weight` (IDF times relevance) of each `term` in the examples, capping counts at 2 per text."""
    capped_count = F.least("count", F.lit(2))
    relevance = _relevance(
        F.sum(capped_count), F.sum(capped_count * F.col(label_column)), base_rate
    )
    terms = (
        explode_terms(examples, label_column)
        .groupBy("term")
        .agg(relevance.alias("relevance"))
    )
    return corpus.with_idf(terms).select(
        "term", (F.col("idf") * F.col("relevance")).alias("weight")
    )


class Vocabulary:
    """Task-local vocabulary of the examples, built from a table of `term` and `weight` in ascending `term` order.

    Only these terms contribute to a dot product with an example. Out-of-vocabulary terms affect only a text's norm.
    """

    def __init__(self, weights: pa.Table):
        self._terms, self._weights = (
            weights[name].to_numpy() for name in ("term", "weight")
        )

    def __len__(self) -> int:
        return len(self._terms)

    def split(
        self, counts: SparseRows, hashes: np.ndarray
    ) -> tuple[SparseRows, SparseRows]:
        """Split counts into in-vocabulary terms, keyed by index, and out-of-vocabulary terms, keyed by hash."""
        indices = find_sorted_indices(self._terms, hashes)[counts.term]
        vocab_counts = counts._replace(term=indices).where(indices >= 0)
        oov_counts = counts.where(indices < 0)
        return vocab_counts, oov_counts._replace(term=hashes[oov_counts.term])

    def directions(
        self, counts: SparseRows, num_texts: int
    ) -> tuple[SparseRows, np.ndarray]:
        """Return each text's L2-normalized vector of in-vocabulary term weights, and its original norm."""
        weights = (1 + np.log(counts.value)) * self._weights[counts.term]
        norms = np.sqrt(np.bincount(counts.text, weights * weights, num_texts))
        return counts._replace(value=weights / norms[counts.text]), norms
