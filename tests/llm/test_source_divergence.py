"""Tests for the source divergence audit against a brute-force Python implementation and the reference SQL."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import duckdb
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from catchwork.llm import queries, source_divergence
from catchwork.llm.source_divergence import audit_sources, term_counts
from catchwork.llm.statements import SOURCE_DIVERGENCE_SQL
from tests.llm.support import CONFLICTING_COLUMN_NAMES, counted, generate_text
from tests.support import normalise_result, data_dir


def extract_terms(text: str) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_audit(rows: list[tuple], min_doc_freq: int, top_terms: int) -> Counter:
    docs = [
        (lang or "", source or "", extract_terms(text or ""))
        for lang, source, text in rows
    ]
    expected = Counter()
    for lang in {doc[0] for doc in docs}:
        lang_docs = [
            (source, terms) for doc_lang, source, terms in docs if doc_lang == lang
        ]
        doc_freqs = Counter(term for _, terms in lang_docs for term in set(terms))
        vocabulary = [
            term for term, count in doc_freqs.items() if count >= min_doc_freq
        ]
        counts = {
            source: Counter(
                t
                for doc_source, terms in lang_docs
                if doc_source == source
                for t in terms
            )
            for source, _ in lang_docs
        }

        def compute_smoothed_probs(term_freqs: Counter) -> dict[str, int]:
            total = sum(term_freqs[term] + 5 for term in vocabulary)
            return {
                term: 1 + 10**9 * (term_freqs[term] + 5) // total for term in vocabulary
            }

        baseline, source_probs = compute_smoothed_probs(
            sum(counts.values(), Counter())
        ), {key: compute_smoothed_probs(counts[key]) for key in counts}
        for source, p in source_probs.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocabulary)
                for other, q in source_probs.items()
                if other != source
            }
            excess = {
                term: p[term] - baseline[term]
                for term in vocabulary
                if counts[source][term] and p[term] > baseline[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", excess, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                expected.update(
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                )
    return expected


def make_source_df(spark, rows: list[tuple]):
    extra_columns = {
        name: F.lit(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "term", "value", "item", "part")
    }
    return spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).withColumns(extra_columns)


@given(strategies.text())
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_term_counts_match_regex_tokenization(text):
    assert term_counts(text.encode()) == Counter(
        term.encode() for term in extract_terms(text)
    )


@pytest.mark.parametrize("block", [2, 2_048], ids=["many_tiles", "one_tile"])
def test_audit_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 5 * block)
    rng = Random(1)
    words = [
        *generate_text(1, 30).split(),
        "Éa",
        "éa",
        "ZED",
        "zed",
        "😀",
        "￮",
        "a\xa0b",
    ]
    rows = [
        (
            rng.choice(["en", None, ""]),
            source,
            "7, ".join(rng.choices(words[i % 7 :], k=12)),
        )
        for i, source in enumerate(
            ["hot"] * 60 + ["a", "b", "é", None, "", "😀", "￮"] * 6
        )
    ]
    rows += [
        ("en", "mute", None),
        ("en", "blank", ""),
        ("en", "long", generate_text(1, 30_000)),
        *[rows[0]] * 3,
    ]
    rows += [
        ("few", "a", "once"),
        ("few", "b", "only"),
        ("alone", "a", "word"),
        *[("tied", "a", "😀 ￮")] * 4,
    ]
    rows += [("tied", "b", "other")] * 4
    assert counted(
        audit_sources(make_source_df(spark, rows), least_documents=4, top_terms=6)
    ) == reference_audit(rows, 4, 6)


def test_empty_input_returns_no_rows(spark):
    assert counted(audit_sources(make_source_df(spark, []))) == {}


def test_smoothed_probability_is_exact_when_int64_would_overflow(spark):
    count = 3 * 10**13 + 1
    occurrences = 7 * 10**13
    num_terms = 10**8
    counts_df = spark.createDataFrame(
        [(count, occurrences, num_terms)], "count long, occurrences long, terms long"
    )
    (probability,) = counts_df.select(
        source_divergence._smoothed_probability(F.col("count"), "occurrences")
    ).first()
    assert probability == 1 + 10**9 * (count + 5) // (occurrences + 5 * num_terms)


def test_query_matches_reference_sql(spark, usual_portions):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    actual = queries.source_divergence(spark, data_dir("sf0.01")).toArrow()
    assert len(actual) > 2_000
    assert normalise_result(actual) == normalise_result(
        connection.sql(SOURCE_DIVERGENCE_SQL).to_arrow_table()
    )
