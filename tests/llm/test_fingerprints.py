"""Test sketch estimates against exact shingle containment and Jaccard similarity."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from catchwork.llm.fingerprints import (
    containment,
    fingerprint,
    merged,
    resemblance,
    sketch,
)
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
)


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def likeness(spark, pairs: list[tuple], fraction: float) -> list[tuple]:
    left = sketch("one", fraction)
    right = sketch("other", fraction)
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [
        tuple(row)
        for row in pairs_df.select(
            containment(left, right), resemblance(left, right)
        ).collect()
    ]


@pytest.mark.parametrize(("fraction", "error"), [(1, 1e-12), (1 / 8, 0.1)])
def test_estimates_are_accurate_for_very_different_text_lengths(spark, fraction, error):
    short = generate_text(1, 1_500)
    long = generate_text(2, 60_000)
    pairs = [
        (short, f"{long} {short}"),
        (short, f"{short[:4_500]} {long}"),
        (short, long),
        (short, short.upper()),
    ]
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    expected = [
        pytest.approx((len(a & b) / len(a), len(a & b) / len(a | b)), abs=error)
        for a, b in shingle_sets
    ]
    assert likeness(spark, pairs, fraction) == expected


def test_texts_without_sampled_hashes_match_only_if_words_are_equal(spark):
    pairs = [(None, " "), ("a b", "A\nB"), ("a b", "a c"), ("", "a")]
    assert likeness(spark, pairs, 1e-9) == [(1, 1), (1, 1), (0, 0), (0, 0)]


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = generate_text(3, 4_000).split()
    prefix_sketch, suffix_sketch, full_sketch = (
        sketch(F.lit(" ".join(part)), 1 / 8)
        for part in (words[:1_004], words[1_000:], words)
    )
    actual, expected = (
        spark.range(1)
        .select(merged(suffix_sketch, prefix_sketch)["hashes"], full_sketch["hashes"])
        .first()
    )
    assert actual == expected
    assert len(expected) == pytest.approx(4_000 / 8, rel=0.15) and max(expected) < 2**60


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_fingerprints_match_if_and_only_if_words_are_equal(spark, rows):
    result_df = fingerprint(documents(spark, rows).withColumnRenamed("row", "sketch"))
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|Exchange", get_physical_plan(result_df)
    )
    actual = [
        (tuple((row.text or "").split()), row.fingerprint)
        for row in result_df.collect()
    ]
    assert len(actual) == len(rows) and all(
        doc_fingerprint for _, doc_fingerprint in actual
    )
    assert (
        len(set(actual))
        == len(dict(actual))
        == len({doc_fingerprint for _, doc_fingerprint in actual})
    )


def test_containment_detects_short_texts_inside_longer_texts(spark):
    pairs = [
        (
            generate_text(seed, 20),
            f"{generate_text(seed, 20)} {generate_text(seed + 200, 300)}",
        )
        for seed in range(200)
    ]
    pairs_df = spark.createDataFrame(pairs, "part string, whole string")
    assert [
        score
        for (score,) in pairs_df.select(
            containment(sketch("part"), sketch("whole"))
        ).collect()
    ] == [1] * 200
