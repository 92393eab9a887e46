"""Tests for the shuffle volume of the trigram similarity join, using synthetic names."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

from catchwork.operators.near_duplicates import find_pairs_by_trigram_similarity


def test_false_positive_candidate_pairs_are_not_shuffled(spark, shuffles):
    names = [
        ("".join(parts),)
        for parts in product(["bac", "def", "gih", "jok", "lum", "nyp"], repeat=4)
    ]
    similar_pairs = find_pairs_by_trigram_similarity(
        spark.createDataFrame(names, "text string"), Fraction(7, 10)
    )
    shuffled_pair_count = sum(
        count
        for columns, count in shuffles(similar_pairs)
        if {"text_a", "text_b"} <= set(columns)
    )
    assert 0 < shuffled_pair_count <= 2 * similar_pairs.count()
