"""Tests that the key Bloom filter splits rows without false negatives or data loss."""

from __future__ import annotations

import pytest

from catchwork.operators import key_filter
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("words", "threshold", "most_passing"),
    [(1 << 19, "1m", 210), (2, "1m", 2_002), (1 << 19, "-1", 2_002)],
)
def test_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, settings, words, threshold, most_passing
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    values = [(None,), *((str(number),) for number in range(1_000))]
    keys_df, input_df = (
        spark.createDataFrame(rows, "key string") for rows in (values[:100], values * 2)
    )
    candidates_df, unmatched_df = key_filter.KeyBloomFilter(keys_df).split(input_df)
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(input_df)
    assert set(collect_sorted(unmatched_df)).isdisjoint(
        [*values[:100], *collect_sorted(candidates_df)]
    )
    assert candidates_df.count() <= most_passing
