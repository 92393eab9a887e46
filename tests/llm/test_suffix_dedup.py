"""Tests for passage deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from catchwork.llm import queries, suffix_dedup, suffix_sort
from catchwork.llm.arrays import flat
from tests.llm.support import (
    counted,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    count_with_extra_columns,
)
from tests.support import data_dir, read_rows


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the expected (doc_id, removed_spans, kept_bytes) for each row."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded_texts
        for start in range(len(data) - window_size + 1)
    )
    expected = []
    for (doc_id, _), data in zip(rows, encoded_texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = True
        spans = tuple(
            run.span() for run in re.finditer(b"\1+", duplicate_mask.tobytes())
        )
        expected.append(
            (doc_id, spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes())
        )
    return expected


def assert_matches_brute_force(spark, rows: list[tuple], window_size: int) -> None:
    result_rows = suffix_dedup.remove_repeated_spans(
        documents(spark, rows), window_size
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result_rows
    )
    assert actual == Counter(brute_force(rows, window_size))
    assert all(row.key == "key" and row.content == "content" for row in result_rows)


@given(strategies.text("ab", max_size=120), strategies.integers(1, 130))
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_sorts_suffixes_to_exact_prefix_depth(text, depth):
    suffixes, ranks = suffix_sort.sort_suffixes(
        np.frombuffer(text.encode(), np.uint8), depth
    )
    prefixes = [text[start : start + depth] for start in range(len(text))]
    assert [prefixes[start] for start in suffixes] == sorted(prefixes)
    assert ranks.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


def test_each_window_has_one_seed_determined_by_its_content(monkeypatch):
    monkeypatch.setattr(suffix_sort, "BLOCK_WINDOWS", 37)
    rng = Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(80)] + [
        "a" * 900
    ]
    seed_by_window, windows = {}, []
    for block in suffix_sort.iter_seed_runs(
        *flat(pa.array(texts)), window=12, seed_bytes=5
    ):
        for text_index, seed, run_start, run_length, _ in zip(*block):
            for start in range(run_start, run_start + run_length):
                windows.append((text_index, start))
                assert (
                    seed_by_window.setdefault(
                        texts[text_index][start : start + 12], seed
                    )
                    == seed
                )
    assert windows == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 11)
    ]


def test_removes_only_repeats_of_at_least_window_size(spark):
    passage, other_passage, split_passage = (
        generate_text(seed, 90).replace("é", "e") for seed in (1, 2, 3)
    )
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{other_passage[:199]}>",
        f"[{other_passage[:199]}]",
    ]
    texts += [
        split_passage[:150],
        split_passage[150:300],
        split_passage[:300],
        "x" * 200,
        "y" * 201,
        "ab" * 3_000,
        f"{generate_text(4, 50)}|" * 2,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()], 200)


def test_skewed_seeds_are_repartitioned_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED_STRETCHES", 3)
    rng = Random(2)
    padding = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(301)]
    assert_matches_brute_force(
        spark,
        [
            (n, f"{padding[n]} a passage that all share {padding[n + 1]}")
            for n in range(300)
        ],
        20,
    )


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    # The adjacent characters share trailing or leading UTF-8 bytes, so the repeated span starts and ends mid-character.
    shared = generate_text(5, 60)
    rows = [
        (1, f"one é{shared}é end"),
        (2, f"two ĩ{shared}è stop"),
        (3, shared),
        (4, None),
        (5, ""),
        (None, "own"),
    ]
    deduplicated_df = suffix_dedup.deduplicate_passages(documents(spark, rows))
    assert get_physical_plan(deduplicated_df).count("ArrowEvalPython") == 1
    assert counted(deduplicated_df) == count_with_extra_columns(
        [(1, "one  end"), (2, "two  stop"), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_repeated_spans(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir("sf0.001"), "documents")
    ]
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(rows, brute_force(rows, 200))
    )
    assert counted(queries.repeated_passages(spark, data_dir("sf0.001"))) == expected
