"""Test tree-merge deduplication against grouping directly by text."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catchwork.llm import exact_dedup, queries
from catchwork.llm.statements import EXACT_COPIES_SQL
from catchwork.llm.tables import read_corpus_table
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    run_reference_sql,
    counted,
    documents,
    edge_case_rows,
    get_physical_plan,
    count_with_extra_columns,
)
from tests.support import data_dir

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "\na b",
    "a b ",
    "a b",
    "A b",
    "a\x1cb",
]


@pytest.mark.parametrize(("partitions", "rounds"), [(8, 1), (70, 3)])
def test_groups_are_independent_of_merge_round_count(
    spark, settings, partitions, rounds
):
    settings({"spark.sql.shuffle.partitions": partitions})
    skewed_rows = [
        (5_000 - i, "hot" if i % 3 else f"text {i % 400}") for i in range(3_000)
    ]
    docs_df = documents(
        spark, [*enumerate(WHITESPACE_VARIANTS), *skewed_rows, *edge_case_rows()]
    )
    result_df = exact_dedup.find_exact_duplicates(docs_df)
    assert get_physical_plan(result_df).count("Exchange shufflepartitionid") == rounds
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|SinglePartition", get_physical_plan(result_df)
    )
    assert counted(result_df) == run_reference_sql(EXACT_COPIES_SQL, docs_df)


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "sha256", lambda text: F.lit(b"same"))
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "ba"), (3, "ab")])
    )
    assert counted(result_df, "doc_id keep_id") == Counter([(1, 1), (2, 2), (3, 1)])


def test_keeps_one_unmodified_row_per_group(spark):
    expected_rows = [(1, "a\n b"), (3, None), (None, "c"), (5, "d"), (5, "e")]
    docs_df = documents(
        spark, [(2, "a b"), (None, "a b"), (4, ""), *expected_rows, *expected_rows]
    )
    assert counted(
        exact_dedup.drop_exact_duplicates(docs_df)
    ) == count_with_extra_columns(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    expected = run_reference_sql(
        EXACT_COPIES_SQL, read_corpus_table(spark, data_dir("sf0.01"))
    )
    assert counted(queries.exact_copies(spark, data_dir("sf0.01"))) == expected


def test_query_matches_python_grouping_by_whitespace_normalised_text(spark, tmp_path):
    rows = [
        *enumerate(WHITESPACE_VARIANTS),
        *(row for row in edge_case_rows() if row[0] is not None),
    ]
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        groups[
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), not n, digest)
        for digest, ids in groups.items()
        for n, doc_id in enumerate(ids)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert counted(queries.exact_copies(spark, str(tmp_path))) == Counter(expected)
