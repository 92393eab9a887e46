"""Tests that sequence packing assigns each piece once, wastes little capacity and preserves document tokens."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catchwork.llm import packing, queries
from catchwork.llm.packing_plan import plan_sequences
from catchwork.llm.tables import resolve_tokenizer_path
from tests.llm.support import counted, documents, edge_case_rows
from tests.support import data_dir, read_rows


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        chunks = np.split(ids, range(capacity, len(ids), capacity))
        pieces += [
            (doc_id, index, index * capacity, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    return pieces


def sequence_lengths(packed_df) -> list[int]:
    """Return the token count of each sequence, asserting that it has no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        counted(packed_df, "sequence_id offset length").elements()
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@given(
    strategies.dictionaries(
        strategies.integers(1, 60),
        strategies.integers(1, 40) | strategies.integers(1, 10**11),
    ),
    strategies.integers(1, 20),
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_plan_allocates_one_slot_per_piece(histogram, num_groups):
    slot_counts, num_underfilled = Counter(), 0
    for pattern in plan_sequences(histogram, 60, num_groups):
        assert (
            0
            <= pattern.room
            == 60 - sum(length * count for length, count in pattern.slots)
        )
        num_underfilled += pattern.sequences * (pattern.room > 45)
        for length, count in pattern.slots:
            slot_counts[length] += pattern.sequences * count
    assert slot_counts == histogram and num_underfilled <= 1


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    # On this input, best-fit decreasing uses 11/9 of the optimal number of sequences.
    histogram = {510: 6_000, 270: 6_000, 260: 6_000, 230: 12_000}
    assert (
        sum(pattern.sequences for pattern in plan_sequences(histogram, 1_000)) < 11_000
    )
    triplets = {440: 3_000, 300: 3_000, 260: 3_000}
    assert (
        sum(pattern.sequences for pattern in plan_sequences(triplets, 1_000))
        < 3_000 * 1.02
    )


@pytest.mark.parametrize(
    "rows",
    [[(1, "a " * 63), (2, "a " * 64), *edge_case_rows()], []],
    ids=["odd", "empty"],
)
def test_packed_sequences_preserve_document_pieces(spark, tokenizer, rows):
    expected = expected_pieces(rows, 64)
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, rows), tokenizer, 64), 64
    )
    assert counted(packed_df, "doc_id piece start length token_ids") == Counter(
        expected
    )
    assert max(sequence_lengths(packed_df), default=0) <= 64

    actual = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), sequence.offsets[1:]
        )
        actual.update(
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        )
    assert actual == Counter((doc_id, ids) for doc_id, *_, ids in expected)


def test_skewed_lengths_pack_identically_with_and_without_broadcast(
    spark, settings, monkeypatch
):
    length = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") * 31 % 100 + 1)
    pieces_df = spark.range(30_000).withColumns(
        {"doc_id": "id", "piece": F.lit(0), "length": length, "rank": F.lit("own")}
    )
    packed_df = packing.pack_pieces(pieces_df, 100)
    token_counts = sequence_lengths(packed_df)
    assert (
        max(token_counts) <= 100
        and len(token_counts) <= 1.002 * sum(token_counts) / 100
    )

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(packing, "MOST_BROADCAST_PLACES", 0)
    assert counted(packing.pack_pieces(pieces_df.repartition(3), 100)) == counted(
        packed_df
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.createDataFrame(
                [(1, 0, n) for n in (0, 5, 9, None)],
                "doc_id int, piece int, length int",
            ),
            8,
        )


def test_query_packs_corpus_into_minimum_number_of_sequences(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir("sf0.01"), "documents")
    ]
    packed_df = queries.packed_pieces(spark, data_dir("sf0.01"))
    expected = Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 4096)
    )
    assert counted(packed_df, "doc_id piece start length ids_crc32") == expected
    token_counts = sequence_lengths(packed_df)
    assert max(token_counts) <= 4096 and len(token_counts) == math.ceil(
        sum(token_counts) / 4096
    )
