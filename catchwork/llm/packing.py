"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram of at most
`capacity` rows. Spark then assigns the n-th piece of each length to the n-th planned position for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat,
    rebatch_by_bytes,
    concat_ranges,
    readable_text,
)
from catchwork.llm.bpe import BpeTokenizer
from catchwork.llm.bpe_merges import TOKEN_ID
from catchwork.llm.packing_plan import LENGTH_GROUPS, PackingPattern, plan_sequences
from catchwork.llm.tables import stored
from catchwork.operators.ordering import add_row_numbers

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MOST_BROADCAST_PLACES = 500_000

_PIECE_COLUMN_TYPES = {
    "doc_id": "bigint",
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "token_ids": "binary",
}
_PLACEMENT_COLUMNS = [
    "place_length",
    "first_rank",
    "stop_rank",
    "each",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return `doc_id`, `piece`, `start`, `length` and packed `token_ids`.

    Only documents longer than `capacity` tokens are split, into full pieces and a remainder. A null or empty text
    yields one piece containing only `end_id`. Duplicate rows yield duplicate pieces.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), readable_text().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, end_id),
        ", ".join(map(" ".join, _PIECE_COLUMN_TYPES.items())),
    )


def _tokenize_and_split(
    tokenizer: BpeTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        ids, offsets = flat(tokenizer.encode(batch["text"]), TOKEN_ID)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = (doc_lengths + capacity - 1) // capacity
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        start = piece_idx * capacity
        length = np.minimum(doc_lengths[doc_idx] - start, capacity)
        token_ids = to_binary_array(ids, sizes_to_offsets(length)).cast(
            batch["text"].type
        )
        yield pa.record_batch(
            [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype("i4"),
                start,
                length,
                token_ids,
            ],
            [*_PIECE_COLUMN_TYPES],
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, num_groups: int = LENGTH_GROUPS
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of `doc_id`, `piece` and `length`. Sequences fill contiguously from 0.

    Pieces of equal length are assigned in `doc_id`, `piece` order, and each duplicate row gets its own position.
    Raises ValueError if any length is null, below 1 or above `capacity`.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), bulky=True)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    placement_table = _places(plan_sequences(histogram, capacity, num_groups))
    placements = pieces.sparkSession.createDataFrame(placement_table)

    rows = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    ranked = add_row_numbers(rows, ["doc_id", "piece"], ["length"], "rank")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    pieces_per_sequence = F.col("each")
    join_condition = (
        (F.col("length") == F.col("place_length"))
        & (rank_in_slot >= 0)
        & (F.col("rank") < F.col("stop_rank"))
    )
    return ranked.join(
        (
            F.broadcast(placements)
            if len(placement_table) <= MOST_BROADCAST_PLACES
            else placements
        ),
        join_condition,
    ).select(
        "row.*",
        (F.col("first_sequence") + F.floor(rank_in_slot / pieces_per_sequence)).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + rank_in_slot % pieces_per_sequence * F.col("length")
        ).alias("offset"),
    )


def _places(patterns: list[PackingPattern]) -> pa.Table:
    """Return one row per pattern slot, with its rank range among pieces of that length, first sequence and offset."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_sequence in pattern.slots:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += pattern.sequences * pieces_per_sequence
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length] + 1,
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * pieces_per_sequence
        sequence_id += pattern.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
