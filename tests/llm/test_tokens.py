"""Tests for token encoding, decoding and counting against Hugging Face Tokenizers and SentencePiece."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from catchwork.llm import bpe, queries
from catchwork.llm.bpe_merges import CHAR_TO_BYTE, MergeTable
from catchwork.llm.tables import resolve_tokenizer_path
from catchwork.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.support import (
    counted,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import data_dir, read_rows

BPE_FILES = [queries.BPE_FILE, "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'stlΣİßé́²7.!😀語▁\0",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
    "  ",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    | strategies.text(),
    min_size=1,
)


@cache
def both_tokenizers(name: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    return bpe.BpeTokenizer(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def reference_round_trip(
    text: str | None, name: str = queries.BPE_FILE
) -> tuple[bytes, str]:
    reference_tokenizer = both_tokenizers(name)[1]
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), reference_tokenizer.decode(
        ids, skip_special_tokens=False
    )


def assert_matches_reference(texts: list[str], name: str) -> None:
    tokenizer = both_tokenizers(name)[0]
    encoded = tokenizer.encode(pa.array(texts))
    assert list(zip(encoded.to_pylist(), tokenizer.decode(encoded).to_pylist())) == [
        reference_round_trip(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", BPE_FILES)
@given(TEXTS)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_round_trip_matches_reference_for_arbitrary_text(name, texts):
    assert_matches_reference(texts, name)


@pytest.mark.parametrize("name", BPE_FILES)
def test_round_trip_matches_reference_for_unicode_scripts_and_long_words(name):
    code_points = [
        *range(0x500),
        *range(0x2000, 0x2030),
        *range(0x500, 0xD800, 41),
        *range(0xE000, 0x20000, 59),
    ]
    long_words = [
        "a" * 20_001,
        generate_text(1, 4_000).replace(" ", ""),
        "=" * 97,
        "ab" * 48,
        "語" * 500,
    ]
    assert_matches_reference(
        [f"A{chr(code_point)}b {chr(code_point)}1" for code_point in code_points]
        + long_words,
        name,
    )


def test_words_are_split_only_at_unmergeable_byte_pairs():
    vocabulary = {
        token: token_id for token_id, token in enumerate([*CHAR_TO_BYTE, "ab", "abc"])
    }
    merges = MergeTable(vocabulary, [("a", "b"), ("ab", "c")], suffix="")
    assert merges.fragment_bounds(
        np.frombuffer(b"abcabxbc", "u1"), np.array([0, 8])
    ).tolist() == [0, 3, 5, 6, 8]
    (ids,) = merges.encode(pa.array(["abcabxbc"])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == [
        vocabulary[token] for token in ("abc", "ab", "x", "b", "c")
    ]


def test_decode_matches_reference_for_truncated_utf8_and_unknown_ids():
    (tokenizer, reference_tokenizer), ids = both_tokenizers("byte_bpe_50k.json"), [
        64,
        127,
        99_999,
        50_256,
    ]
    decoded = tokenizer.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [
        reference_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(queries.BPE_FILE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.BpeTokenizer(str(tmp_path / "other.json"))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_documents_are_encoded_and_decoded_without_a_shuffle(spark, tokenizer, rows):
    expected = Counter(
        (doc_id, "key", *reference_round_trip(text)) for doc_id, text in rows
    )
    docs_df = documents(spark, rows).withColumnRenamed("row", "token_ids")
    for result_df in (
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer),
        bpe.round_trip(docs_df, tokenizer),
    ):
        assert "Exchange" not in get_physical_plan(result_df)
        assert counted(result_df, "doc_id key token_ids decoded") == expected


def test_round_trip_query_matches_reference(spark):
    expected = Counter()
    for row in read_rows(data_dir("sf0.001"), "documents"):
        ids, text = reference_round_trip(row["text"])
        expected[
            row["doc_id"],
            len(ids) // 4,
            *(hashlib.sha256(raw).hexdigest() for raw in (ids, text.encode())),
        ] += 1
    assert counted(queries.bpe_round_trip(spark, data_dir("sf0.001"))) == expected


@cache
def unigram_models() -> tuple[UnigramCounter, SentencePieceProcessor, models.Unigram]:
    path = resolve_tokenizer_path(queries.PIECE_FILE)
    # Append a second trainer_spec to the protobuf to set the model type to unigram.
    processor = SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + b"\x12\x02\x18\x01"
    )
    scores = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(processor.vocab_size())
    ]
    # Control pieces must never match input, so prefix them with a space, which normalised text never contains.
    scores[:3] = [(f" {piece}", score) for piece, score in scores[:3]]
    return (
        UnigramCounter(path),
        processor,
        models.Unigram(scores, unk_id=0, byte_fallback=True),
    )


def unigram_tokens(text: str | None) -> int:
    _, processor, model = unigram_models()
    return len(model.tokenize(processor.normalize(text or "")))


@given(TEXTS)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_token_counts_match_optimal_segmentation(texts):
    assert unigram_models()[0].count(pa.array(texts)).to_pylist() == list(
        map(unigram_tokens, texts)
    )


def test_token_counts_match_sentencepiece_when_its_lower_precision_result_is_optimal():
    (counter, processor, model), rng = unigram_models(), Random(3)
    texts = [
        generate_text(seed, 6) + rng.choice(["", "\n", " <s>", "𐍈", "-" * (seed % 40)])
        for seed in range(3_000)
    ]

    def is_sentencepiece_optimal(text: str) -> bool:
        optimal_ids = [token.id for token in model.tokenize(processor.normalize(text))]
        return sum(map(processor.get_score, processor.encode(text))) == sum(
            map(processor.get_score, optimal_ids)
        )

    texts = list(filter(is_sentencepiece_optimal, texts))
    assert len(texts) > 2_950
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(len, processor.encode(texts, num_threads=1))
    )


def test_ties_prefer_longest_last_piece_and_consecutive_unknowns_are_merged(tmp_path):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Synthetic model in which the segmentations 'abc d' and 'a b cd' have the same score.
    scores = {"▁": -1, "a": -1, "b": -1, "c": -9, "d": -2, "abc": -2, "cd": -2}
    encoded_pieces = (
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + np.float32(score).tobytes()
        )
        for piece, score in scores.items()
    )
    (tmp_path / "tied.model").write_bytes(
        encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
        + b"".join(encoded_pieces)
    )
    path = str(tmp_path / "tied.model")
    texts = ["abcd", "a??b  ? abcd"]
    expected = list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    assert (
        UnigramCounter(path).count(pa.array(texts)).to_pylist() == expected == [4, 10]
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_per_document(spark, rows):
    result_df = count_tokens(
        documents(spark, rows).withColumnRenamed("row", "n_tokens"), unigram_models()[0]
    )
    assert counted(result_df, "doc_id key n_tokens") == Counter(
        (doc_id, "key", unigram_tokens(text)) for doc_id, text in rows
    )


def test_token_count_query_matches_reference(spark):
    rows = read_rows(data_dir("sf0.001"), "documents")
    expected = Counter(
        (row["doc_id"], unigram_tokens(row["text"]), len(row["text"].encode()))
        for row in rows
    )
    assert counted(queries.token_counts(spark, data_dir("sf0.001"))) == expected
