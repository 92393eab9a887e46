"""Byte-pair encoding and decoding of documents, matching the `tokenizers` library token for token.

Texts are progressively split into independent segments: at whitespace, into pre-tokenizer words,
and at byte pairs that occur in no token. Each distinct segment is encoded once, and the IDs are concatenated.
IDs are packed as little-endian unsigned 32-bit integers, the format training jobs read. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catchwork.llm.arrays import (
    to_binary_array,
    concat_groups,
    flat,
    map_distinct_values,
    readable_text,
    split_before,
    make_arrow_udf,
)
from catchwork.llm.bpe_merges import TOKEN_ID, MergeTable, spelled_bytes

ID_BYTES = np.dtype(TOKEN_ID).itemsize

# Supported pre-tokenizer patterns: GPT-2 (words keep their leading space) and CLIP (words get an end-of-word suffix).
_GPT2_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CLIP_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Cyrillic, common punctuation and ideographs are already in NFC and stable across recent Unicode versions.
# All other characters fall back to the `tokenizers` library's own tables for normalization and classification.
_UNSAFE_CHAR_PATTERN = "[^\\x00-ɏЀ-џ‐-‧一-龥]"


def _parse_pretokenizer_config(config: dict) -> tuple[str, bool]:
    """Validate a tokenizer config and return its word pattern and whether it lowercases text."""
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
    clip_split = {
        "type": "Split",
        "pattern": {"Regex": _CLIP_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    clip_normalizers = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]
    clip_pipeline = (
        {"type": "Sequence", "normalizers": clip_normalizers},
        {
            "type": "Sequence",
            "pretokenizers": [clip_split, byte_level | {"use_regex": False}],
        },
    )
    unsupported_options = [
        config["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    pipeline = config["normalizer"], config["pre_tokenizer"]
    component_types = config["model"]["type"], (config["decoder"] or byte_level)["type"]
    if (
        component_types != ("BPE", "ByteLevel")
        or any(unsupported_options)
        or pipeline not in (clip_pipeline, (None, byte_level))
    ):
        raise ValueError(
            "Only byte-level BPE files with spaced words, or with lower-cased bare words, are supported"
        )
    return (
        (_CLIP_WORD_PATTERN, True)
        if pipeline == clip_pipeline
        else (_GPT2_WORD_PATTERN, False)
    )


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file. The file is read only on the driver."""

    def __init__(self, tokenizer_path: str):
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        pattern, self._lower_case = _parse_pretokenizer_config(config)
        self._word = regex.compile(pattern)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, key=len)[::-1])) or '(?!)'})"
        )
        self._special_texts = pa.array(list(special_tokens), pa.string())
        self._special_ids = to_binary_array(
            np.array(list(special_tokens.values()), TOKEN_ID),
            np.arange(len(special_tokens) + 1),
        )

        token_to_bytes, self._gap = (
            (spelled_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        # All IDs beyond the vocabulary map to an extra, empty entry at the end.
        token_bytes = (
            bytes_by_id[token_id] + self._gap if token_id in bytes_by_id else b""
            for token_id in range(max(bytes_by_id) + 2)
        )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs. Special tokens in the text are recognized, but none are added."""
        chunks, text_offsets = split_before(texts, b" \n")
        return concat_groups(
            map_distinct_values(self._encode_chunks, chunks), text_offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs, including special tokens. Unknown IDs are skipped."""
        ids, text_offsets = flat(token_ids, TOKEN_ID)
        text_bytes = concat_groups(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1)),
            text_offsets,
        )
        return pa.array(
            (
                raw.removesuffix(self._gap).decode(errors="replace")
                for raw in text_bytes.to_pylist()
            ),
            "string",
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.to_numpy(zero_copy_only=False)
        words = list(
            map(
                self._word.findall, map(str.lower, texts) if self._lower_case else texts
            )
        )
        needs_fallback = pc.match_substring_regex(chunks, _UNSAFE_CHAR_PATTERN)
        for special_token in self._special_texts.to_pylist():
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        for index in np.flatnonzero(needs_fallback):
            words[index] = self._unusual_words(texts[index])

        words = pa.array(words, pa.list_(pa.string()))
        special_ids = self._special_ids.take(
            pc.index_in(words.values, self._special_texts)
        )
        return concat_groups(
            pc.coalesce(special_ids, self._merges.encode(words.values)),
            words.offsets.to_numpy(),
        )

    def _unusual_words(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._lower_case else part
                )
                words += [
                    spelled_bytes(word).decode()
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add a `token_ids` column with the packed token IDs of the full `text`. Null or empty text yields no tokens."""
    return docs.withColumn(
        "token_ids", make_arrow_udf(tokenizer.encode, "binary")(readable_text())
    )


def decode(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add a `decoded` column with the text of `token_ids`. Null decodes to '', and a truncated character to U+FFFD."""
    return df.withColumn(
        "decoded",
        make_arrow_udf(tokenizer.decode, "string")(F.coalesce("token_ids", F.lit(b""))),
    )


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass, to inspect each text as a model will receive it."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, tokenizer.decode(token_ids)], ["token_ids", "decoded"]
        )

    result = make_arrow_udf(encode_and_decode, "token_ids binary, decoded string")(
        readable_text()
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
