"""Count the tokens a unigram tokenizer would produce, without materializing them.

Aho-Corasick finds every vocabulary piece in a word in one pass. The Viterbi recurrence then tracks only the best
score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from catchwork.llm.arrays import (
    map_distinct_values,
    readable_text,
    split_before,
    sums,
    make_arrow_udf,
)

_SPACE_MARKER = "▁"


class UnigramCounter:
    """Token counter that loads a SentencePiece model as a unigram model, regardless of how it was trained.

    Follows the `tokenizers` library's unigram model: scores are summed in double precision, and ties at a position go
    to the path with the longest last piece. Unknown characters count as one token per byte, or as one token per run
    if the model has no byte fallback.
    """

    def __init__(self, model_file: str):
        self._processor = model = SentencePieceProcessor(model_file=model_file)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        alphabet = set("".join(scores))
        if (
            not alphabet <= scores.keys()
            or " " not in alphabet
            or any(" " in piece.lstrip(" ") for piece in scores)
        ):
            raise ValueError(
                "Pieces must stay within words, and each of their characters must be a piece"
            )
        self._has_byte_pieces = any(map(model.is_byte, range(model.vocab_size())))
        self._unknown_run = re.compile(f"([^{re.escape(''.join(sorted(alphabet)))}]+)")
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. Pieces never span words, so each distinct word is processed only once."""
        normalized = pa.array(
            [self._processor.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )
        words, per_text = split_before(
            pc.replace_substring(normalized, _SPACE_MARKER, " "), b" "
        )
        return pa.array(
            sums(map_distinct_values(self._count_words, words).to_numpy(), per_text)
        )

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._count_word(word) for word in words.to_numpy(zero_copy_only=False)],
            pa.int64(),
        )

    def _count_word(self, word: str) -> int:
        segments = self._unknown_run.split(word)
        unknown_runs = segments[1::2]
        num_unknown_tokens = len(
            "".join(unknown_runs).encode() if self._has_byte_pieces else unknown_runs
        )
        return sum(map(self._viterbi, segments[::2])) + num_unknown_tokens

    def _viterbi(self, segment: str) -> int:
        # Index `i` is the prefix up to and including character `i`; the extra slot at index -1 is the empty prefix.
        best_scores = [-math.inf] * len(segment) + [0.0]
        token_counts = [0] * len(best_scores)
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties as the tokenizer does.
        for end, (length, score) in self._pieces.iter(segment):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + 1,
                )
        return token_counts[len(segment) - 1]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add `n_tokens` without a shuffle. Null or empty texts have 0 tokens; BOS and EOS tokens are not counted."""
    return docs.withColumn(
        "n_tokens", make_arrow_udf(counter.count, "bigint")(readable_text())
    )
