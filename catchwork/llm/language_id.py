"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in the tree.
If it was never seen in that context, the coder adds an escape cost (method C) and backs off to the next shorter
context, excluding bytes already ruled out. The final fallback is uniform over the remaining bytes. Counts are frozen
during scoring, and the predicted language is the one that encodes the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwork.llm.arrays import (
    flat,
    rebatch_by_bytes,
    readable_text,
    sums,
    make_arrow_udf,
)
from catchwork.llm.tables import working_tables

UNDETERMINED = "und"
MAX_CONTEXT_LENGTH = 3
MIN_CONTEXT_FREQUENCY = 1e-4
MOST_TREE_ENTRIES = 20_000_000
BLOCK_BYTES = 1 << 21

# A symbol is a byte value plus one; 0 pads the start of a text. A context is packed as a 1 bit followed by its symbols.
_SYMBOL_BITS = 9
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
# Sum code lengths as fixed-point integers so that a text's total does not depend on the other texts in the batch.
_UNITS_PER_BIT = 1 << 24


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's integer-packed n-grams (a byte and the `order` bytes before it) and its text offsets."""
    data, offsets = flat(texts)
    for block_start in range(0, len(data), BLOCK_BYTES):
        overlap = min(block_start, order)
        symbols = (
            data[block_start - overlap : block_start + BLOCK_BYTES].astype(np.int64) + 1
        )
        ngrams = symbols.copy()
        for lag in range(1, order + 1):
            ngrams[lag:] |= symbols[:-lag] << _SYMBOL_BITS * lag
        ngrams = ngrams[overlap:]
        for position in range(order):
            prefix_idx = offsets[:-1] + position - block_start
            ngrams[prefix_idx[(prefix_idx >= 0) & (prefix_idx < len(ngrams))]] &= (
                1 << _SYMBOL_BITS * (position + 1)
            ) - 1
        yield ngrams, np.clip(offsets - block_start, 0, len(ngrams))


def _encode_context(history: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    leading_bit = 1 << _SYMBOL_BITS * length
    return leading_bit | history & leading_bit - 1


class ContextTree:
    """PPM counts for one language, built from rows of `length`, `context`, `symbol` and `count`."""

    def __init__(self, entries: pd.DataFrame):
        length, context, symbol, self._counts = (
            entries[["length", "context", "symbol", "count"]].to_numpy("i8").T
        )
        node_idx, contexts = pd.factorize(context)
        self._contexts = pd.Index(contexts)
        self._entries = pd.Index(context << _SYMBOL_BITS | symbol)
        self._totals = np.bincount(node_idx, self._counts)
        self._kinds = np.bincount(node_idx)
        parent_entry_idx = self._entries.get_indexer(
            _encode_context(context, np.maximum(length - 1, 0)) << _SYMBOL_BITS | symbol
        )
        self._ruled_out = np.bincount(node_idx, self._counts[parent_entry_idx])
        self._unseen_bytes = 256 - np.count_nonzero(length == 0)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits, excluded_counts = np.zeros((2, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for length in range(order, -1, -1):
            context = _encode_context(ngrams >> _SYMBOL_BITS, length)
            node_idx = self._contexts.get_indexer(context)
            active_idx = np.flatnonzero(is_pending & (node_idx >= 0))
            node_idx = node_idx[active_idx]
            entry_idx = self._entries.get_indexer(
                context[active_idx] << _SYMBOL_BITS | ngrams[active_idx] & _SYMBOL_MASK
            )
            weight = np.where(
                entry_idx >= 0, self._counts[entry_idx], self._kinds[node_idx]
            )
            bits[active_idx] += np.log2(
                (
                    self._totals[node_idx]
                    - excluded_counts[active_idx]
                    + self._kinds[node_idx]
                )
                / weight
            )
            is_pending[active_idx], excluded_counts[active_idx] = (
                entry_idx < 0,
                self._ruled_out[node_idx],
            )
        return bits + is_pending * np.log2(self._unseen_bytes)


@dataclass(frozen=True)
class LanguageModels:
    """Context trees keyed by language, in tie-breaking order."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        total_units = np.zeros((len(texts), len(self.trees)), np.int64)
        for ngrams, offsets in _iter_ngram_blocks(texts, self.order):
            inverse_idx, unique_ngrams = pd.factorize(ngrams)
            for language_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(
                    tree.code_lengths(unique_ngrams, self.order) * _UNITS_PER_BIT
                ).astype(np.int64)
                total_units[:, language_idx] += sums(costs[inverse_idx], offsets)
        return total_units / _UNITS_PER_BIT

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, its probability across all languages, and its code length."""
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        language = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return pa.StructArray.from_arrays(
            [language, score, min_bits], ["lang_pred", "score", "code_bits"]
        )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        for language in batch["lang"].unique():
            for ngrams, _ in _iter_ngram_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                yield pa.record_batch(
                    [pa.repeat(language, len(counts)), unique_ngrams, counts],
                    ["lang", "gram", "count"],
                )


def train_language_models(
    labeled_docs: DataFrame,
    order: int = MAX_CONTEXT_LENGTH,
    least_share: float = MIN_CONTEXT_FREQUENCY,
) -> LanguageModels:
    """Train one PPM model per language on every byte of the rows with a non-null `lang`, including duplicates.

    A context of up to `order` bytes is kept if it precedes at least `least_share` of the language's bytes; otherwise
    the model backs off to a shorter suffix. This bounds the tree size for any corpus size. If the trees total more
    than `MOST_TREE_ENTRIES` entries, they are not collected and a ValueError asks for a larger `least_share`.
    """
    if not 0 <= order <= 5:
        raise ValueError("Contexts can be 0 to 5 bytes long")
    texts = labeled_docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), readable_text().alias("text")
    )
    ngram_counts = texts.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, count bigint"
    )
    history = F.shiftright("gram", _SYMBOL_BITS)
    contexts = F.array(
        *(
            history % bit + bit
            for bit in (1 << _SYMBOL_BITS * n for n in range(order + 1))
        )
    )
    symbol = F.col("gram").bitwiseAND(_SYMBOL_MASK).alias("symbol")
    with working_tables(labeled_docs.sparkSession) as store:
        entries = store(
            ngram_counts.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .select(
                "lang",
                F.posexplode(contexts).alias("length", "context"),
                symbol,
                "count",
            )
            .groupBy("lang", "length", "context", "symbol")
            .agg(F.sum("count").alias("count"))
        )
        language_sizes = (
            entries.where(F.col("length") == 0)
            .groupBy("lang")
            .agg(F.sum("count").alias("language_bytes"))
        )
        frequent_entries = (
            entries.withColumn(
                "seen", F.sum("count").over(Window.partitionBy("lang", "context"))
            )
            .join(language_sizes, "lang")
            .where(F.col("seen") >= least_share * F.col("language_bytes"))
        )
        if (
            entries.count() > MOST_TREE_ENTRIES
            and frequent_entries.count() > MOST_TREE_ENTRIES
        ):
            raise ValueError(
                "The context trees are too large to send to every task; raise least_share"
            )
        by_language = (
            frequent_entries.select(entries.columns)
            .toArrow()
            .to_pandas()
            .groupby("lang")
        )
    return LanguageModels(
        {language: ContextTree(rows) for language, rows in by_language}, order
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, its probability `score` and its `code_bits`, using only `text` and without a shuffle.

    Ties are broken alphabetically. If a text is null or has no letters, or if no languages were trained, the result
    is 'und' with a score of 0 and a null code length.
    """
    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "code_bits": F.lit(None).cast("double"),
    }
    if not models.trees:
        return docs.withColumns(defaults)
    prediction = make_arrow_udf(
        models.predict, "lang_pred string, score double, code_bits double"
    )(readable_text())
    has_letter = F.col("text").rlike(r"\p{L}")
    return docs.withColumns(
        {
            name: F.when(has_letter, prediction[name]).otherwise(value)
            for name, value in defaults.items()
        }
    )
