"""Audit how each source's term distribution differs from those of other sources and of its language overall.

A single `bytes.translate` call lowercases the text and replaces separators with spaces, `bytes.split` tokenizes it,
and a per-document `Counter` provides both term and document frequencies. Counts are sparse: only terms that occur in
a source produce rows. All arithmetic uses integers, so results do not depend on summation order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide, integer_divide
from catchwork.llm.arrays import rebatch_by_bytes, readable_text
from catchwork.llm.tables import stored, working_tables
from catchwork.operators.keyed import join_lookup, top_n_per_group

MIN_DOCUMENT_FREQUENCY = 30
# Additive smoothing: the pseudocount added to every vocabulary term in each source.
SMOOTHING = 5
# Probabilities are fixed-point integers with this scale factor.
PROBABILITY_SCALE = 1_000_000_000
TOP_TERMS = 50
# Approximate block sizes. Each task compares two blocks of sources over one block of terms.
BLOCK_SOURCES = 64
BLOCK_TERMS = 2_048

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "term_block", "lower_block", "upper_block"]
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


def term_counts(text: bytes) -> Counter[bytes]:
    """Count the terms in UTF-8 text. A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased."""
    return Counter(text.translate(_BYTE_NORMALIZATION_TABLE).split())


def _count_terms_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        terms, counts, sizes = [], [], []
        for doc_counts in map(term_counts, batch["text"].to_pylist()):
            terms += doc_counts
            counts += doc_counts.values()
            sizes.append(len(doc_counts))
        group_keys = batch.select(_GROUP_KEYS).take(
            np.repeat(np.arange(len(sizes)), sizes)
        )
        columns = [
            *group_keys.columns,
            pa.array(terms, pa.string()),
            pa.array(counts, pa.int64()),
        ]
        grouped = pa.table(columns, [*_GROUP_KEYS, "term", "count"]).group_by(
            [*_GROUP_KEYS, "term"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum"), ("count", "count")])
        yield from totals.rename_columns(
            {"count_sum": "count", "count_count": "documents"}
        ).to_batches()


def _count_frequent_terms(texts_df: DataFrame, least_documents: int) -> DataFrame:
    """Return each vocabulary term's per-source `count` and its `lang_count`. `is_first` flags one source per term."""
    partial_df = texts_df.mapInArrow(
        _count_terms_by_group,
        "lang string, source string, term string, count long, documents long",
    )
    counts_df = partial_df.groupBy(*_GROUP_KEYS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )
    # Frequent terms cannot skew this window: after aggregation, a term has at most one row per source.
    term_window = Window.partitionBy("lang", "term")
    lang_stats = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": F.col("source") == F.min("source").over(term_window),
    }
    return (
        counts_df.withColumns(lang_stats)
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )


def _smoothed_probability(count: Column, total_col: str) -> Column:
    """Return `count` / `total_col` as a smoothed fixed-point probability, using decimals to avoid overflow."""
    smoothed_count = count.cast("decimal(20, 0)") + SMOOTHING
    return 1 + integer_divide(
        smoothed_count * PROBABILITY_SCALE,
        F.col(total_col) + SMOOTHING * F.greatest("terms", F.lit(1)),
    )


def _compute_source_stats(texts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return `occurrences` and language-level totals per language and source, including sources with no terms."""
    source_stats_df = (
        texts_df.select(_GROUP_KEYS)
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy(_GROUP_KEYS)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("occurrences"),
            F.count_if("is_first").alias("terms"),
        )
    )
    lang_window = Window.partitionBy("lang")
    lang_totals = {
        "lang_occurrences": F.sum("occurrences"),
        "terms": F.sum("terms"),
        "sources": F.count("*"),
    }
    return source_stats_df.withColumns(
        {name: total.over(lang_window) for name, total in lang_totals.items()}
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute the tile's contribution to each source pair's L1 distance, relative to a zero-count baseline.

    The first term block also adds the baseline itself: the distance if every vocabulary term were absent from both.
    """
    lang, term_block, lower_block, upper_block, vocab_size = (
        tile[name][0].as_py() for name in (*_TILE_KEYS, "terms")
    )
    sources, terms = (
        tile[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_idx = sources.indices.to_numpy()
    unseen_probs, blocks = (
        tile[name].to_numpy()[np.unique(source_idx, return_index=True)[1]]
        for name in ("absent", "block")
    )
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    probs[source_idx, terms.indices.to_numpy()] = tile["share"].to_numpy()

    baseline_offset = np.abs(unseen_probs[:, None] - unseen_probs) * (
        vocab_size * (term_block == 0) - len(terms.dictionary)
    )
    distances = (
        np.array([np.abs(probs - source_probs).sum(axis=1) for source_probs in probs])
        + baseline_offset
    )
    left, right = np.nonzero(
        (blocks[:, None] != blocks)
        if lower_block != upper_block
        else ~np.eye(len(blocks), dtype=bool)
    )
    columns = [
        pa.repeat(lang, len(left)),
        *map(sources.dictionary.take, (left, right)),
        distances[left, right],
    ]
    return pa.table(columns, [*_GROUP_KEYS, "item", "value"])


def _compute_l1_distances(source_stats_df: DataFrame, probs_df: DataFrame) -> DataFrame:
    """Compute the L1 distance between the term distributions of each pair of sources in a language."""
    num_term_blocks = F.greatest(ceil_divide(F.col("terms"), BLOCK_TERMS), F.lit(1))
    num_source_blocks = ceil_divide(F.col("sources"), BLOCK_SOURCES)
    unseen_prob = _smoothed_probability(F.lit(0), "occurrences")
    # Use the empty term, which never occurs in a text, as a placeholder so every source appears in every term block.
    placeholders_df = source_stats_df.withColumns(
        {"term": F.lit(""), "share": unseen_prob}
    ).withColumn("term_block", F.explode(F.sequence(F.lit(0), num_term_blocks - 1)))
    bucketed_df = probs_df.withColumn(
        "term_block", F.pmod(F.xxhash64("term"), num_term_blocks)
    ).select(placeholders_df.columns)
    tiles_df = (
        bucketed_df.union(placeholders_df)
        .withColumns(
            {
                "absent": unseen_prob,
                "block": F.pmod(F.xxhash64("source"), num_source_blocks),
            }
        )
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_source_blocks - 1)))
        .withColumns(
            {
                "lower_block": F.least("block", "met"),
                "upper_block": F.greatest("block", "met"),
            }
        )
        .select(*_TILE_KEYS, "terms", "source", "block", "absent", "term", "share")
    )
    partial_df = tiles_df.groupBy(_TILE_KEYS).applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    return partial_df.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs_df: DataFrame,
    least_documents: int = MIN_DOCUMENT_FREQUENCY,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compute pairwise source distances and each source's most overrepresented terms.

    Reads `text`, `lang` and `source`, and returns `lang`, `source`, `part`, `item`, `value` and `rank`.

    A language's vocabulary consists of the terms that occur in at least `least_documents` of its documents. A term's
    probability in a source, or in the language overall, is
    `1 + PROBABILITY_SCALE * (count + SMOOTHING) // (total count + SMOOTHING * vocabulary size)`.

    - Where `part` is 'pair', `item` is another source in the same language and `value` is the L1 distance between
      their term distributions: 0 for identical sources, and nearly `2 * PROBABILITY_SCALE` for disjoint ones.
    - Where `part` is 'term', `item` is one of the source's `top_terms` most overrepresented terms and `value` is its
      probability in the source minus its probability in the language.

    Ranks start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes. A null text, language or
    source is treated as ''. Sources with no terms are still compared. Texts are never truncated, duplicate rows are
    counted each time, other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs_df.select(
        *map(readable_text, _GROUP_KEYS), readable_text().cast("binary")
    ).toDF(*_GROUP_KEYS, "text")
    sort_order = [F.desc("value"), "item"]
    with working_tables(docs_df.sparkSession) as store:
        counts_df = store(_count_frequent_terms(texts_df, least_documents), bulky=True)
        source_stats_df = store(_compute_source_stats(texts_df, counts_df))
        probs_df = join_lookup(
            counts_df, source_stats_df, _GROUP_KEYS, "inner"
        ).withColumn("share", _smoothed_probability(F.col("count"), "occurrences"))
        pairs_df = _compute_l1_distances(source_stats_df, probs_df).withColumn(
            "place",
            F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(*sort_order)),
        )
        excess_prob = F.col("share") - _smoothed_probability(
            F.col("lang_count"), "lang_occurrences"
        )
        overrepresented_df = probs_df.select(
            *_GROUP_KEYS, F.col("term").alias("item"), excess_prob.alias("value")
        ).where(F.col("value") > 0)
        dfs_by_part = {
            "pair": pairs_df,
            "term": top_n_per_group(
                overrepresented_df, _GROUP_KEYS, sort_order, top_terms
            ),
        }
        pairs_df, terms_df = (
            df.select(
                *_GROUP_KEYS,
                F.lit(part).alias("part"),
                "item",
                "value",
                F.col("place").alias("rank"),
            )
            for part, df in dfs_by_part.items()
        )
        return stored(pairs_df.union(terms_df))
