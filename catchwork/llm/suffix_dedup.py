"""Exact substring deduplication: remove every repeated passage in a corpus using a partitioned suffix array.

A *window* is a fixed-length byte substring of a text, and its *seed* is its minimizer: the smallest hash among its
shorter substrings. Equal windows have equal seeds, so Spark can partition suffixes by seed, and a window with a unique
seed needs no sorting. Adjacent windows usually share a seed and are shuffled as one *span*, whose digest is stored in
the `stretch` column. Each task sorts the suffixes of its spans by bucket-pointer refinement and reports the windows
that end up in the same bucket. Seeds only control partitioning, so seed collisions cannot cause false matches.

Duplicate spans are counted before the shuffle and sorted only once. A skewed seed with too many distinct spans, such
as at the boundary of a very common passage, is repartitioned by longer seeds, and ultimately by the full window.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.text import or_empty
from catchwork.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat,
    rebatch_by_bytes,
    find_run_offsets,
    sums,
    make_arrow_udf,
)
from catchwork.llm.suffix_sort import find_repeated_runs, iter_seed_runs
from catchwork.llm.tables import (
    Store,
    join_results,
    repartition_for_write,
    stored,
    working_tables,
)
from catchwork.operators.columns import with_columns_evaluated_once
from catchwork.operators.keyed import join_lookup, repartition_by_key

WINDOW_BYTES = 200
# Seed length for each partitioning pass, as a fraction of the window size.
SEED_LENGTH_RATIOS = (0.32, 0.9, 1.0)
CROWDED_STRETCHES = 1024
SORT_BATCH_BYTES = 1 << 16

_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_spans(
    docs_df: DataFrame, window: int = WINDOW_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that occurs more than once in the corpus.

    Adds `removed_spans`, the maximal removed byte ranges as half-open [`start`, `stop`) offsets, and `kept_bytes`.
    All occurrences are removed, including the first. They may overlap or fall within the same text, but never cross
    document boundaries. Null, empty and short texts are unaffected, and duplicate rows count as repeats. With
    `whole_characters`, partially covered characters are removed entirely so that the output is valid UTF-8.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte")
    content = or_empty("text").cast("binary")
    join_key = F.struct("doc_id", F.xxhash64(content).alias("text_hash"))
    seed_lengths = sorted({math.ceil(ratio * window) for ratio in SEED_LENGTH_RATIOS})
    with working_tables(docs_df.sparkSession) as store:
        repeats_df = _find_repeated_windows(
            docs_df.select(join_key.alias("key"), content.alias("content")),
            window,
            seed_lengths,
            store,
        )
        span = F.struct(
            "start", (F.col("start") + F.col("windows") + window - 1).alias("stop")
        )
        spans_df = stored(
            repeats_df.groupBy("key").agg(F.collect_set(span).alias("removed_spans"))
        )
    remove_spans_udf = make_arrow_udf(
        partial(_remove_spans, whole_characters), f"spans {_SPANS_SCHEMA}, kept binary"
    )
    result = remove_spans_udf(content, F.coalesce("removed_spans", F.array()))
    return join_results(docs_df, join_key, spans_df).withColumns(
        {"removed_spans": result["spans"], "kept_bytes": result["kept"]}
    )


def deduplicate_passages(docs_df: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated passages from `text`, dropping documents that consist entirely of repeats."""
    nested_df = docs_df.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_repeated_spans(nested_df, window, whole_characters=True)
    deduped_text = F.when(F.isnotnull("text"), F.col("kept_bytes").cast("string"))
    deduped_df = with_columns_evaluated_once(
        deduped_df,
        kept=deduped_text,
        stays=(F.size("removed_spans") == 0) | (deduped_text != ""),
    )
    return (
        deduped_df.where("stays")
        .select(F.col("row").withField("text", F.col("kept")).alias("row"))
        .select("row.*")
    )


def _find_repeated_windows(
    texts_df: DataFrame,
    window: int,
    seed_lengths: Sequence[int],
    store: Store,
    is_corpus: bool = True,
) -> DataFrame:
    """Return `key`, `start` and `windows` for each run of repeated windows in a table of `key` and `content`."""
    seed_bytes, *longer_seed_lengths = seed_lengths
    spans_df = _find_candidate_spans(texts_df, window, seed_bytes, store)
    spans_df = (
        store(spans_df, bulky=True)
        if is_corpus
        else store(repartition_for_write(spans_df))
    )
    distinct_df = store(
        spans_df.groupBy("seed", "stretch", "content").agg(
            F.count("*").alias("copies")
        ),
        bulky=is_corpus,
    )
    repeats_df = distinct_df.where(F.col("copies") > 1).select(
        "stretch", F.lit(0), F.length("content") - window + 1
    )

    if longer_seed_lengths:
        skewed_seeds_df = store(
            distinct_df.groupBy("seed")
            .count()
            .where(F.col("count") > CROWDED_STRETCHES)
        )
        if not skewed_seeds_df.isEmpty():
            skewed_spans_df = store(
                distinct_df.join(skewed_seeds_df, "seed", "semi").select(
                    F.col("stretch").alias("key"), "content"
                )
            )
            repeats_df = repeats_df.union(
                _find_repeated_windows(
                    skewed_spans_df, window, longer_seed_lengths, store, is_corpus=False
                )
            )
            distinct_df = distinct_df.join(skewed_seeds_df, "seed", "anti")
    partitioned_df = repartition_by_key(distinct_df, "seed").sortWithinPartitions(
        "seed"
    )
    repeats_df = repeats_df.union(
        partitioned_df.mapInArrow(
            partial(_suffix_sort_spans, window),
            "stretch binary, first bigint, windows bigint",
        )
    )

    occurrences_df = spans_df.join(
        repeats_df.toDF("stretch", "first", "windows"), "stretch"
    )
    return occurrences_df.select(
        "key", (F.col("start") + F.col("first")).alias("start"), "windows"
    )


def _find_candidate_spans(
    texts_df: DataFrame, window: int, seed_bytes: int, store: Store
) -> DataFrame:
    """Return `key`, `start`, `seed`, `content` and its digest `stretch` for spans whose seed occurs more than once."""
    key_ddl = f"key {texts_df.schema['key'].dataType.simpleString()}"
    runs_df = texts_df.mapInArrow(
        partial(_find_seed_runs, window, seed_bytes),
        f"{key_ddl}, seed bigint, start bigint, windows bigint, places bigint",
    )
    with working_tables(texts_df.sparkSession) as store_temp:
        runs_df = store_temp(runs_df, bulky=True)
        repeated_seeds_df = (
            runs_df.groupBy("seed")
            .agg(F.sum("places").alias("places"))
            .where(F.col("places") > 1)
            .select("seed")
        )
        candidate_runs = join_lookup(
            runs_df, repeated_seeds_df, "seed", "semi"
        ).groupBy("key")
        candidate_runs = store(
            candidate_runs.agg(
                F.collect_set(F.struct("seed", "start", "windows")).alias("runs")
            )
        )
    return texts_df.join(candidate_runs, "key").mapInArrow(
        partial(_extract_spans, window),
        f"{key_ddl}, start bigint, seed bigint, content binary, stretch binary",
    )


def _find_seed_runs(window: int, seed_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "content"):
        if blocks := list(iter_seed_runs(*flat(batch["content"]), window, seed_bytes)):
            row_idx, *columns = map(np.concatenate, zip(*blocks))
            yield pa.record_batch(
                [batch["key"].take(row_idx), *columns],
                ["key", "seed", "start", "windows", "places"],
            )


def _extract_spans(window: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "content"):
        data, offsets = flat(batch["content"])
        row_idx = batch["runs"].value_parent_indices()
        seeds, starts, window_counts = batch["runs"].flatten().flatten()
        buffer_starts = offsets[row_idx] + starts
        content = data.tobytes()
        spans = [
            content[a:b]
            for a, b in zip(
                buffer_starts.tolist(),
                (buffer_starts + window_counts + window - 1).tolist(),
            )
        ]
        digests = [hashlib.sha256(span).digest()[:16] for span in spans]
        binary_type = batch["content"].type
        yield pa.record_batch(
            [
                batch["key"].take(row_idx),
                starts,
                seeds,
                pa.array(spans, binary_type),
                pa.array(digests, binary_type),
            ],
            ["key", "start", "seed", "content", "stretch"],
        )


def _suffix_sort_spans(window: int, batches: Batches) -> Batches:
    for batch in _rebatch_by_seed(batches):
        # Skip seeds whose spans all have duplicates, since their windows are already known to repeat.
        seeds = batch["seed"].to_numpy()
        batch = batch.filter(np.isin(seeds, seeds[batch["copies"].to_numpy() == 1]))
        row_idx, starts, window_counts = find_repeated_runs(
            *flat(batch["content"]), window
        )
        yield pa.record_batch(
            [batch["stretch"].take(row_idx), starts, window_counts],
            ["stretch", "first", "windows"],
        )


def _rebatch_by_seed(batches: Batches) -> Batches:
    """Regroup rows sorted by seed into batches of about `SORT_BATCH_BYTES`, never splitting a seed across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        seed_offsets = find_run_offsets(batch["seed"].to_numpy())
        bounds = seed_offsets[
            find_run_offsets(
                flat(batch["content"])[1][seed_offsets[:-1]] // SORT_BATCH_BYTES
            )
        ]
        chunks = [batch[start:stop] for start, stop in zip(bounds, bounds[1:])]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _remove_spans(
    whole_characters: bool, contents: pa.Array, covered: pa.Array
) -> pa.Array:
    """Merge each text's overlapping spans, and keep the bytes outside them."""
    data, offsets = flat(contents)
    row_idx = covered.value_parent_indices().to_numpy()
    # Sorting starts and stops independently changes the spans but not their union.
    starts, stops = (
        np.sort(offsets[row_idx] + endpoints)
        for endpoints in covered.flatten().flatten()
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (row_idx[1:] != row_idx[:-1])
    row_idx, starts, stops = (
        row_idx[is_new_span],
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)],
    )

    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], stops - offsets[row_idx]], ["start", "stop"]
    )
    kept_offsets = offsets - sizes_to_offsets(sums(stops - starts, span_offsets))
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(span_offsets, spans),
            to_binary_array(kept_bytes, kept_offsets),
        ],
        ["spans", "kept"],
    )
