"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Each text is one vector over all its terms, weighted as described in `term_weights`. A single block-max index finds its
nearest examples, which cast a similarity-weighted vote. A logistic curve fitted to the examples' leave-one-out votes
calibrates that vote into a probability.

Only the index of a bounded sample of examples is broadcast. Out-of-vocabulary terms scale all of a text's cosines by
the same factor, so the search ignores them. Their frequencies, which grow with the corpus, are joined before the vote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.llm.arrays import sizes_to_offsets, readable_text, make_arrow_udf
from catchwork.llm.block_max import BLOCK_ENTRIES, PostingBlock, BlockMaxIndex, invert
from catchwork.llm.expressions import sha256
from catchwork.llm.tables import Store, stored, working_tables
from catchwork.llm.term_weights import (
    TERM_COUNTS_SCHEMA,
    CorpusFrequencies,
    Vocabulary,
    compute_document_frequencies,
    explode_terms,
    compute_term_weights,
)
from catchwork.llm.terms import BATCH_SIZE_FRACTION, SparseRows, count_terms

MAX_EXAMPLES = 3_072
# An example has one posting per distinct term. Each posting adds at most 40 bytes to the index.
MAX_POSTINGS = 3_000_000
NEIGHBOURS = 15
TOXICITY_THRESHOLD = 0.3
# A neighbour's vote weight is its cosine similarity raised to this power.
SIMILARITY_EXPONENT = 3
# Every vote includes one non-toxic pseudo-example at this similarity, so distant neighbours cannot decide the result.
SMOOTHING_COSINE = 0.2

_BLOCK_SCHEMA = (
    "entries array<bigint>, terms array<int>, maxima array<double>, "
    "sizes array<smallint>, places array<smallint>, weights array<double>"
)
_EVIDENCE_SCHEMA = "array<struct<doc_id: bigint, cosine: double, toxic_share: double>>"
_SEARCH_RESULT_SCHEMA = (
    f"evidence {_EVIDENCE_SCHEMA}, shared_length double, {TERM_COUNTS_SCHEMA}"
)


class _ExampleIndex:
    """Worker-local nearest-neighbour index over the labelled examples."""

    def __init__(
        self, weights: pa.Table, entries: pa.Table, blocks: pa.Table, neighbours: int
    ):
        self._vocabulary = Vocabulary(weights)
        self._neighbours = neighbours
        self._labels = [entries[name].to_numpy() for name in ("doc_id", "toxic")]
        posting_blocks = (
            PostingBlock(*(cell.values.to_numpy() for cell in row))
            for row in zip(*blocks.columns)
        )
        self._index = BlockMaxIndex(posting_blocks, len(self._vocabulary))

    @classmethod
    def of(cls, shared: Broadcast) -> _ExampleIndex:
        """Return the index, building it once per worker and caching it in the broadcast value, which tasks reuse."""
        if "opened" not in shared.value:
            shared.value["opened"] = cls(*shared.value["parts"])
        return shared.value["opened"]

    def _evidence(self, entry_ids: np.ndarray, cosines: np.ndarray) -> pa.ListArray:
        doc_ids, labels = (column[entry_ids[cosines > 0]] for column in self._labels)
        matches = pa.StructArray.from_arrays(
            [doc_ids, cosines[cosines > 0], labels], ["doc_id", "cosine", "toxic_share"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.count_nonzero(cosines, axis=1)), matches
        )

    def left_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each example's label and its leave-one-out nearest neighbours."""
        for batch in batches:
            vectors = _vectorize_examples(self._vocabulary, batch)
            entry_ids, cosines = self._index.nearest(
                vectors, len(batch), self._neighbours + 1
            )
            is_other = entry_ids != batch["entry"].to_numpy()[:, None]
            is_neighbour = is_other & (is_other.cumsum(axis=1) <= self._neighbours)
            yield pa.record_batch(
                [batch["toxic"], self._evidence(entry_ids, cosines * is_neighbour)],
                ["toxic", "evidence"],
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's neighbours and norm over in-vocabulary terms only, plus its out-of-vocabulary counts."""
        vocab_counts, oov_counts = self._vocabulary.split(*count_terms(texts))
        vectors, norms = self._vocabulary.directions(vocab_counts, len(texts))
        evidence = self._evidence(
            *self._index.nearest(vectors, len(texts), self._neighbours)
        )
        columns = [
            evidence,
            norms,
            *_to_term_count_structs(oov_counts, len(texts)).flatten(),
        ]
        return pa.StructArray.from_arrays(
            columns, ["evidence", "shared_length", "terms", "counts"]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast index of `examples`, the `corpus` document frequencies, and the Platt scaling coefficients."""

    examples: Broadcast
    corpus: CorpusFrequencies
    intercept: float = -np.inf
    slope: float = 0.0


def _weighted_vote(evidence_column: str) -> Column:
    """Return the smoothed fraction of the total vote weight that comes from toxic examples."""

    def weighted_sum(
        initial: float, get_value: Callable[[Column], Column | int]
    ) -> Column:
        weighted_values = F.transform(
            evidence_column,
            lambda neighbour: neighbour["cosine"] ** SIMILARITY_EXPONENT
            * get_value(neighbour),
        )
        return F.aggregate(weighted_values, F.lit(initial), lambda acc, x: acc + x)

    return weighted_sum(0.0, lambda neighbour: neighbour["toxic_share"]) / weighted_sum(
        SMOOTHING_COSINE**SIMILARITY_EXPONENT, lambda _: 1
    )


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, toxic_rate: float
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method on Laplace-smoothed labels, returning the intercept and slope.

    The minority class is oversampled, so examples are reweighted to match the `toxic_rate` of all labels.
    """
    class_membership = np.array([labels, 1 - labels])
    class_totals = class_membership.sum(axis=1, keepdims=True)
    weights_by_class = (
        class_membership
        / np.where(class_totals > 0, class_totals, 1)
        * [[toxic_rate], [1 - toxic_rate]]
    )
    weighted_targets = (
        weights_by_class
        * [(class_totals[0] + 1) / (class_totals[0] + 2), 1 / (class_totals[1] + 2)]
    ).sum(axis=0)
    coefficients = np.zeros(2)
    features = np.stack([np.ones_like(votes), votes])
    sample_weights = weights_by_class.sum(axis=0)
    for _ in range(50):
        probabilities = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = features * sample_weights * probabilities * (
            1 - probabilities
        ) @ features.T + 1e-12 * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (weighted_targets - sample_weights * probabilities)
        )
        coefficients += step / max(1, np.abs(step).max() / 2)
    return tuple(coefficients.round(9).tolist())


def _to_term_count_structs(counts: SparseRows, texts: int) -> pa.StructArray:
    columns = counts.term, counts.value.astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(counts.bounds(texts), column) for column in columns
    ]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])


def _count_hashed_terms(texts: pa.Array) -> pa.StructArray:
    counts, hashes = count_terms(texts)
    return _to_term_count_structs(counts._replace(term=hashes[counts.term]), len(texts))


def _vectorize_examples(vocabulary: Vocabulary, examples: pa.RecordBatch) -> SparseRows:
    terms, counts = (
        examples[name].flatten().to_numpy() for name in ("terms", "counts")
    )
    text_ids = np.repeat(
        np.arange(len(examples)), examples["terms"].value_lengths().to_numpy()
    )
    vocab_counts, _ = vocabulary.split(
        SparseRows(text_ids, np.arange(len(terms)), counts), terms
    )
    return vocabulary.directions(vocab_counts, len(examples))[0]


def _build_posting_block(vocabulary: Vocabulary, examples: pa.Table) -> pa.Table:
    (batch,) = examples.sort_by("entry").combine_chunks().to_batches()
    block = invert(batch["entry"].to_numpy(), _vectorize_examples(vocabulary, batch))
    block = block._replace(terms=block.terms.astype(np.int32))
    return pa.table(
        [pa.ListArray.from_arrays([0, len(values)], values) for values in block],
        PostingBlock._fields,
    )


def _sample_labels(labels: DataFrame, num_labels: int, max_samples: int) -> DataFrame:
    """Sample up to `max_samples` labels in hash order, adding each one's rank as `place`."""
    doc_hash = F.xxhash64("doc_id")
    # Prefilter by hash so that only about twice the sample size reaches the single task that applies the limit.
    sample = (
        labels.where(F.pmod(doc_hash, F.lit(num_labels + 1)) <= 2 * max_samples)
        .orderBy(doc_hash, "doc_id")
        .limit(max_samples)
    )
    return sample.withColumn("place", F.monotonically_increasing_id())


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_samples: int, store: Store
) -> tuple[DataFrame, float]:
    """Return the term counts of each distinct sampled text, and the toxic rate across all labelled documents.

    Sampling alternates between toxic and clean documents, each in hash order; `place` is the rank within the class.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    mean_labels = store(
        mean_labels.join(docs.select("doc_id").hint("merge"), "doc_id", "semi")
    )
    is_toxic = F.col("toxic") >= 0.5
    num_toxic, num_clean, toxic_rate = mean_labels.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic), F.avg("toxic")
    ).first()
    candidates = _sample_labels(
        mean_labels.where(is_toxic), num_toxic, max_samples
    ).union(_sample_labels(mean_labels.where(~is_toxic), num_clean, max_samples))
    sampled_labels = candidates.orderBy("place", F.desc("toxic")).limit(max_samples)
    sampled_docs = docs.select("doc_id", readable_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = sampled_docs.groupBy("text").agg(
        F.min("doc_id").cast("bigint").alias("doc_id"),
        F.avg("toxic").alias("toxic"),
        F.min("place").alias("place"),
    )
    term_counts = texts.withColumns(
        {
            "counted": make_arrow_udf(_count_hashed_terms, TERM_COUNTS_SCHEMA)(
                F.col("text")
            ),
            "lot": F.xxhash64("text"),
        }
    )
    return (
        store(
            term_counts.select("lot", "doc_id", "toxic", "place", "counted.*"),
            bulky=True,
        ),
        toxic_rate or 0.0,
    )


def _entries(texts: DataFrame, most_examples: int, most_postings: int) -> pa.Table:
    """Select the texts that fit the size limits, assigning each an `entry` index in `doc_id` order and a `block`."""
    most_frequent_term = F.get(
        "terms", F.array_position("counts", F.array_max("counts")).cast("int") - 1
    )
    text_stats = texts.withColumns(
        {"size": F.size("terms"), "commonest": most_frequent_term}
    ).drop("terms", "counts")
    candidates = (
        text_stats.where(F.col("size").between(1, most_postings))
        .orderBy("place", "lot")
        .limit(most_examples)
        .toArrow()
    )
    selected = candidates.filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= most_postings
    )
    entries = selected.sort_by([("doc_id", "ascending"), ("lot", "ascending")])
    # Cluster texts into blocks by label, language and length to keep the block-max bounds tight.
    cluster_order = np.lexsort(
        [entries[name].to_numpy() for name in ("size", "commonest", "toxic")]
    )
    id_columns = {
        "entry": np.arange(len(entries)),
        "block": np.argsort(cluster_order) // BLOCK_ENTRIES,
    }
    return pa.table(
        {
            **{name: entries[name] for name in ("lot", "doc_id", "toxic", "size")},
            **id_columns,
        }
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    neighbours: int = NEIGHBOURS,
    most_postings: int = MAX_POSTINGS,
) -> ToxicityModel:
    """Train on `labels` with columns `doc_id` and `toxic` (0 or 1), using document frequencies from all `docs`.

    The examples are whole labelled documents, sampled alternately from the toxic and clean classes. The sample is
    capped at `most_examples` texts and `most_postings` postings, which bounds the broadcast size. Null labels, labels
    of unknown documents and texts without terms are skipped. A text with multiple labels becomes one example with the
    mean label. If there are no toxic examples, all scores are 0.
    """
    spark = docs.sparkSession
    corpus = compute_document_frequencies(docs)
    with working_tables(spark) as store:
        texts, toxic_rate = _sample_training_texts(docs, labels, most_examples, store)
        entries = _entries(texts, most_examples, most_postings)
        examples = texts.join(
            F.broadcast(
                spark.createDataFrame(entries.select(["lot", "entry", "block"]))
            ),
            "lot",
        )
        posting_counts, example_labels = (
            entries[name].to_numpy() for name in ("size", "toxic")
        )
        toxic_posting_rate = float(
            posting_counts @ example_labels / max(posting_counts.sum(), 1)
        )
        weights = (
            compute_term_weights(examples, "toxic", toxic_posting_rate, corpus)
            .toArrow()
            .sort_by("term")
        )
        vocabulary = Vocabulary(weights)
        blocks = examples.groupBy("block").applyInArrow(
            lambda group: _build_posting_block(vocabulary, group), _BLOCK_SCHEMA
        )
        index_broadcast = spark.sparkContext.broadcast(
            {"parts": (weights, entries, blocks.toArrow(), neighbours)}
        )
        pa.default_memory_pool().release_unused()
        if not example_labels.any():
            return ToxicityModel(index_broadcast, corpus)
        leave_one_out = examples.mapInArrow(
            lambda batches: _ExampleIndex.of(index_broadcast).left_out(batches),
            f"toxic double, evidence {_EVIDENCE_SCHEMA}",
        )
        calibration_data = (
            column.to_numpy()
            for column in leave_one_out.select(_weighted_vote("evidence"), "toxic")
            .toArrow()
            .columns
        )
    return ToxicityModel(
        index_broadcast, corpus, *_fit_platt_scaling(*calibration_data, toxic_rate)
    )


def _score_documents(
    docs: DataFrame, model: ToxicityModel, key: Column, store: Store
) -> DataFrame:
    """Return the `key`, `score` and `evidence` of each row."""
    index_broadcast = model.examples
    search_udf = make_arrow_udf(
        lambda texts: _ExampleIndex.of(index_broadcast).search(texts),
        _SEARCH_RESULT_SCHEMA,
        BATCH_SIZE_FRACTION,
    )
    rows = docs.select(
        F.monotonically_increasing_id(), key, search_udf(readable_text())
    ).toDF("row", "key", "found")
    search_results = store(rows.select("row", "key", "found.*"), bulky=True)

    weight = (1 + F.log("count")) * F.col("idf")
    oov_terms_by_row = model.corpus.with_idf(
        explode_terms(search_results, "row")
    ).groupBy("row")
    oov_norms = store(
        oov_terms_by_row.agg(F.sqrt(F.sum(weight * weight)).alias("other_length"))
    )
    scale_factor = F.try_divide(
        "shared_length",
        F.hypot("shared_length", F.coalesce("other_length", F.lit(0.0))),
    )

    def rescale_cosine(neighbour: Column) -> Column:
        return neighbour.withField("cosine", neighbour["cosine"] * F.col("shrinking"))

    # Round away floating-point differences from summation order, so that identical texts get identical scores.
    return (
        search_results.join(oov_norms.hint("merge"), "row", "left")
        .withColumn("shrinking", F.round(scale_factor, 10))
        .withColumn("evidence", F.transform("evidence", rescale_cosine))
        .withColumn(
            "score",
            1
            / (1 + F.exp(-model.intercept - model.slope * _weighted_vote("evidence"))),
        )
        .select("key", "score", "evidence")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row on its full `text` alone, returning only `doc_id`, `score` and `evidence`.

    `evidence` lists each neighbour's `doc_id`, `cosine` and `toxic_share`, nearest first, with ties going to the
    smaller `doc_id`. A text that shares no terms with any example, such as a null or empty one, has no evidence and
    gets the score of an entirely non-toxic vote. Duplicate rows get the same result.
    """
    with working_tables(docs.sparkSession) as store:
        return stored(
            _score_documents(docs, model, F.col("doc_id"), store).withColumnRenamed(
                "key", "doc_id"
            )
        )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with all columns unchanged."""
    with working_tables(docs.sparkSession) as store:
        scores = _score_documents(docs, model, sha256(readable_text()), store)
        toxic_keys = stored(
            scores.where(F.col("score") >= threshold).select("key").distinct()
        )
    return docs.join(
        toxic_keys, sha256(readable_text(docs["text"])) == toxic_keys["key"], "anti"
    )
