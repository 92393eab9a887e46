"""Queries that run each operator on a full `documents` or `embeddings` table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.text import or_empty
from catchwork.llm.bpe import ID_BYTES, BpeTokenizer, round_trip
from catchwork.llm.embedding_dedup import find_near_duplicate_embeddings
from catchwork.llm.exact_dedup import find_exact_duplicates
from catchwork.llm.expressions import in_fold
from catchwork.llm.jaccard_join import find_near_duplicate_components
from catchwork.llm.language_id import identify_language, train_language_models
from catchwork.llm.packing import split_into_pieces, pack_pieces
from catchwork.llm.source_divergence import audit_sources
from catchwork.llm.suffix_dedup import remove_repeated_spans
from catchwork.llm.tables import read_corpus_table, stored, resolve_tokenizer_path
from catchwork.llm.token_counts import UnigramCounter, count_tokens
from catchwork.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from catchwork.llm.vectors import is_finite, quantise_to_grid
from catchwork.llm.whitening import fit_whitening, identity_error, whiten

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Holdout splits excluded from training, as (number of folds, fold index).
LANGUAGE_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (4, 2)
# Whitening settings: quantisation steps per unit, and the number of components to keep.
GRID_STEPS = 256
WHITENED_COMPONENTS = 4


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document byte and span counts and a digest of the rest."""
    n_bytes = F.octet_length(or_empty("text")).cast("bigint")
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte length and the token count of its best unigram segmentation."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir),
        UnigramCounter(resolve_tokenizer_path(PIECE_FILE)),
    )
    return counts_df.select(
        "doc_id",
        "n_tokens",
        F.octet_length(or_empty("text")).cast("bigint").alias("n_bytes"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    return round_trip(
        read_corpus_table(spark, data_dir),
        BpeTokenizer(resolve_tokenizer_path(BPE_FILE)),
    ).select(
        "doc_id",
        (F.length("token_ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest ID in its near-duplicate component."""
    return find_near_duplicate_components(read_corpus_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained with one of five folds held out."""
    docs_df = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions_df = identify_language(
        docs_df, train_language_models(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, with one of four folds held out."""
    labels_df = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and supporting labelled examples."""
    return score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token ID checksum and its position in a packed 4096-token sequence."""
    pieces_df = split_into_pieces(
        read_corpus_table(spark, data_dir),
        BpeTokenizer(resolve_tokenizer_path(BPE_FILE)),
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one whitened value per finite embedding and leading component.

    The model is fitted to the `n` distinct quantised vectors. `deviation` is the vector's exact squared distance from
    their mean, multiplied by n squared, or null on 64-bit overflow.
    """
    finite_df = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite("embedding")
    )
    quantised_df = finite_df.select(
        "vec_id", quantise_to_grid("embedding", GRID_STEPS).alias("embedding")
    )
    distinct_df = stored(quantised_df.select("embedding").distinct(), bulky=True)
    model = fit_whitening(distinct_df, WHITENED_COMPONENTS)
    count = F.lit(model.moments.count).cast("bigint")

    def squared_deviation(value: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(count, F.coalesce(value, F.lit(0))), total)
        return F.try_multiply(diff, diff)

    sums = F.lit(list(map(str, model.moments.sums))).try_cast("array<bigint>")
    squares = F.zip_with("embedding", sums, squared_deviation)
    deviation = F.aggregate(
        squares, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x)
    )
    components_df = whiten(
        quantised_df.withColumn("deviation", deviation), model
    ).select("vec_id", "deviation", F.posexplode_outer("whitened"))
    return components_df.dropna(subset="pos").select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(distinct_df, model)).alias("identity_error"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's most overrepresented terms, per language."""
    return audit_sources(read_corpus_table(spark, data_dir))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count and the canonical member of its connected component."""
    return find_near_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
