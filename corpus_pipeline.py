"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates, near duplicates and repeated passages, in that order, then tokenizes and
packs the rest. Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing
an executor requires recomputing at most part of one stage.

Every stage processes texts of any length without truncation and returns empty output for empty input. All but the last
preserve every input column, regardless of name. Duplicate rows are treated alike until the second stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.llm.bpe import BpeTokenizer
from catchwork.llm.exact_dedup import drop_exact_duplicates
from catchwork.llm.jaccard_join import drop_near_duplicates
from catchwork.llm.packing import split_into_pieces, pack_pieces
from catchwork.llm.queries import BPE_FILE, toxicity_model
from catchwork.llm.suffix_dedup import deduplicate_passages
from catchwork.llm.tables import read_corpus_table, stored, resolve_tokenizer_path
from catchwork.llm.toxicity import drop_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic_documents(docs, toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per cluster linked by 80% five-word shingle overlap. Texts without words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte passages and drop documents that contain nothing else. Null texts are kept."""
    deduplicated = deduplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token IDs and packed positions. Null or empty text yields one EOS token."""
    chunks = split_into_pieces(docs, BpeTokenizer(resolve_tokenizer_path(BPE_FILE)))
    return pack_pieces(chunks).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), bulky=True)
    return docs
