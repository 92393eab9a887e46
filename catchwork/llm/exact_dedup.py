"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition starts as a logical partition (`lane`) holding the digests of its own documents. Each round
shuffles entries between lanes whose IDs differ in a single digit, routing them by the corresponding digit of their
digest. Each digest range is therefore aggregated along its own binomial tree, every lane is the root of one tree, and
no task receives all runs. A lane merges its input into one sorted run with the smallest ID and the count of each text.
This bounds each task's fan-in and fan-out, and one round reduces any number of duplicates to one entry per lane.

The merge shuffles only digests, never texts. At every level, entries with the same digest are merged only if their
length and a second, independent hash also match, which guards against digest collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.text import or_empty
from catchwork.llm.expressions import doc_id_sort_key, let, sha256
from catchwork.llm.tables import select_one_per_key, stored
from catchwork.session import parallelism

# Each merge round has a fan-in of 2 ** ROUND_BITS partitions.
ROUND_BITS = 3

_DEDUP_KEYS = ["digest", "n_bytes", "witness"]
# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def _build_dedup_key() -> Column:
    def build_key(text: Column) -> Column:
        parts = sha256(text), F.octet_length(text), F.xxhash64(text)
        return F.struct(*(part.alias(name) for part, name in zip(parts, _DEDUP_KEYS)))

    return let(
        F.regexp_replace(or_empty("text"), _IRREGULAR_WHITESPACE_PATTERN, " "),
        build_key,
    )


def _aggregate_duplicates(entries: DataFrame) -> DataFrame:
    """Return one row per distinct text with its smallest entry (`first`) and row count (`group_size`)."""
    partition_bits = max((parallelism(entries.sparkSession) - 1).bit_length(), 1)
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 3)), 16, 10).cast("int")
    runs = entries.withColumns(
        {"lane": F.spark_partition_id() % 2**partition_bits, "group_size": F.lit(1)}
    )
    for low_bit in range(0, partition_bits, ROUND_BITS):
        digit_mask = 2 ** min(low_bit + ROUND_BITS, partition_bits) - 2**low_bit
        runs = (
            runs.withColumn(
                "lane",
                F.col("lane")
                .bitwiseAND(~digit_mask)
                .bitwiseOR(digest_prefix.bitwiseAND(digit_mask)),
            )
            .repartitionById(2**partition_bits, F.col("lane"))
            .groupBy("lane", *_DEDUP_KEYS)
            .agg(F.min("first").alias("first"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("lane")


def _flag_duplicates(docs: DataFrame) -> DataFrame:
    # Materialise the entries to pin each row's ID and partition, so a retried task produces the same runs.
    sort_key = doc_id_sort_key(F.monotonically_increasing_id().alias("row"))
    entries = stored(
        docs.select(sort_key.alias("entry"), _build_dedup_key().alias("text")),
        bulky=True,
    ).select("entry", "text.*")
    duplicate_groups = _aggregate_duplicates(
        entries.withColumnRenamed("entry", "first")
    ).where(F.col("group_size") > 1)
    first_entry = F.coalesce("first", "entry")
    return entries.join(duplicate_groups, _DEDUP_KEYS, "left").select(
        "entry.doc_id",
        first_entry["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (first_entry == F.col("entry")).alias("kept"),
        *_DEDUP_KEYS,
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for every row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. Exactly
    one row per group is kept: the one with the smallest `doc_id`, even if that row is repeated. Null IDs sort last.
    """
    return (
        _flag_duplicates(docs)
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop(*_DEDUP_KEYS)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all original columns unchanged."""
    keys_to_keep = (
        _flag_duplicates(docs)
        .where("kept")
        .select(F.struct("doc_id", F.struct(*_DEDUP_KEYS).alias("text")).alias("key"))
    )
    return select_one_per_key(
        docs, F.struct("doc_id", _build_dedup_key().alias("text")), keys_to_keep
    )
