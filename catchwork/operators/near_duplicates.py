"""Exact similarity self-joins that use signatures as join keys to avoid an all-pairs comparison.

Spark estimates an exploded table to be the size of its input, so signature joins use a merge hint to avoid a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide, integer_divide
from catchwork.functions.similarity import char_ngrams
from catchwork.operators.columns import with_columns_evaluated_once
from catchwork.operators.keyed import repartition_by_key
from catchwork.storage import materialize

# Buckets with more strings than this are split before pairwise comparison.
BUCKET_TEXTS = 1_000
# Strings with up to this many trigrams are indexed by trigram pairs, longer ones by single trigrams.
PAIR_SIGNATURE_TRIGRAM_LIMIT = 60


def _bucket_by_segment(
    rows: DataFrame, places: Sequence[Sequence[int]], num_segments: int
) -> DataFrame:
    """Assign each row a finer `bucket` per entry in `places`, and remove the bucketing segment from `rest`.

    Each entry gives how much shorter the other string is, the index of its segment, and that segment's shift.
    """
    length_diff, segment, shift = (F.col("place")[field] for field in range(3))
    length = F.length("rest") - length_diff
    start, end = (
        integer_divide(length * index, num_segments).cast("int") + shift
        for index in (segment, segment + 1)
    )
    return (
        rows.withColumn(
            "place", F.explode(F.lit([list(alignment) for alignment in places]))
        )
        .where((length >= 0) & (start >= 0) & (end <= F.length("rest")))
        .withColumns(
            {
                "bucket": F.xxhash64(
                    "bucket", length, segment, F.substr("rest", start + 1, end - start)
                ),
                "rest": F.concat(F.left("rest", start), F.substr("rest", end + 1)),
            }
        )
        .drop("place")
    )


def _letter_bitmask(text: str) -> Column:
    """Build a bitmask of the characters in a string. One edit changes at most two bits."""

    def set_char_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(char))
        )

    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), set_char_bit)


def _find_close_pairs_in_bucket(
    shorter: DataFrame, longer: DataFrame, max_edits: int
) -> DataFrame:
    length_a = F.length("text_a")
    length_b = F.length("text_b")
    has_similar_chars = (
        F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * max_edits
    )
    return (
        longer.drop("rest")
        .join(shorter.drop("rest").hint("merge"), ["bucket", "block"])
        .where(
            has_similar_chars
            & (
                (length_a < length_b)
                | ((length_a == length_b) & (F.col("text_a") < F.col("text_b")))
            )
        )
        .select(
            "block",
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .where(F.col("distance") >= 0)
    )


def find_pairs_within_edit_distance(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of different strings in a block at most `max_edits` apart, given distinct `block`, `text` rows.

    Returns `block`, `text_a`, `text_b` and `distance`. A typical block is a single bucket, so its strings
    are not replicated per signature. In an oversized block, the shorter string is split into `max_edits + 1`
    segments, so at least one segment is unchanged and its shift is bounded (Pass-Join; Li, Deng, Wang and
    Feng, 2011). When many strings share a segment, such as a common first name, their remainders must be
    within the same edit distance, so that bucket is split recursively before comparison.
    """
    num_segments = max_edits + 1
    index_alignments = [(0, segment, 0) for segment in range(num_segments)]
    probe_alignments = [
        (length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    base = materialize(
        texts.select("block", "text", _letter_bitmask("text").alias("letters"))
    )
    base = base.withColumns({"bucket": F.xxhash64("block"), "rest": F.col("text")})
    shorter = base.withColumnsRenamed({"text": "text_a", "letters": "letters_a"})
    longer = base.withColumnsRenamed({"text": "text_b", "letters": "letters_b"})

    results = []
    while True:
        splittable = shorter.where(F.length("rest") >= num_segments)
        oversized = materialize(
            splittable.groupBy("bucket").count().where(F.col("count") > BUCKET_TEXTS)
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.union,
                results,
                _find_close_pairs_in_bucket(shorter, longer, max_edits),
            ).distinct()
        results.append(
            _find_close_pairs_in_bucket(
                *(side.join(oversized, "bucket", "anti") for side in (shorter, longer)),
                max_edits,
            )
        )
        shorter, longer = (
            materialize(side.join(oversized, "bucket", "semi"))
            for side in (shorter, longer)
        )
        shorter, longer = _bucket_by_segment(
            shorter, index_alignments, num_segments
        ), _bucket_by_segment(longer, probe_alignments, num_segments)


def _trigram_prefix(shared: Fraction, min_prefix_overlap: int) -> Column:
    """Return the rarest trigrams for prefix filtering.

    Any set containing the fraction `shared` of this string's trigrams contains at least `min_prefix_overlap` of these.
    """
    size = F.size("trigrams")
    min_overlap = ceil_divide(size * shared.numerator, shared.denominator)
    return F.slice("trigrams", 1, (size - min_overlap + min_prefix_overlap).cast("int"))


def _prefix_signatures(shared: Fraction, paired: Column, single: Column) -> Column:
    prefix = _trigram_prefix(shared, 2)
    pairs = F.transform(
        prefix,
        lambda second, index: F.transform(
            F.slice(prefix, 1, index), lambda first: F.xxhash64(first, second)
        ),
    )
    return F.concat(
        F.when(paired, F.flatten(pairs)).otherwise(F.array()),
        F.when(
            single,
            F.transform(
                _trigram_prefix(shared, 1), lambda trigram: F.xxhash64(trigram)
            ),
        ).otherwise(F.array()),
    )


def _trigram_bitmask(half: int) -> Column:
    """Build one half of a 128-bit mask in which each trigram sets one bit.

    The Hamming distance between two masks is a lower bound on the number of differing trigrams.
    """

    def set_trigram_bit(mask: Column, trigram_hash: Column) -> Column:
        is_in_half = F.getbit(trigram_hash, F.lit(6)) == half
        return mask.bitwiseOR(
            F.call_function("shiftleft", is_in_half.cast("bigint"), trigram_hash)
        )

    return F.aggregate(
        F.transform("trigrams", lambda trigram: F.hash(trigram)),
        F.lit(0).cast("bigint"),
        set_trigram_bit,
    )


def find_pairs_by_trigram_similarity(
    texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all pairs of distinct `text` values whose trigram Jaccard similarity is at least `threshold`.

    Returns `text_a`, `text_b` and `similarity`. With trigrams sorted rarest first, similar strings have
    overlapping prefixes (prefix filtering; Xiao, Wang, Lin and Yu, 2008). A language has few distinct
    trigrams, so none is selective in a large table; strings of typical length are therefore joined on
    trigram pairs. False positives still grow superlinearly, so candidates are verified in the join task
    and only similar pairs are shuffled.
    """
    trigrams = (
        repartition_by_key(texts, "text")
        .distinct()
        .select("text", F.explode(char_ngrams("text", 3)).alias("trigram"))
    )
    rarest_first = F.array_sort(F.collect_list(F.struct("count", "trigram")))["trigram"]
    trigrams_with_counts = trigrams.join(
        materialize(trigrams.groupBy("trigram").count()), "trigram", "left"
    )
    trigram_sets = (
        repartition_by_key(trigrams_with_counts, "text")
        .groupBy("text")
        .agg(rarest_first.alias("trigrams"))
    )
    trigram_sets = repartition_by_key(
        materialize(
            trigram_sets.withColumns(
                {"low": _trigram_bitmask(0), "high": _trigram_bitmask(1)}
            )
        ),
        "text",
    )

    # The smaller set in a pair determines the signature type, so the larger set emits every type that may apply.
    size = F.size("trigrams")
    use_pairs = size.between(2, PAIR_SIGNATURE_TRIGRAM_LIMIT)
    min_match_size = ceil_divide(size * threshold.numerator, threshold.denominator)
    index_signatures = _prefix_signatures(
        2 * threshold / (1 + threshold), use_pairs, ~use_pairs
    )
    probe_signatures = _prefix_signatures(
        threshold,
        min_match_size <= PAIR_SIGNATURE_TRIGRAM_LIMIT,
        ~use_pairs | (min_match_size < 2),
    )

    def explode_signatures(side: str, signatures: Column) -> DataFrame:
        prefixed_cols = (f"{side}_{column}" for column in ("size", "low", "high"))
        return trigram_sets.select(
            F.explode(signatures), "text", size, "low", "high"
        ).toDF("signature", side, *prefixed_cols)

    small_size = F.col("small_size")
    large_size = F.col("large_size")
    total_size = small_size + large_size
    low_diff, high_diff = (
        F.bit_count(F.col(f"small_{half}").bitwiseXOR(F.col(f"large_{half}")))
        for half in ("low", "high")
    )

    def meets_threshold(shared: Column) -> Column:
        return (
            shared * threshold.denominator
            >= (total_size - shared) * threshold.numerator
        )

    candidates = (
        explode_signatures("large", probe_signatures)
        .join(explode_signatures("small", index_signatures).hint("merge"), "signature")
        .where(
            meets_threshold((total_size - low_diff - high_diff) / 2)
            & (small_size <= large_size)
            & meets_threshold(small_size)
        )
        .where((small_size < large_size) | (F.col("small") < F.col("large")))
    )
    shared = F.col("shared")
    return (
        with_columns_evaluated_once(
            candidates,
            shared=F.size(
                F.array_intersect(char_ngrams("small", 3), char_ngrams("large", 3))
            ),
        )
        .where(meets_threshold(shared))
        .select(
            F.least("small", "large"),
            F.greatest("small", "large"),
            shared / (total_size - shared),
        )
        .toDF("text_a", "text_b", "similarity")
        .distinct()
    )
