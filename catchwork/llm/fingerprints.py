"""FracMinHash document sketches (Irber et al., 2022), implemented with built-in Spark functions only.

A sketch contains every shingle hash within a fixed fraction of the hash range, so it grows with the text and all
sketches sample the same shingles. As a result, the sketch of a union is the union of the sketches, and, unlike with
fixed-size sketches, the containment of a short text in a long one can be estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.text import words
from catchwork.llm.expressions import let

SHINGLE_WORDS = 5
# A text with n distinct shingles retains no hashes with probability (1 - fraction) ** n: here 1 in 1,024 at 14 words.
KEPT_FRACTION = 1 / 2


def sketch(
    text: Column | str,
    fraction: float = KEPT_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Return a struct of the sorted 63-bit `hashes` below the threshold and `whole`, a single hash of all words.

    Case and whitespace are normalized. A text shorter than `shingle_size` words is a single shingle, and a null or
    blank text has none. `whole` distinguishes texts that are too short to retain any hashes.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The kept fraction must be above 0 and at most 1")

    def sketch_tokens(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - shingle_size + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda pos: F.shiftrightunsigned(
                F.xxhash64(F.slice(tokens, pos, shingle_size)), 1
            ),
        )
        sampled = F.filter(
            hashes,
            lambda value: (value <= int(fraction * 2**63) - 1) & (F.size(tokens) > 0),
        )
        return F.struct(
            F.sort_array(F.array_distinct(sampled)).alias("hashes"),
            F.xxhash64(tokens).alias("whole"),
        )

    return let(
        F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)), sketch_tokens
    )


def merged(left: Column, right: Column) -> Column:
    """Return the union of two sketches. Merging is order-independent and idempotent."""
    hashes = F.sort_array(F.array_union(left["hashes"], right["hashes"]))
    return F.struct(
        hashes.alias("hashes"),
        F.when(left["whole"] == right["whole"], left["whole"]).alias("whole"),
    )


def _overlap_ratio(left: Column, right: Column, base_hashes: Column) -> Column:
    overlap = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(overlap, F.size(base_hashes)),
        (left["whole"] == right["whole"]).cast("double"),
        F.lit(0.0),
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles in `reference`. With no hashes, return 1 if the words match, else 0."""
    return _overlap_ratio(query, reference, query["hashes"])


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. With no hashes, return 1 if the words match, else 0."""
    return _overlap_ratio(left, right, F.array_union(left["hashes"], right["hashes"]))


def format_sketch(sketch_col: Column) -> Column:
    """Format a sketch as space-separated hex hashes, or as '=' followed by the `whole` hash if it has none."""
    hex_hashes = F.array_join(
        F.transform(sketch_col["hashes"], lambda value: F.hex(value)), " "
    )
    return F.lower(
        F.when(F.size(sketch_col["hashes"]) > 0, hex_hashes).otherwise(
            F.format_string("=%x", sketch_col["whole"])
        )
    )


def fingerprint(
    docs: DataFrame, fraction: float = KEPT_FRACTION, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the `sketch` of each `text` and its string form, `fingerprint`, without a shuffle. Both are non-null."""
    with_sketch = docs.withColumn("sketch", sketch("text", fraction, shingle_size))
    return with_sketch.withColumn("fingerprint", format_sketch(F.col("sketch")))
