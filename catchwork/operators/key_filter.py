"""Prefilter rows that cannot affect a join or aggregation, without shuffling them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.storage import materialize

# Maximum number of rows (two integers each) in the broadcast filter, regardless of the number of keys.
FILTER_WORDS = 1 << 19
BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter built from `keys_df`, for DataFrames with the same key column names and types.

    It has no false negatives, and rows with the same key get the same result. The false positive rate grows as
    the filter fills, so an exact check must follow. If broadcast joins are disabled in the session, all rows pass.
    """

    def __init__(self, keys_df: DataFrame):
        key_hash = F.xxhash64(*keys_df.columns)
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        bit_masks = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        self._word = F.pmod(key_hash, F.lit(FILTER_WORDS))
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        words_df = keys_df.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        is_broadcast_disabled = keys_df.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self._words = None if is_broadcast_disabled else materialize(words_df)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        if self._words is None:
            return rows, rows.limit(0)
        joined_df = rows.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        might_match = F.isnotnull("_bits") & (
            F.col("_bits").bitwiseAND(self._bits) == self._bits
        )
        return joined_df.where(might_match).drop("_word", "_bits"), joined_df.where(
            ~might_match
        ).drop("_word", "_bits")

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(rows)[0]
