"""Branch-and-bound candidate generation for partial matches, without comparing a name with every choice.

A partial score compares the shorter string with an equal-length substring of the longer one. Later characters cannot
offset mismatches in their prefixes, so the prefixes give an upper bound on the score. Substrings with a common prefix
form a cluster, and the clusters form a prefix tree with longer prefixes at each level. Each name traverses the tree
through equi-joins, pruning any cluster whose upper bound (`ceiling`) is below the name's minimum score (`floor`).

All strings are also searched in reverse, so a pair only needs to be found from its better-matching end (Mihov and
Schulz, 2004). Every edit in the first half therefore counts twice, which prunes the tree near its root.

The number of distinct short prefixes is bounded, however many choices a scope has. The work per name therefore
grows sublinearly with scope size, as long as its minimum score allows few edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide, integer_divide
from catchwork.operators.keyed import repartition_by_key
from catchwork.storage import materialize

# Prefix length at each level of the tree.
DEPTHS = (2, 3, 4, 5, 7, 10, 16)
# All names start at the root, so its clusters are replicated across this many salt buckets to avoid skew.
ROOT_LANES = 64

# Sentinel for substrings of a choice, which take their length from the name. Whole choices, which may occur
# within a longer name, are indexed by their own length.
_ANY_LENGTH = 0
_TREE = ["scope", "backwards", "length"]
_PAD_CHAR = "\0"


class PrefixPair(NamedTuple):
    """A full string (`whole`) and a prefix (`start`), up to `depth` characters, of another string of equal length.

    `backwards` is 1 if both are reversed, else 0. `at_end` is true if the substring may be a suffix of the longer string.
    """

    whole: Column
    start: Column
    depth: int
    backwards: Column
    at_end: Column

    @property
    def size(self) -> Column:
        """The length of each of the two strings."""
        return F.length(self.whole)

    @property
    def beside_start(self) -> Column:
        """The prefix of `whole` with the same length as `start`."""
        return F.left(self.whole, F.length(self.start))

    @property
    def least_edits(self) -> Column:
        """A lower bound on the edit distance if the first half matches better. Ties go to the forward direction."""
        first_half = F.left(
            self.start, integer_divide(self.size + 1 - self.backwards, 2).cast("int")
        )
        span = 2 * self.depth
        # The padding absorbs, at a fixed cost, whatever follows the part of `whole` that best matches the first half.
        return (
            2
            * (
                F.levenshtein(
                    F.left(self.whole, F.lit(span)), _pad_right(first_half, span)
                )
                - span
            )
            + self.backwards
        )


ScoreUpperBound = Callable[[PrefixPair], Column]


def _pad_right(text: Column, pad_length: int) -> Column:
    return F.concat(text, F.lit(_PAD_CHAR * pad_length))


def edit_ceiling(seen: PrefixPair) -> Column:
    """Return an upper bound on the edit score.

    The edit distance between equal-length strings is at least that between their equal-length prefixes.
    """
    min_edits = F.greatest(
        F.levenshtein(seen.beside_start, seen.start), seen.least_edits
    )
    return integer_divide(100 * (seen.size - min_edits), seen.size)


def block_ceiling(seen: PrefixPair) -> Column:
    """Return an upper bound on the block score.

    Matching blocks cover no more characters than the longest common subsequence. A substring at the end of the
    longer string may also be truncated.
    """
    # With padding around each character of one string, the edit distance drops by one per character in common.
    padded_chars = (
        _pad_right(F.substring(seen.start, index + 1, 1), seen.depth)
        for index in range(seen.depth)
    )
    padded_prefix = F.concat(_pad_right(F.lit(""), seen.depth), *padded_chars)
    max_matched = (
        seen.size
        + seen.depth * (seen.depth + 1)
        - F.levenshtein(seen.beside_start, padded_prefix)
    )
    untruncated_bound = (
        100
        * F.least(max_matched, seen.size - ceil_divide(seen.least_edits, 2))
        / seen.size
    )
    return F.round(
        F.when(seen.at_end, 200 * max_matched / (seen.size + max_matched)).otherwise(
            untruncated_bound
        )
    )


def _explode_directions(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(
        "*",
        F.posexplode(F.array(text_col, F.reverse(text_col))).alias("backwards", "text"),
    )


def _is_at_text_end() -> Column:
    return (F.col("backwards") == 1) & (F.col("at") == 1)


class PrefixTree:
    """An index that clusters the substrings of choices by common prefix."""

    def __init__(self, choices: DataFrame):
        choice_length = F.length("choice")
        self._stretches = (
            _explode_directions(choices.where(choice_length > 0), "choice")
            .withColumn("length", F.explode(F.array(F.lit(_ANY_LENGTH), choice_length)))
            .withColumn(
                "at",
                F.explode(
                    F.sequence(
                        F.lit(1),
                        F.when(F.col("length") == choice_length, 1).otherwise(
                            choice_length
                        ),
                    )
                ),
            )
            .withColumn("start", F.substr("text", "at", F.lit(DEPTHS[-1])))
        )
        self._clusters = materialize(
            self._stretches.withColumn("depth", F.explode(F.lit(list(DEPTHS))))
            .groupBy("depth", *_TREE, F.left("start", "depth").alias("start"))
            .agg(
                F.max(choice_length - F.col("at") + 1).alias("room"),
                F.bool_or(_is_at_text_end()).alias("ends_choice"),
            )
        )

    def descent(
        self, names: DataFrame, upper_bound: ScoreUpperBound
    ) -> Iterator[DataFrame]:
        """Yield the clusters that each name visits, level by level, with their score upper bound as `ceiling`."""
        name_length = F.length("name")
        in_choice = F.col("length") == _ANY_LENGTH
        match_length = F.when(in_choice, name_length).otherwise(F.col("length"))
        probes = (
            _explode_directions(
                names.where(name_length > 0).select("scope", "name", "floor"), "name"
            )
            .withColumn(
                "length", F.explode(F.sequence(F.lit(_ANY_LENGTH), name_length - 1))
            )
            .withColumn(
                "at", F.explode(F.sequence(F.lit(1), name_length - match_length + 1))
            )
            .withColumns(
                {
                    "text": F.substr("text", "at", match_length),
                    "ends_name": _is_at_text_end(),
                }
            )
            .drop("at")
        )
        frontier = repartition_by_key(
            probes.withColumn("branch", F.pmod(F.hash("name"), ROOT_LANES)),
            *_TREE,
            "branch",
        )
        branch = F.explode(F.sequence(F.lit(0), F.lit(ROOT_LANES - 1)))
        at_end = F.when(in_choice, F.col("ends_choice")).otherwise(F.col("ends_name"))
        for depth in DEPTHS:
            level = self._clusters.where(F.col("depth") == depth).withColumn(
                "branch", branch
            )
            prefix_pair = PrefixPair(
                F.col("text"),
                F.left("start", match_length),
                depth,
                F.col("backwards"),
                at_end,
            )
            max_score = F.when(F.col("room") >= match_length, upper_bound(prefix_pair))
            yield (
                visited := frontier.join(level, [*_TREE, "branch"]).withColumn(
                    "ceiling", max_score
                )
            )
            frontier = visited.where("ceiling >= floor").select(
                *probes.columns, F.col("start").alias("branch")
            )
            branch = F.left("start", F.lit(depth))

    def candidates(self, names: DataFrame, upper_bound: ScoreUpperBound) -> DataFrame:
        """Pair each name with every choice whose score may reach the name's `floor`, which must be positive."""
        *_, leaves = self.descent(names, upper_bound)
        pairs = leaves.where("ceiling >= floor").join(
            self._stretches, [*_TREE, "start"]
        )
        return repartition_by_key(
            pairs.select("scope", "name", "choice", "rank", "copies"),
            "scope",
            "name",
            "choice",
        ).distinct()
