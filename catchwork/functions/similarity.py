"""Partial fuzzy matching of normalized names: score from 0 to 100 how well the shorter matches part of the longer."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from catchwork.functions.numbers import integer_divide

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _partial_match_score(shorter: Column, longer: Column) -> Column:
    length = F.length(shorter)
    starts = F.sequence(F.lit(1), F.length(longer) - length + 1)
    min_distance = F.array_min(
        F.transform(
            starts,
            lambda start: F.levenshtein(shorter, F.substr(longer, start, length)),
        )
    )
    return (
        F.when(length == 0, 0)
        .when(longer.contains(shorter), 100)
        .otherwise(integer_divide(100 * (length - min_distance), length))
    )


def edit_score(name: Column, choice: Column) -> Column:
    """Return the best Levenshtein similarity between the shorter string and any equal-length substring of the other."""
    return (
        F.when(F.length(name) <= F.length(choice), _partial_match_score(name, choice))
        .otherwise(_partial_match_score(choice, name))
        .cast("int")
    )


def _blocks(left: str, right: str) -> Iterator[tuple[int, int]]:
    """Yield matching blocks by finding the longest common substring, then repeating on either side of it.

    Each block is an (offset, length) pair, where offset is its start in `right` minus its start in `left`.
    """
    stack = [(left, right, 0)]
    while stack:
        left, right, offset = stack.pop()
        left_start = length = 0
        for start in range(len(left)):
            while (
                start + length < len(left) and left[start : start + length + 1] in right
            ):
                left_start, length = start, length + 1
        if length:
            right_start = right.find(left[left_start : left_start + length])
            yield offset + right_start - left_start, length
            stack.append((left[:left_start], right[:right_start], offset))
            stack.append(
                (
                    left[left_start + length :],
                    right[right_start + length :],
                    offset + right_start - left_start,
                )
            )


def block_similarity(name: str, choice: str) -> int:
    """Align the strings at each matching block and at their ends, and return the best matching-block ratio."""
    shorter, longer = sorted((name, choice), key=len)
    if shorter in longer:
        return 100 if shorter else 0
    starts = {
        len(longer) - len(shorter),
        *(max(0, offset) for offset, _ in _blocks(shorter, longer)),
    }
    substrings = {longer[start : start + len(shorter)] for start in starts}
    return round(
        max(
            200
            * sum(length for _, length in _blocks(shorter, substring))
            / len(shorter + substring)
            for substring in substrings
        )
    )


def block_score(name: Column, choice: Column) -> Column:
    """Compute `block_similarity` for two columns. It is more tolerant of transposed letters than `edit_score`."""

    @F.pandas_udf("int")
    def score(names: pd.Series, choices: pd.Series) -> pd.Series:
        return pd.Series(map(block_similarity, names, choices), dtype="int32")

    return score(name, choice)


def char_ngrams(text: Column | str, n: Column | int) -> Column:
    """Return the distinct character n-grams of a string, or an empty array if it is shorter than `n`."""
    last_start = F.length(text) - n + 1
    ngrams = F.transform(
        F.sequence(F.lit(1), last_start), lambda start: F.substr(text, start, F.lit(n))
    )
    return F.when(last_start >= 1, F.array_distinct(ngrams)).otherwise(F.array())
