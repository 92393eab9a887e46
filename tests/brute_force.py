"""Brute-force reference implementations of the library's optimised algorithms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from fractions import Fraction
from functools import cache
from itertools import chain, count


@cache
def levenshtein(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for char in one:
        prev_row, row = row, [row[0] + 1]
        for i, other_char in enumerate(other):
            row.append(
                min(prev_row[i] + (char != other_char), prev_row[i + 1] + 1, row[i] + 1)
            )
    return row[-1]


def normalise_text(text: str | None) -> str:
    return re.sub(r"\W", " ", text or "").lower().strip()


def edit_score(name: str, choice: str) -> int:
    shorter, longer = sorted((name, choice), key=len)
    size = len(shorter)
    min_distance = min(
        levenshtein(shorter, longer[start : start + size])
        for start in range(len(longer) - size + 1)
    )
    return 100 * (size - min_distance) // size if size else 0


def _blocks(one: str, other: str) -> list[tuple[int, int, int]]:
    return SequenceMatcher(None, one, other, autojunk=False).get_matching_blocks()[:-1]


@cache
def block_score(name: str, choice: str) -> int:
    shorter, longer = sorted((name, choice), key=len)
    if not shorter:
        return 0
    starts = [
        len(longer) - len(shorter),
        *(
            max(0, long_pos - short_pos)
            for short_pos, long_pos, _ in _blocks(shorter, longer)
        ),
    ]
    windows = [longer[start : start + len(shorter)] for start in starts]
    return round(
        max(
            Fraction(
                200 * sum(size for *_, size in _blocks(shorter, window)),
                len(shorter + window),
            )
            for window in windows
        )
    )


def base_usernames(full_name: str) -> tuple[str, ...]:
    words = full_name.lower().split()
    if len(words) == 3:
        return (
            words[0][0] + words[2],
            words[0][0] + words[1][0] + words[2],
            "".join(words),
        )
    return words[0][0] + words[-1], words[0] + words[-1]


def _username_candidates(base_names: tuple[str, ...]) -> Iterator[str]:
    return chain(base_names, (f"{base_names[-1]}{suffix}" for suffix in count(1)))


def assert_valid_username_allocation(
    usernames: dict[int, str], full_names: dict[int, str], existing: set[str]
) -> None:
    """Assert that usernames are new and unique, skip only taken candidates, and follow roster order for equal names."""
    assert usernames.keys() == full_names.keys()
    taken = existing | set(usernames.values())
    assert len(taken) == len(existing) + len(usernames)
    remaining_candidates = {}
    for row_order in sorted(usernames):
        base_names = base_usernames(full_names[row_order])
        for candidate in remaining_candidates.setdefault(
            base_names, _username_candidates(base_names)
        ):
            if candidate == usernames[row_order]:
                break
            assert candidate in taken, (row_order, candidate)
