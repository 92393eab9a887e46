"""Top-k fuzzy matching of names against choices within one bounded tile.

A single pass over the longer string of each pair gives an upper bound on its score, and only pairs that
can still reach the top k are scored exactly. Both steps are bit-parallel, with one bit per character of the
shorter string (Myers, 1999; Hyyrö, 2004), and are vectorized across pairs with NumPy.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from catchwork.functions.similarity import block_similarity

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a batch's arrays fit in the CPU cache.
CELLS_PER_BATCH = 1 << 16
NOT_SCORED = -1

# Scores string pairs, given the indices of the shorter strings and of the longer strings.
PairScorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
TileScorer = Callable[[Sequence[str], Sequence[str], int, np.ndarray | int], np.ndarray]


def _expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within the run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(counts) - counts)[run_ids]


def _iter_batches(
    group_keys: np.ndarray, cell_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of item indices that share a group key and total about `CELLS_PER_BATCH` cells."""
    for key in np.unique(group_keys):
        indices = np.flatnonzero(group_keys == key)
        yield from np.split(
            indices,
            np.flatnonzero(np.diff(np.cumsum(cell_counts[indices]) // CELLS_PER_BATCH))
            + 1,
        )


def _top_k_indices(scores: np.ndarray, places: int) -> np.ndarray:
    """Return the column indices of each row's top `places` scores, breaking ties by lowest index."""
    return np.argsort(-scores.astype(np.int8), axis=1, kind="stable")[:, :places]


def _edit_step(
    match_mask: np.ndarray, v_pos: np.ndarray, v_neg: np.ndarray, start_cost: int
) -> tuple[np.ndarray, ...]:
    """Advance the edit distance matrix one column and return its vertical and horizontal +1/-1 delta bit vectors."""
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    h_pos_shifted = h_pos + h_pos + start_cost
    return (
        (h_neg + h_neg) | ~(diag_zero | h_pos_shifted),
        h_pos_shifted & diag_zero,
        h_pos,
        h_neg,
    )


def _bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).astype(np.int32)


def _window_edit_scores(
    steps: Iterable[np.ndarray], ones: np.ndarray, size: int, widths: np.ndarray
) -> np.ndarray:
    """Return the edit score of each window as long as the shorter string, and 0 for truncated windows."""
    v_pos, v_neg = ones, ones ^ ones
    for match_mask in steps:
        v_pos, v_neg, _, _ = _edit_step(match_mask, v_pos & ones, v_neg, start_cost=1)
    return np.where(
        widths == size, 100 * (_bits(v_neg & ones) - _bits(v_pos & ones)) // size, 0
    )


def _window_lcs_bounds(
    steps: Iterable[np.ndarray], ones: np.ndarray, size: int, widths: np.ndarray
) -> np.ndarray:
    """Upper-bound each window's block score using its longest common subsequence with the shorter string."""
    unmatched = ones
    for step, match_mask in enumerate(steps):
        matched = (unmatched & match_mask) * (step < widths)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & ones
    return np.rint(200 * (size - _bits(unmatched)) / (size + widths))


class _Tile:
    """Names and choices, indexed in that order and dictionary-encoded into one array of character codes."""

    def __init__(self, names: Sequence[str], choices: Sequence[str]):
        self._texts = [*names, *choices]
        self._names, self._choices = np.split(np.arange(len(self._texts)), [len(names)])
        self._lengths = np.array([len(text) for text in self._texts], np.int32)
        self._starts = np.cumsum(self._lengths) - self._lengths
        code_points = np.frombuffer("".join(self._texts).encode("utf-32-le"), np.uint32)
        self._alphabet, self._codes = np.unique(code_points, return_inverse=True)

    def _masks(self, short_ids: np.ndarray) -> np.ndarray:
        """Build match bitmasks: bit i of `masks[char, k]` is set if the k-th string has `char` at offset i."""
        owner, offset = _expand_run_lengths(self._lengths[short_ids])
        dtype = np.min_scalar_type(1 << int(offset.max()))
        masks = np.zeros((len(self._alphabet), len(short_ids)), dtype)
        np.bitwise_or.at(
            masks,
            (self._codes[self._starts[short_ids][owner] + offset], owner),
            1 << offset.astype(dtype),
        )
        return masks

    def _edits_to_occur(
        self, short_ids: np.ndarray, long_ids: np.ndarray
    ) -> np.ndarray:
        """Return the minimum edit distance from each short string to any substring of each long string.

        `long_ids` must be sorted by descending string length.
        """
        masks = self._masks(short_ids)
        v_pos = ones = np.tile(np.bitwise_or.reduce(masks), (len(long_ids), 1))
        v_neg, msb = ones ^ ones, ones ^ (ones >> 1)
        short_lens = self._lengths[short_ids]
        long_lens = self._lengths[long_ids]
        starts = self._starts[long_ids]
        dist = min_dist = np.tile(
            short_lens.astype(np.min_scalar_type(short_lens.max())), (len(long_ids), 1)
        )
        for step in range(long_lens[0]):
            active = slice(np.count_nonzero(long_lens > step))
            match_mask = masks.take(self._codes[starts[active] + step], axis=0)
            v_pos, v_neg, h_pos, h_neg = _edit_step(
                match_mask, v_pos[active] & ones[active], v_neg[active], start_cost=0
            )
            dist = (
                dist[active]
                + (h_pos & msb[active] != 0).view(np.uint8)
                - (h_neg & msb[active] != 0).view(np.uint8)
            )
            np.minimum(min_dist[active], dist, out=min_dist[active])
        return min_dist.T

    def _best_fits(self) -> np.ndarray:
        """Return each name-choice pair's substring similarity: 100 * (1 - substring edit distance / shorter length)."""
        similarities = np.zeros((len(self._names), len(self._choices)), np.float32)
        # When the lengths are equal, treat the name as the shorter string.
        for short_ids, long_ids, min_len_diff, view in (
            (self._names, self._choices, 0, similarities),
            (self._choices, self._names, 1, similarities.T),
        ):
            rows, columns = np.argsort(self._lengths[short_ids]), np.argsort(
                -self._lengths[long_ids]
            )
            short_lens, long_lens = (
                self._lengths[short_ids[rows]],
                self._lengths[long_ids[columns]],
            )
            n_pairs = np.searchsorted(
                -long_lens, -(short_lens + min_len_diff), side="right"
            )
            rows, short_lens, n_pairs = (
                arr[(short_lens > 0) & (n_pairs > 0)]
                for arr in (rows, short_lens, n_pairs)
            )
            for batch in _iter_batches(
                np.ceil(np.log2(np.maximum(short_lens, 8))), n_pairs
            ):
                n_cols = n_pairs[batch[0]]
                size = short_lens[batch, None].astype(np.float32)
                dist = self._edits_to_occur(
                    short_ids[rows[batch]], long_ids[columns[:n_cols]]
                )
                batch_scores = np.zeros((len(batch), len(long_ids)), np.float32)
                batch_scores[:, :n_cols] = (
                    100
                    * (size - dist)
                    / size
                    * (np.arange(n_cols) < n_pairs[batch, None])
                )
                view[rows[batch]] += batch_scores.take(np.argsort(columns), axis=1)
        return similarities

    def best_stretch(self, window_scorer: Callable[..., np.ndarray]) -> PairScorer:
        """Build a scorer that gives each pair the score of its best sliding window over the longer string.

        Windows are as long as the shorter string, or truncated at the end of the longer one.
        """

        def score_pairs(short_ids: np.ndarray, long_ids: np.ndarray) -> np.ndarray:
            best_scores = np.zeros(len(short_ids), np.int32)
            for batch in _iter_batches(
                self._lengths[short_ids], self._lengths[long_ids]
            ):
                size, long_lens = (
                    int(self._lengths[short_ids[batch[0]]]),
                    self._lengths[long_ids[batch]],
                )
                unique_ids, inverse = np.unique(short_ids[batch], return_inverse=True)
                pair, offset = _expand_run_lengths(long_lens)
                masks = self._masks(unique_ids)[
                    self._codes[self._starts[long_ids[batch]][pair] + offset],
                    inverse[pair],
                ]
                padded = np.concatenate([masks, np.zeros(size, masks.dtype)])
                steps = (padded[step : step + len(masks)] for step in range(size))
                widths = np.minimum(size, long_lens[pair] - offset).astype(np.int32)
                window_scores = window_scorer(
                    steps, np.array([(1 << size) - 1], masks.dtype), size, widths
                )
                best_scores[batch] = np.maximum.reduceat(
                    window_scores, np.cumsum(long_lens) - long_lens
                )
            return best_scores

        return score_pairs

    def block_scores(self, short_ids: np.ndarray, long_ids: np.ndarray) -> np.ndarray:
        """Return the exact block score of each pair."""
        return np.array(
            [
                block_similarity(self._texts[a], self._texts[b])
                for a, b in zip(short_ids, long_ids)
            ],
            np.int32,
        )

    def contenders(
        self,
        upper_bound: Callable[[np.ndarray], np.ndarray],
        scorers: Sequence[PairScorer],
        places: int,
        floors: np.ndarray | int,
    ) -> np.ndarray:
        """Score the pairs that can reach a name's minimum score (`floors`) and its top `places`.

        Each score starts as the `upper_bound` derived from the pair's substring similarity. The `scorers` then
        tighten it in turn unless the pair is pruned. The last scorer must be exact.
        """
        similarities = self._best_fits()
        is_exact = (similarities == 0) | (similarities == 100)
        scores = np.where(is_exact, similarities, upper_bound(similarities)).astype(
            np.int16
        )
        threshold = np.broadcast_to(floors, len(self._names)).astype(np.int16)[:, None]

        def rescore(scorer: PairScorer, pair_mask: np.ndarray) -> None:
            rows, columns = np.nonzero(pair_mask)
            names = self._names[rows]
            choices = self._choices[columns]
            name_is_short = self._lengths[names] <= self._lengths[choices]
            scores[pair_mask] = scorer(
                np.where(name_is_short, names, choices),
                np.where(name_is_short, choices, names),
            )

        for scorer in scorers:
            # Score the current top candidates exactly first, to raise the pruning threshold for the rest.
            top_indices = _top_k_indices(scores, places)
            is_top = np.zeros_like(is_exact)
            np.put_along_axis(is_top, top_indices, True, axis=1)
            rescore(scorers[-1], is_top & ~is_exact & (scores >= threshold))
            is_exact |= is_top
            threshold = np.maximum(
                threshold,
                np.take_along_axis(scores, top_indices, axis=1).min(
                    axis=1, keepdims=True
                ),
            )
            rescore(scorer, ~is_exact & (scores >= threshold))
        return np.where(scores >= threshold, scores, NOT_SCORED)


def edit_tile(
    names: Sequence[str],
    choices: Sequence[str],
    places: int,
    floors: np.ndarray | int = 0,
) -> np.ndarray:
    """Return edit scores for choices that can reach a name's minimum score and top `places`, else `NOT_SCORED`."""
    tile = _Tile(names, choices)
    return tile.contenders(
        np.floor, [tile.best_stretch(_window_edit_scores)], places, floors
    )


def block_tile(
    names: Sequence[str],
    choices: Sequence[str],
    places: int,
    floors: np.ndarray | int = 0,
) -> np.ndarray:
    """Return block scores, pruned as in `edit_tile`.

    The block score is normalized by the length of both strings, so an edit may cost only half as much.
    """
    tile = _Tile(names, choices)
    scorers = [tile.best_stretch(_window_lcs_bounds), tile.block_scores]
    return tile.contenders(
        lambda similarities: np.ceil(50 + similarities / 2), scorers, places, floors
    )


def top_matches_in_tile(
    tile: pd.DataFrame, scorer: TileScorer, places: int | None
) -> pd.DataFrame:
    """Return each name's top `places` matches in a tile, or all that reach its minimum score if `places` is None.

    On a name's first match, `copies` holds the total number of choices tied for the best score.
    """
    names = tile[tile["is_name"]]
    choices = tile[~tile["is_name"]].sort_values(["rank", "text"])
    if names.empty or choices.empty:
        return pd.DataFrame()
    places = places or len(choices)
    scores = scorer(
        names["text"].tolist(),
        choices["text"].tolist(),
        places,
        names["floor"].to_numpy(),
    )
    top_indices = _top_k_indices(scores, places)
    top_scores = np.take_along_axis(scores, top_indices, axis=1)
    tie_counts = (scores == top_scores[:, :1]) @ choices["copies"].to_numpy()
    name_idx, match_idx = np.nonzero(top_scores != NOT_SCORED)
    return pd.DataFrame(
        {
            "scope": tile["scope"].iloc[0],
            "name": names["text"].to_numpy()[name_idx],
            "choice": choices["text"].to_numpy()[top_indices[name_idx, match_idx]],
            "rank": choices["rank"].to_numpy()[top_indices[name_idx, match_idx]],
            "copies": tie_counts[name_idx] * (match_idx == 0),
            "score": top_scores[name_idx, match_idx],
        }
    )
