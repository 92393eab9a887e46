"""Exact best-match join of user-entered names to reference names by partial similarity.

Inputs contain distinct, normalised strings:

- names: `scope`, `name`
- choices: `scope`, `choice`, `rank` (tie-breaker, lowest first) and `copies` (number of units with that spelling)

In a large scope, candidates come from equi-joins on short substrings (seeds). An edit affects at most one
of a string's disjoint seeds, so its k + 1 rarest seeds find every match within k edits. The score of any
missed pair has a known upper bound. A name is resolved once its best score exceeds that bound; the
remaining names move on to a wider search.

Seeds cannot find weaker matches, or every match that the block score accepts. For those, names go through
a branch-and-bound search over clusters of choices (see `prefix_search`), which allows one more unmatched
character in each round and prunes anything below a name's current best score.

If even the best match has more unmatched characters than a cluster's prefix can reveal, the bounds cannot
distinguish it from a random match. Only those names, and scopes too small to be worth indexing, fall back
to a brute-force scan in tiles of bounded size that return only their top matches. Candidates are never
dropped because of a size limit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide, integer_divide
from catchwork.functions.similarity import block_score, edit_score
from catchwork.operators.columns import with_columns_evaluated_once
from catchwork.operators.key_filter import KeyBloomFilter
from catchwork.operators.keyed import (
    keep_last,
    join_lookup,
    repartition_by_key,
    top_n_per_group,
)
from catchwork.operators.prefix_search import (
    ScoreUpperBound,
    PrefixTree,
    block_ceiling,
    edit_ceiling,
)
from catchwork.operators.score_tiles import (
    TileScorer,
    block_tile,
    edit_tile,
    top_matches_in_tile,
)
from catchwork.storage import materialize, materialize_with_metrics

ACCEPTED_SCORE = 80
CHARACTERS_PER_EDIT = 100 // (100 - ACCEPTED_SCORE)
# With fewer choices than this in a scope, building the seed index costs more than it saves.
INDEXED_CHOICES = 16_384
# Each allowed edit multiplies the number of clusters visited, so branch and bound allows one more edit each time
# a scope's choice count grows by this factor. Beyond that, a scan is cheaper.
CHOICES_PER_EDIT = 12
MIN_BOUNDED_SCORE = 50
MAX_BOUNDED_NAME_LENGTH = 64
TILE_NAMES = 512
TILE_CHOICES = 2_048

NAME_KEY = ["scope", "name"]
_SEED_KEY = ["scope", "in_name", "seed"]
_SCORED_PAIR_SCHEMA = (
    "scope string, name string, choice string, rank bigint, copies bigint, score int"
)


@dataclass(frozen=True)
class Scorer:
    """The scoring functions and upper bounds of a similarity metric."""

    pair: Callable[[Column, Column], Column]
    tile: TileScorer
    # Upper bound on a pair's score, given the percentage of the shorter string that needs no edits.
    ceiling: Callable[[Column], Column]
    cluster_ceiling: ScoreUpperBound
    # Maximum number of edits per unmatched character of the shorter string.
    edits_per_letter: int


EDIT = Scorer(edit_score, edit_tile, F.floor, edit_ceiling, edits_per_letter=1)
BLOCKS = Scorer(
    block_score,
    block_tile,
    lambda match_pct: F.ceil(50 + match_pct / 2),
    block_ceiling,
    edits_per_letter=2,
)
SCORERS = {"edit": EDIT, "blocks": BLOCKS}


@dataclass(frozen=True)
class SearchConfig:
    """The edit limit and seed lengths of a seed search for acceptable matches."""

    edits: int
    seed_lengths: Sequence[int]
    # Number of salt buckets used to spread choices with the same seed across tasks.
    lanes: int = 1

    def edits_in(self, text: Column | str) -> Column:
        """Return the edit limit for `text`, lowered for short strings to what an acceptable score permits."""
        return F.least(
            integer_divide(F.length(text), CHARACTERS_PER_EDIT), F.lit(self.edits)
        ).cast("int")

    def best_missed_fit(self) -> Column:
        """Return the maximum unedited percentage of the shorter string in any pair that this search misses."""
        match_pct_with_extra_edit = 100 - F.try_divide(
            F.lit(100 * (self.edits + 1)), F.length("name")
        )
        return F.greatest(match_pct_with_extra_edit, F.lit(ACCEPTED_SCORE - 1))


# Most names are exact substrings of their choice, which long seeds find with very few false positives.
EXACT_SEARCH = SearchConfig(edits=0, seed_lengths=(1, 3, 5, 7, 10))
TYPO_SEARCH = SearchConfig(edits=2, seed_lengths=(1, 2, 3, 4, 5))
# The edit limit is effectively unbounded, so this search uses all seeds and finds every acceptable match.
# Some of those seeds occur in a large fraction of the choices, so the join is salted.
FULL_SEARCH = SearchConfig(
    edits=2**31 // CHARACTERS_PER_EDIT, seed_lengths=TYPO_SEARCH.seed_lengths, lanes=16
)


def _union_names_and_choices(
    names: DataFrame, choices: DataFrame, floor: Column | int = 0
) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return (
        names.select("scope", F.lit(True), "name", zero, zero, F.lit(floor))
        .union(
            choices.select("scope", F.lit(False), "choice", "rank", "copies", F.lit(0))
        )
        .toDF("scope", "is_name", "text", "rank", "copies", "floor")
    )


def _extract_seeds(texts: DataFrame, config: SearchConfig) -> DataFrame:
    """Split each string into disjoint seeds to look up on the other side of the join."""
    text_length = F.length("text")
    segment = F.col("piece")
    num_segments = F.greatest(
        config.edits_in("text") + 1,
        integer_divide(text_length, max(config.seed_lengths)),
    )
    start, end = (
        integer_divide(index * text_length, num_segments).cast("int")
        for index in (segment, segment + 1)
    )
    seed_length = F.greatest(
        *(F.when(end - start >= length, length) for length in config.seed_lengths)
    )
    return texts.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_segments - 1))
    ).select(
        "scope",
        (~F.col("is_name")).alias("in_name"),
        F.substr("text", start + 1, seed_length).alias("seed"),
        start.alias("seed_at"),
        F.struct("text", "rank", "copies").alias("short"),
    )


def _extract_ngrams(texts: DataFrame, config: SearchConfig) -> DataFrame:
    """Extract each string's character n-grams for every configured seed length."""
    max_offset = F.length("text") - F.col("size")
    return (
        texts.withColumn("size", F.explode(F.lit(list(config.seed_lengths))))
        .where(max_offset >= 0)
        .withColumn("run_at", F.explode(F.sequence(F.lit(0), max_offset)))
        .select(
            "scope",
            F.col("is_name").alias("in_name"),
            F.substr("text", F.col("run_at") + 1, "size").alias("seed"),
            "run_at",
            F.struct("text", "rank", "copies").alias("long"),
        )
    )


def _select_rarest_seeds(
    seeds: DataFrame, ngrams: DataFrame, config: SearchConfig
) -> DataFrame:
    """Select each string's `config.edits + 1` rarest seeds, then drop those that match no n-gram."""
    ngram_counts = (
        KeyBloomFilter(seeds.select(_SEED_KEY))
        .passing(ngrams)
        .groupBy(_SEED_KEY)
        .count()
    )
    seeds_with_counts = join_lookup(seeds.hint("merge"), ngram_counts, _SEED_KEY)
    rarest = top_n_per_group(
        seeds_with_counts,
        ["scope", "in_name", "short"],
        ["count", "seed_at"],
        config.edits + 1,
    )
    return materialize(rarest.where(F.isnotnull("count")).select(seeds.columns))


def _filter_aligned_hits(hits: DataFrame, config: SearchConfig) -> DataFrame:
    """Keep seed hits whose aligned strings are within the edit limit. Each edit can shift the seed by one position."""
    short_text = F.col("short.text")
    max_edits = config.edits_in("short.text")

    def is_within_distance(limit: Column, shift: Column | int) -> Column:
        start = F.greatest(F.col("run_at") - F.col("seed_at") + shift, F.lit(0))
        return (
            F.call_function(
                "levenshtein",
                short_text,
                F.substr("long.text", start + 1, F.length(short_text)),
                limit,
            )
            >= 0
        )

    # Prefilter with one relaxed comparison to drop most false positives before trying every shift.
    candidates = hits.where(
        (F.length(short_text) <= F.length("long.text"))
        & is_within_distance(2 * max_edits, 0)
    )
    return candidates.withColumn(
        "shift", F.explode(F.sequence(-max_edits, max_edits))
    ).where(is_within_distance(max_edits, F.col("shift")))


def find_close_pairs(
    names: DataFrame, choices: DataFrame, config: SearchConfig = TYPO_SEARCH
) -> DataFrame:
    """Return all acceptable pairs within the edit limit, with few false positives. Pairs repeat for each seed hit.

    A string has several n-grams per character, so n-grams are never materialized and are counted without their
    source strings. Only those matching a selected seed are shuffled with the full string.
    """
    texts = repartition_by_key(
        _union_names_and_choices(names, choices), "scope", "text"
    )
    seeds = _extract_seeds(texts, config)
    ngrams = _extract_ngrams(texts, config)
    selected_seeds = (
        seeds if config == FULL_SEARCH else _select_rarest_seeds(seeds, ngrams, config)
    )
    ngrams = KeyBloomFilter(selected_seeds.select(_SEED_KEY)).passing(ngrams)
    num_salts = F.when(F.col("in_name"), 1).otherwise(config.lanes)
    selected_seeds = selected_seeds.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    ngrams = ngrams.withColumn("lane", F.pmod(F.hash("long.text"), num_salts))

    name = F.when(F.col("in_name"), F.col("long")).otherwise(F.col("short"))
    choice = F.when(F.col("in_name"), F.col("short")).otherwise(F.col("long"))
    return (
        _filter_aligned_hits(
            selected_seeds.join(ngrams.hint("merge"), [*_SEED_KEY, "lane"]), config
        )
        .select("scope", name["text"], choice["text"], choice["rank"], choice["copies"])
        .toDF(*NAME_KEY, "choice", "rank", "copies")
    )


def scan_leaders(
    names: DataFrame,
    choices: DataFrame,
    scorer: Scorer = EDIT,
    places: int | None = 1,
    floor: Column | int = 0,
) -> DataFrame:
    """Score each name against every choice in its scope, tile by tile.

    Each tile keeps a name's top `places` matches (all if None) that score at least the name's `floor`.
    """
    texts = _union_names_and_choices(names, choices, floor)
    is_name = F.col("is_name")
    grid = texts.groupBy("scope").agg(
        ceil_divide(F.count_if(is_name), TILE_NAMES).alias("tile_rows"),
        ceil_divide(F.count_if(~is_name), TILE_CHOICES).alias("tile_columns"),
    )
    grid = grid.where(F.least("tile_rows", "tile_columns") > 0)

    def explode_tile_indices(tile_count_col: str, use_single_tile: Column) -> Column:
        hashed_tile = F.array(F.pmod(F.xxhash64("text"), F.col(tile_count_col)))
        return F.explode(
            F.when(use_single_tile, hashed_tile).otherwise(
                F.sequence(F.lit(0), F.col(tile_count_col) - 1)
            )
        )

    tile_key = ["scope", "tile_row", "tile_column"]
    tile_scorer = scorer.tile
    tiled_texts = (
        join_lookup(texts, grid, "scope", "inner")
        .withColumn("tile_row", explode_tile_indices("tile_rows", is_name))
        .withColumn("tile_column", explode_tile_indices("tile_columns", ~is_name))
        .select(*texts.columns, "tile_row", "tile_column")
    )
    tiles = repartition_by_key(tiled_texts, *tile_key).groupBy(*tile_key)
    return tiles.applyInPandas(
        lambda tile: top_matches_in_tile(tile, tile_scorer, places), _SCORED_PAIR_SCHEMA
    )


class _ProgressiveSearch:
    """Tracks the names in indexed scopes through progressively wider searches.

    A name's `floor` is the minimum score a match must reach, and `unseen` is an upper bound on the score of any match
    missed so far. The name is resolved once `floor` exceeds `unseen`.
    """

    def __init__(
        self,
        names: DataFrame,
        choices: DataFrame,
        scorer: Scorer,
        places: int | None,
        ties: bool,
    ):
        self._choices = choices
        self._scorer = scorer
        self._places = places
        self._ties = ties
        self.unsettled, self._waiting = materialize_with_metrics(
            names.withColumn("unseen", F.lit(100)), F.count("*")
        )
        self.settled_pairs: list[DataFrame] = []

    @cached_property
    def _tree(self) -> PrefixTree:
        return PrefixTree(self._choices)

    def _contenders(self, scored: DataFrame) -> DataFrame:
        """Return the distinct pairs that may rank in a name's top `places`. Tasks drop the rest before the shuffle."""
        if not self._places:
            return scored.distinct()
        order_by = (
            [F.desc("score")] if self._ties else [F.desc("score"), "rank", "choice"]
        )
        ranked = scored.withColumn(
            "place",
            F.dense_rank().over(Window.partitionBy(*NAME_KEY).orderBy(*order_by)),
        )
        return ranked.where(F.col("place") <= self._places).drop("place").distinct()

    def _take_in(self, candidates: DataFrame, max_missed_score: Column) -> None:
        scored = with_columns_evaluated_once(
            candidates, score=self._scorer.pair(F.col("name"), F.col("choice"))
        )
        matches = materialize(self._contenders(scored))
        names = self.unsettled.withColumn("unseen", F.least("unseen", max_missed_score))
        if self._places:
            top_matches = top_n_per_group(
                matches, NAME_KEY, [F.desc("score")], self._places
            )
            cutoff_scores = top_matches.where(F.col("place") == self._places).select(
                *NAME_KEY, "score"
            )
            updated_names = names.join(cutoff_scores, NAME_KEY, "left").withColumn(
                "floor", F.greatest("floor", "score")
            )
            names = updated_names.drop("score")
        is_resolved = F.col("floor") > F.col("unseen")
        names, self._waiting = materialize_with_metrics(names, F.count_if(~is_resolved))
        resolved_pairs = matches.join(names.where(is_resolved), NAME_KEY).where(
            F.col("score") >= F.col("floor")
        )
        self.settled_pairs.append(resolved_pairs.select(matches.columns))
        self.unsettled = names.where(~is_resolved)

    def by_seeds(self, config: SearchConfig) -> None:
        """Run a seed search on the unresolved names."""
        if self._waiting:
            max_missed_score = self._scorer.ceiling(config.best_missed_fit())
            self._take_in(
                find_close_pairs(self.unsettled, self._choices, config),
                max_missed_score,
            )

    def by_clusters(self, max_unmatched: Column) -> None:
        """Search the prefix tree, allowing `max_unmatched` unmatched characters where the scope's limit permits."""
        name_length = F.length("name")
        next_round_score = F.ceil(
            F.try_divide(100 * (name_length - max_unmatched - 1), name_length)
        )
        threshold = F.greatest("floor", next_round_score + 1, F.lit(MIN_BOUNDED_SCORE))
        # Without a top-N limit the floor never rises, so a search only helps if its threshold is as low as the floor.
        is_useful = threshold <= F.col("unseen" if self._places else "floor")
        is_eligible = (
            is_useful
            & (max_unmatched <= F.col("most_lost"))
            & name_length.between(1, MAX_BOUNDED_NAME_LENGTH)
        )
        queries = self.unsettled.where(is_eligible).withColumn("floor", threshold)
        if self._waiting and not queries.isEmpty():
            self._take_in(
                self._tree.candidates(queries, self._scorer.cluster_ceiling),
                F.when(is_eligible, threshold - 1),
            )


def find_top_pairs(
    names: DataFrame,
    choices: DataFrame,
    scorer: Scorer = EDIT,
    places: int | None = 1,
    floor: Column | int = 0,
    ties: bool = True,
) -> DataFrame:
    """Return scored pairs that include each name's top `places` choices (all if None) scoring at least `floor`.

    If `ties` is False, the sum of `copies` may undercount the units tied for a name's best score.
    """
    max_edits = F.greatest(F.floor(F.log(float(CHOICES_PER_EDIT), "count")), F.lit(1))
    unmatched_limit = ceil_divide(max_edits, scorer.edits_per_letter).alias("most_lost")
    scope_limits = (
        choices.groupBy("scope")
        .count()
        .where(F.col("count") >= INDEXED_CHOICES)
        .select("scope", unmatched_limit)
    )
    large_scopes, num_rounds = materialize_with_metrics(
        scope_limits, F.max("most_lost")
    )
    if not num_rounds:
        return scan_leaders(names, choices, scorer, places, floor)

    queries = names.select(*NAME_KEY, F.lit(floor).alias("floor"))
    indexed_choices = choices.join(large_scopes, "scope", "semi")
    search = _ProgressiveSearch(
        queries.join(large_scopes, "scope"), indexed_choices, scorer, places, ties
    )
    if places:
        search.by_seeds(EXACT_SEARCH)
        search.by_seeds(TYPO_SEARCH)
    if scorer == EDIT:
        search.by_seeds(FULL_SEARCH)
    for max_unmatched in (
        map(F.lit, range(1, num_rounds + 1)) if places else [F.col("most_lost")]
    ):
        search.by_clusters(max_unmatched)
    remaining = queries.join(large_scopes, "scope", "anti").union(
        search.unsettled.select(queries.columns)
    )
    scanned_pairs = scan_leaders(remaining, choices, scorer, places, F.col("floor"))
    return reduce(DataFrame.unionByName, search.settled_pairs, scanned_pairs)


def find_acceptable_pairs(
    names: DataFrame, choices: DataFrame, scorer: Scorer = EDIT
) -> DataFrame:
    """Return every name and `choice` pair whose `score` is at least `ACCEPTED_SCORE`."""
    return find_top_pairs(names, choices, scorer, None, ACCEPTED_SCORE).select(
        *NAME_KEY, "choice", "score"
    )


def find_plausible_pairs(names: DataFrame, choices: DataFrame) -> DataFrame:
    """Return each name's acceptable choices, falling back to all choices tied for its best score.

    If the best score is 0, only the first choice is returned.
    """
    acceptable = materialize(find_acceptable_pairs(names, choices))
    best = materialize(
        find_best_choices(names.join(acceptable, NAME_KEY, "anti"), choices)
    )
    tied = find_top_pairs(
        best.where(F.col("score") > 0), choices, places=None, floor=F.col("score")
    )
    zero_score_pairs = best.where(F.col("score") == 0)
    return acceptable.union(tied.select(acceptable.columns)).union(
        zero_score_pairs.select(acceptable.columns)
    )


def _select_best_per_name(pairs: DataFrame) -> DataFrame:
    first_choice = F.min_by("choice", F.struct("rank", "choice"))
    per_score = pairs.groupBy(*NAME_KEY, "score").agg(
        first_choice.alias("choice"), F.sum("copies").alias("n_tied")
    )
    return keep_last(per_score, NAME_KEY, ["score"])


def find_best_choices(
    names: DataFrame, choices: DataFrame, scorer: Scorer = EDIT, floor: int = 0
) -> DataFrame:
    """Return the best `choice`, its `score` and the tied unit count `n_tied` for each name that reaches `floor`."""
    return _select_best_per_name(find_top_pairs(names, choices, scorer, floor=floor))


def find_accepted_choices(names: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the best `choice` and its edit `score` for each name that has an acceptable match."""
    return _select_best_per_name(
        find_top_pairs(names, choices, floor=ACCEPTED_SCORE, ties=False)
    ).drop("n_tied")
