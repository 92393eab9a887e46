"""Exact partition-based Jaccard similarity self-join of shingle sets (Deng, Li, Wen and Feng, 2015).

Sets are indexed in bands by size. Each band hash-partitions the shingles into its own number of segments. A set is
added to the inverted index under its subset in each segment and under that subset's 1-deletion variants. A probe can
spend one step on a segment to find equal subsets, or two to find subsets that differ by one shingle. Similar sets
differ in at most H shingles, so by the pigeonhole principle any H + 1 steps find every match, and each set picks the
steps with the shortest posting lists. Candidate pairs are verified against their actual words.

Three optimizations leave the result exact. Identical texts are deduplicated before the join. A set with too many
exclusive shingles cannot have a match and is not indexed. When only connected components are needed, sets already in
the same component are not compared, so a large cluster of near-duplicates costs about one comparison per member.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwork.llm.arrays import readable_text, make_arrow_udf
from catchwork.llm.expressions import doc_id_sort_key, sha256
from catchwork.llm.shingles import SIGNATURE_COLUMN_TYPES, ShingleSimilarity
from catchwork.llm.tables import (
    Store,
    repartition_for_write,
    adaptive_broadcasts_only,
    select_one_per_key,
    stored,
    working_tables,
)
from catchwork.operators.graphs import connected_components
from catchwork.operators.keyed import join_in_blocks, join_lookup, top_n_per_group

# Above this many candidates per set, verify a sample first, since its matches may make the rest redundant.
CANDIDATES_PER_SET = 64
INITIAL_CANDIDATES = 2

_POSTING_LIST_KEYS = ["signature", "is_whole"]
_PROFILE_SCHEMA = "size bigint, hashes array<bigint>"


def find_near_duplicate_components(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component.

    A null or blank text has no shingles and matches nothing. Repeated rows count as duplicates, and null IDs sort last.
    """
    return _compute_components(docs, similarity).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the document with the smallest ID in each component, with all columns. Repeated rows are deduplicated."""
    canonical_docs = _compute_components(docs, similarity).where(
        F.col("first") == doc_id_sort_key("digest")
    )
    canonical_keys = canonical_docs.select(F.struct("doc_id", "digest").alias("key"))
    return select_one_per_key(
        docs,
        F.struct("doc_id", sha256(readable_text()).alias("digest")),
        canonical_keys,
    )


def find_similar_pairs(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts as `one` and `other`, and each row's `doc_id` and `text_id`.

    A text is identified by its smallest `doc_id`. Exact duplicates of a non-blank text also match, but are not listed.
    """
    with adaptive_broadcasts_only(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as store:
        join = _JaccardJoin(docs, similarity, store)
        sets = join.unfinished(join.sets)
        signatures, probes = join.allocate(sets)
        edges = join.verified(join.listed_partners(signatures, probes, share=1.0), sets)
        for side in ("source", "target"):
            edges = edges.join(
                sets.select(
                    F.col("set_id").alias(side),
                    F.col("first.doc_id").alias(f"{side}_id"),
                ),
                side,
            )
        ids = F.sort_array(F.array("source_id", "target_id"))
        doc_to_text = join.rows.join(join.texts, "digest").select(
            "doc_id", F.col("first.doc_id").alias("text_id")
        )
        return stored(edges.select(ids[0].alias("one"), ids[1].alias("other"))), stored(
            doc_to_text
        )


def _compute_components(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    with adaptive_broadcasts_only(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as store:
        join = _JaccardJoin(docs, similarity, store)
        labels = join.merged(
            join.sets.drop("text"), join.verified(join.likeliest_partners(), join.sets)
        )
        sets, candidate_budget = join.sets, CANDIDATES_PER_SET * join.sets.count()
        sample_fraction = 0.0
        while sample_fraction < 1:
            sets = join.unfinished(
                sets.drop("component").join(
                    labels.select("set_id", "component"), "set_id"
                )
            )
            signatures, probes = join.allocate(sets)
            if not (num_candidates := probes.agg(F.sum("right_rows")).first()[0]):
                break
            sample_fraction, candidate_budget = (
                candidate_budget / num_candidates,
                candidate_budget * 16,
            )
            labels = join.merged(
                labels,
                join.verified(
                    join.listed_partners(signatures, probes, sample_fraction), sets
                ),
            )

        canonical_keys = labels.groupBy("component").agg(
            F.min("first").alias("linked_first")
        )
        key_by_digest = join_lookup(labels, canonical_keys, "component").select(
            "digest", "linked_first"
        )
        canonical_key = F.when(F.col("size") == 0, doc_id_sort_key("digest")).otherwise(
            F.coalesce("linked_first", "first")
        )
        labeled_rows = join_lookup(
            join.rows,
            join.texts.drop("size").join(key_by_digest, "digest", "left"),
            "digest",
        )
        return stored(
            labeled_rows.select(
                "doc_id",
                "digest",
                F.col("size").alias("n_shingles"),
                canonical_key.alias("first"),
            )
        )


def _find_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Given rows of `component` and `hashes`, return each `shingle` that occurs in exactly one `component`."""
    by_shingle = sets.select("component", F.explode("hashes").alias("shingle")).groupBy(
        "shingle"
    )
    component_bounds = by_shingle.agg(
        F.min("component").alias("component"), F.max("component").alias("last")
    )
    return component_bounds.where(F.col("component") == F.col("last")).drop("last")


class _JaccardJoin:
    """Join stages and intermediate tables: all `rows`, their distinct `texts`, and the `sets` that may have matches."""

    def __init__(self, docs: DataFrame, similarity: ShingleSimilarity, store: Store):
        self._likeness = similarity
        self._percent = similarity.percent
        self._store = store
        docs = docs.select("doc_id", readable_text().alias("text")).withColumn(
            "digest", sha256("text")
        )
        # Sampling 1.5x the number of exclusive shingles allowed in a matching set is enough to prune most sets.
        profiles = self._profiled(docs, share=1.5 * (100 - self._percent) / 100)
        profiles = store(
            profiles.select("doc_id", "digest", "size", "hashes"), bulky=True
        )
        self.rows = profiles.drop("hashes")
        self.texts = store(
            self.rows.groupBy("digest", "size").agg(
                F.min(doc_id_sort_key("digest")).alias("first")
            )
        )

        # Tag each shingle with a short hash of its text. Texts whose short hashes collide are all kept.
        short_hash = F.xxhash64("digest")
        exclusive_counts = (
            _find_exclusive_shingles(profiles.withColumn("component", short_hash))
            .groupBy("component")
            .count()
        )
        eligible_texts = (
            self.texts.withColumn("component", short_hash)
            .withColumn("namesakes", F.count("*").over(Window.partitionBy("component")))
            .join(exclusive_counts, "component", "left")
            .where(
                (F.col("size") > 0)
                & ((F.col("namesakes") > 1) | self._shares_enough(F.col("count")))
            )
        )
        eligible_texts = store(eligible_texts.select("digest", "first", "size"))
        sets = (
            docs.groupBy("digest")
            .agg(F.first("text").alias("text"))
            .join(eligible_texts, "digest")
        )
        sets = store(
            sets.withColumn("set_id", F.monotonically_increasing_id()), bulky=True
        )
        self.sets = sets.withColumn("component", F.col("set_id"))

    def _profiled(self, rows: DataFrame, share: float) -> DataFrame:
        profile = make_arrow_udf(
            partial(self._likeness.lowest_hashes, share), _PROFILE_SCHEMA
        )(F.col("text"))
        return rows.withColumns({"size": profile["size"], "hashes": profile["hashes"]})

    def _shares_enough(self, exclusive_count: Column) -> Column:
        return 100 * (
            F.col("size") - F.coalesce(exclusive_count, F.lit(0))
        ) >= self._percent * F.col("size")

    def likeliest_partners(self) -> DataFrame:
        """Return initial candidates: each set paired with the sets that are most often top in its posting lists."""
        signatures = make_arrow_udf(self._likeness.filled_segments, "array<bigint>")(
            F.col("text")
        )
        postings = self.sets.select(
            "set_id", "size", F.explode(signatures).alias("signature")
        )
        shared = join_lookup(
            postings,
            postings.groupBy("signature").count().where(F.col("count") > 1),
            "signature",
            "inner",
        )
        typicality = F.sum("count").over(Window.partitionBy("set_id")) / F.col("size")
        shared = self._store(
            shared.select("signature", "set_id", typicality.alias("typicality"))
        )
        top_set_id = F.max(F.struct("typicality", "set_id"))["set_id"]
        pairs = join_lookup(
            shared,
            shared.groupBy("signature").agg(top_set_id.alias("partner")),
            "signature",
            "inner",
        )
        pairs = (
            pairs.where(F.col("set_id") != F.col("partner"))
            .groupBy("set_id", "partner")
            .count()
        )
        return top_n_per_group(
            pairs, ["set_id"], [F.desc("count"), "partner"], INITIAL_CANDIDATES
        ).select("set_id", "partner")

    def unfinished(self, sets: DataFrame) -> DataFrame:
        """Return the sets that share enough shingles to match another component, with probe metadata in `owner`.

        `reach` is the maximum size of a matching set, given the shared shingles. Only the set with the lower `rank`
        in a pair needs to find the other. Large components rank high, so their members can skip probing.
        """
        profiles = self._store(
            repartition_for_write(
                self._profiled(sets, share=1).select("set_id", "component", "hashes")
            )
        )
        shingles = profiles.select("set_id", F.explode("hashes").alias("shingle"))
        exclusive_counts = (
            join_lookup(
                shingles,
                _find_exclusive_shingles(profiles).select("shingle"),
                "shingle",
                "semi",
            )
            .groupBy("set_id")
            .count()
        )
        component_sizes = profiles.groupBy("component").agg(
            F.count("*").alias("weight")
        )
        shared_count = F.col("size") - F.coalesce("count", F.lit(0))
        max_match_size = F.floor(
            shared_count * (100 + self._percent) / self._percent
        ) - F.col("size")
        probe_metadata = F.struct(
            "set_id",
            "size",
            max_match_size.alias("reach"),
            F.struct("weight", "component").alias("rank"),
        )
        set_weights = join_lookup(
            profiles.select("set_id", "component"), component_sizes, "component"
        ).drop("component")
        sets = (
            sets.join(set_weights, "set_id")
            .join(exclusive_counts, "set_id", "left")
            .where(self._shares_enough(F.col("count")))
        )
        return self._store(
            sets.withColumn("owner", probe_metadata).drop("count", "weight")
        )

    def allocate(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all signatures and the posting lists each set must probe, with list lengths in `right_rows`."""
        column_types = {
            "owner": sets.schema["owner"].dataType.simpleString(),
            **SIGNATURE_COLUMN_TYPES,
        }
        signatures = sets.select("owner", "text").mapInArrow(
            self._likeness.signatures, ", ".join(map(" ".join, column_types.items()))
        )
        signatures = self._store(
            signatures.select("owner.*", *SIGNATURE_COLUMN_TYPES), bulky=True
        )
        posting_lists = signatures.where("is_own_band").groupBy(*_POSTING_LIST_KEYS)
        posting_lists = posting_lists.agg(
            F.count("*").alias("right_rows"),
            F.max("rank").alias("top"),
            F.min("size").alias("smallest"),
        )

        # The first step matches whole segments to each other. The second matches them to 1-deletion variants.
        lookup_flags = F.when(F.col("is_whole"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        lookups = signatures.withColumn("was_whole", F.col("is_whole")).withColumn(
            "is_whole", F.explode(lookup_flags)
        )
        hits = join_lookup(lookups, posting_lists, _POSTING_LIST_KEYS, "inner")
        hits = hits.where(
            (F.col("top") > F.col("rank")) & (F.col("smallest") <= F.col("reach"))
        )
        is_first_step = F.col("was_whole") & F.col("is_whole")
        segments = hits.groupBy(
            "set_id", "size", "reach", "rank", "band", "spare_steps", "segment"
        ).agg(
            F.sum(F.when(is_first_step, F.col("right_rows")).otherwise(0)).alias(
                "first_cost"
            ),
            F.sum(F.when(~is_first_step, F.col("right_rows")).otherwise(0)).alias(
                "second_cost"
            ),
            F.collect_list(
                F.struct(
                    *_POSTING_LIST_KEYS,
                    "right_rows",
                    (~is_first_step).cast("int").alias("step"),
                )
            ).alias("lists"),
        )
        # The second step requires the first, so it is ranked as at least as costly. The costliest steps are skipped.
        costs = F.posexplode(
            F.array("first_cost", F.greatest("first_cost", "second_cost"))
        ).alias("step", "cost")
        cost_window = Window.partitionBy("set_id", "band").orderBy(
            F.desc("cost"), "segment", F.desc("step")
        )
        steps = segments.select("*", costs).withColumn(
            "place", F.row_number().over(cost_window)
        )
        step_lists = F.inline(
            F.filter("lists", lambda entry: entry["step"] == F.col("step"))
        )
        probes = steps.where(F.col("place") > F.col("spare_steps")).select(
            "set_id", "size", "reach", "rank", step_lists
        )
        return signatures, self._store(probes.drop("step"))

    def listed_partners(
        self, signatures: DataFrame, probes: DataFrame, share: float
    ) -> DataFrame:
        """Pair each `set_id` with every size-compatible `partner` in its posting lists, sampled at rate `share`."""
        probed_lists = self._store(
            probes.groupBy(*_POSTING_LIST_KEYS, "right_rows").agg(
                F.count("*").alias("left_rows")
            )
        )
        is_sampled = (
            F.pmod(F.xxhash64("set_id", F.lit(share)), F.lit(2**32)) < share * 2**32
        )
        postings = signatures.where(F.col("is_own_band") & is_sampled)
        postings = postings.select(
            *_POSTING_LIST_KEYS,
            F.col("set_id").alias("partner"),
            F.struct("size", "reach", "rank").alias("other"),
        )
        probe_side = probes.drop("right_rows").join(probed_lists, _POSTING_LIST_KEYS)
        pairs = join_in_blocks(
            probe_side,
            postings.join(probed_lists, _POSTING_LIST_KEYS),
            _POSTING_LIST_KEYS,
            "set_id",
            "partner",
        )
        size_filter = (F.col("other.size") <= F.col("reach")) & (
            F.col("size") <= F.col("other.reach")
        )
        return (
            pairs.where(size_filter & (F.col("other.rank") > F.col("rank")))
            .select("set_id", "partner")
            .distinct()
        )

    def verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Verify candidate pairs and return the matches as edges between their `source` and `target` components."""
        texts = sets.select("set_id", "component", "text")
        pairs = candidates.join(
            texts.toDF("partner", "target", "partner_text"), "partner"
        ).join(texts, "set_id")
        is_match = make_arrow_udf(self._likeness.are_linked, "boolean")(
            F.col("text"), F.col("partner_text")
        )
        return repartition_for_write(
            pairs.where(is_match).select(F.col("component").alias("source"), "target")
        )

    def merged(self, labels: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the components connected by `edges` and return the updated labels."""
        relabeled = join_lookup(
            labels,
            connected_components(edges, self._store).toDF("component", "merged"),
            "component",
        )
        return self._store(
            relabeled.withColumn("component", F.coalesce("merged", "component")).drop(
                "merged"
            )
        )
