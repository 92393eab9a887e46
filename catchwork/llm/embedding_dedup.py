"""Find near-duplicate embeddings using product quantisation and exact cosine similarity.

1. Identical vectors are deduplicated into a single node.
2. Each node is assigned an inverted list, a residual code and a set of lists to probe.
3. Each list is compared with its queries in tiles of bounded size. Table lookups prune most pairs with no false
   negatives, and the remaining candidates are verified with double-precision cosine similarity.
4. Instead of emitting every pair, a tile returns each node's link count and one edge connecting it to its component.

Only probe selection can miss a link, at a rate controlled by `recall`. Members of a dense cluster (see `quantiser`) are
all near duplicates of each other, so their links are counted without pairwise comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide
from catchwork.llm.arrays import to_binary_array, flat
from catchwork.llm.quantiser import CENTROIDS_PER_LEVEL, Quantiser, train_quantiser
from catchwork.llm.tables import Store, repartition_for_write, stored, working_tables
from catchwork.llm.vectors import as_matrix, is_finite, l2_normalize_rows
from catchwork.operators.graphs import connected_components
from catchwork.operators.keyed import join_lookup, repartition_by_key

MIN_COSINE = 0.98
TARGET_RECALL = 0.999
# Maximum number of distinct vectors used to train the quantiser. Only these are collected to the driver.
SAMPLE_VECTORS = 8_192
# Each label gets enough quantiser levels to keep its average inverted list size within this limit.
LIST_VECTORS = 512
TILE_ENTRIES = 512
TILE_QUERIES = 1_024
# Clusters with fewer sampled vectors than this are treated as sampling noise.
MIN_DENSE_CLUSTER_SAMPLES = 4

_INVERTED_LIST_KEYS = ["label", "dimensions", "list"]
_ASSIGNMENT_SCHEMA = "home bigint, code binary, error double, probes array<bigint>"
_ASSIGNMENT_BATCH_SIZE = 1_024


def _build_nodes(keyed: DataFrame, store: Store) -> DataFrame:
    """Deduplicate vectors per label, adding the row count (`copies`), smallest ID (`first_id`) and index `depth`."""
    grouped = keyed.dropna(subset="key").groupBy("label", "vector")
    vector_counts = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    node_columns = {
        "key": _key(),
        "node": F.monotonically_increasing_id(),
        "dimensions": F.size("vector"),
    }
    nodes = store(vector_counts.withColumns(node_columns), bulky=True)
    depth = F.greatest(
        F.ceil(F.log(float(CENTROIDS_PER_LEVEL), F.count("*") / LIST_VECTORS)), F.lit(1)
    )
    return nodes.join(store(nodes.groupBy("label").agg(depth.alias("depth"))), "label")


def _key() -> Column:
    return F.struct(
        *(
            F.xxhash64(F.lit(name), "label", "vector").alias(name)
            for name in ("lot", "check")
        )
    )


def _prepare_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise equal-length vectors and pad or truncate to `dimensions`. Truncation never increases a distance."""
    return l2_normalize_rows(as_matrix(vectors, max(dimensions, len(vectors[0]))))[
        :, :dimensions
    ]


def _fit_quantiser_on_sample(
    nodes: DataFrame, cosine: float, recall: float, sample_vectors: int
) -> Quantiser | None:
    """Train a quantiser on a hash-based sample of vectors of the most common length. Return None for empty input."""
    dimension_stats = nodes.groupBy("dimensions").agg(
        F.count("*").alias("nodes"), F.max("depth").alias("depth")
    )
    most_common, depth = dimension_stats.agg(
        F.max(F.struct("nodes", "dimensions")), F.max("depth")
    ).first()
    if most_common is None:
        return None
    count, dimensions = most_common
    is_sampled = (F.col("dimensions") == dimensions) & (
        F.pmod("key.lot", F.lit(count)) < 2 * sample_vectors
    )
    sample_table = (
        nodes.where(is_sampled)
        .select("key", "vector")
        .orderBy("key")
        .limit(sample_vectors)
        .toArrow()
    )
    sample = _prepare_vectors(sample_table["vector"].combine_chunks(), dimensions)
    min_cluster_size = max(
        MIN_DENSE_CLUSTER_SAMPLES, TILE_QUERIES * len(sample) / count
    )
    return train_quantiser(sample, cosine, depth, recall, min_cluster_size)


def _assign_to_lists(
    quantiser: Quantiser, vectors: pa.Array, depths: pa.Array
) -> pa.Array:
    group_keys = (
        vectors.value_lengths().to_numpy().astype(np.int64) << 8 | depths.to_numpy()
    )
    order = np.argsort(group_keys, kind="stable")
    assignments = []
    splits = np.union1d(
        np.flatnonzero(np.diff(group_keys[order])) + 1,
        np.arange(0, len(order), _ASSIGNMENT_BATCH_SIZE),
    )
    for rows in np.split(order, splits[1:]):
        points = _prepare_vectors(vectors.take(rows), quantiser.dimensions)
        depth = group_keys[rows[0]] & 255
        list_ids, codes, errors = quantiser.file(points, depth)
        point_idx, probe_lists = quantiser.probes(points, list_ids, depth)
        offsets = np.arange(len(rows) + 1)
        packed_codes = to_binary_array(codes.ravel(), offsets * codes.shape[1]).cast(
            pa.binary()
        )
        columns = [
            list_ids,
            packed_codes,
            errors,
            pa.ListArray.from_arrays(np.searchsorted(point_idx, offsets), probe_lists),
        ]
        assignments.append(
            pa.StructArray.from_arrays(columns, ["home", "code", "error", "probes"])
        )
    return pa.concat_arrays(assignments).take(np.argsort(order))


def _index(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Add each node's inverted list (`home`), residual `code`, quantisation `error` and lists to search (`probes`)."""

    @F.arrow_udf(_ASSIGNMENT_SCHEMA)
    def assign_lists(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        return _assign_to_lists(quantiser, vectors, depths)

    node_columns = ["label", "dimensions", "node", "copies", "vector"]
    return nodes.select(
        *node_columns, assign_lists("vector", "depth").alias("filed")
    ).select(*node_columns, "filed.*")


def _build_tiles(index: DataFrame, store: Store) -> DataFrame:
    """Pair every entry block with every query block of the same inverted list. Only entries have a `code`."""
    entries = index.withColumn("list", F.col("home"))
    queries = index.withColumn("list", F.explode("probes")).drop(
        "code", "error", "probes"
    )
    combined = entries.unionByName(queries, allowMissingColumns=True)
    is_entry = F.isnotnull("error")
    list_sizes = combined.groupBy(_INVERTED_LIST_KEYS).agg(
        ceil_divide(F.count_if(is_entry), TILE_ENTRIES).alias("entry_blocks"),
        ceil_divide(F.count_if(~is_entry), TILE_QUERIES).alias("query_blocks"),
        (F.min("node") < F.max("node")).alias("has_pair"),
    )
    lists_to_search = store(
        list_sizes.where(
            F.col("has_pair") & (F.least("entry_blocks", "query_blocks") > 0)
        )
    )

    def explode_block_ids(count_column: str, is_single_block: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), F.col(count_column)))
        return F.explode(
            F.when(is_single_block, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    return (
        combined.join(lists_to_search, _INVERTED_LIST_KEYS)
        .withColumn("entry_block", explode_block_ids("entry_blocks", is_entry))
        .withColumn("query_block", explode_block_ids("query_blocks", ~is_entry))
        .select(*combined.columns, "entry_block", "query_block")
    )


def _is_canonical_pair(entries: pa.RecordBatch, queries: pa.RecordBatch) -> np.ndarray:
    """Return a mask that deduplicates pairs: if two nodes probe each other's lists, the lower ID must be the query."""
    list_ids, query_list_idx = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probe_idx = (
        pc.index_in(entries["probes"].flatten(), pa.array(list_ids))
        .fill_null(len(list_ids))
        .to_numpy()
    )
    is_probed = np.zeros((len(entries), len(list_ids) + 1), bool)
    is_probed[entries["probes"].value_parent_indices().to_numpy(), probe_idx] = True
    return ~is_probed[:, query_list_idx] | (
        queries["node"].to_numpy() < entries["node"].to_numpy()[:, None]
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between `src` and `dst`."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _search_tile(quantiser: Quantiser, cosine: float, tile: pa.Table) -> pa.Table:
    """Return each linked `node` in a tile with its matching row count (`links`) and local component root (`target`)."""
    (rows,) = tile.combine_chunks().to_batches()
    entries, queries = rows.filter(rows["code"].is_valid()), rows.filter(
        rows["code"].is_null()
    )
    codes = flat(entries["code"])[0].reshape(len(entries), -1)
    query_points = _prepare_vectors(queries["vector"], quantiser.dimensions)
    candidates = quantiser.may_be_near(
        rows["list"][0].as_py(), codes, entries["error"].to_numpy(), query_points
    )
    candidates &= _is_canonical_pair(entries, queries)

    has_candidate = candidates.any(axis=1), candidates.any(axis=0)
    entries, queries = entries.filter(has_candidate[0]), queries.filter(
        has_candidate[1]
    )
    entry_vectors, query_vectors = (
        l2_normalize_rows(as_matrix(side["vector"], rows["dimensions"][0].as_py()))
        for side in (entries, queries)
    )
    entry_idx, query_idx = np.nonzero(
        candidates[np.ix_(*has_candidate)] & (entry_vectors @ query_vectors.T >= cosine)
    )

    combined = pa.concat_batches([entries, queries])
    nodes, first_idx, node_idx = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_idx]
    src = node_idx[entry_idx]
    dst = node_idx[len(entries) + query_idx]
    links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    columns = {
        "node": nodes,
        "links": links.astype(np.int64),
        "target": nodes[_find_component_roots(src, dst, len(nodes))],
    }
    return pa.table(columns).filter(links > 0)


def _find_edges(
    nodes: DataFrame, quantiser: Quantiser, cosine: float, store: Store
) -> DataFrame:
    """Return rows of `node`, a partial link count (`links`) and a `target` node in the same component."""
    index = store(_index(nodes, quantiser), bulky=True)
    tile_keys = [*_INVERTED_LIST_KEYS, "entry_block", "query_block"]
    search = partial(_search_tile, quantiser, cosine)
    tiles = repartition_by_key(_build_tiles(index, store), *tile_keys).groupBy(
        tile_keys
    )
    tile_edges = tiles.applyInArrow(
        lambda rows: search(rows), "node bigint, links bigint, target bigint"
    )

    members = index.where(F.col("home") < 0).withColumnRenamed("home", "list")
    clusters = members.groupBy(_INVERTED_LIST_KEYS).agg(
        F.sum("copies").alias("crowd"), F.min("node").alias("target")
    )
    cluster_edges = join_lookup(members, clusters, _INVERTED_LIST_KEYS).select(
        "node", F.col("crowd") - F.col("copies"), "target"
    )
    return store(repartition_for_write(tile_edges.union(cluster_edges)))


def _assign_components(nodes: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    edges = (
        links.where(F.col("node") != F.col("target"))
        .select(F.col("node").alias("source"), "target")
        .distinct()
    )
    node_components = store(
        nodes.select("node", "key", "copies", "first_id")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges, store), "node", "left")
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .select(
            "key",
            "first_id",
            "n_links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(node_components, component_ids, "component").select(
        "key", "n_links", "component_id"
    )


def find_near_duplicate_embeddings(
    rows: DataFrame,
    cosine: float = MIN_COSINE,
    label: Column | str = "label",
    recall: float = TARGET_RECALL,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each row of `vec_id` and `embedding`.

    Two rows are linked if they have the same label and dimension and their cosine similarity is at least `cosine`. Pass
    a constant as `label` to compare all rows. Each connected component is identified by its smallest ID, and rows with
    that ID are kept. `recall` is the target recall for pairs exactly at the threshold; 1 guarantees that all pairs are
    found, but probes many more lists.

    A row with a null label, or a null, empty, zero or non-finite vector, has no links. Repeated rows are linked like
    any other duplicates, and null IDs are ignored when choosing a component ID. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < cosine < 1 or not 0 < recall <= 1:
        raise ValueError(
            "The cosine must lie between 0 and 1, and the recall above 0 and up to 1"
        )
    is_valid = (
        F.isnotnull("label")
        & is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    keyed = rows.select("vec_id", label, "embedding").toDF("vec_id", "label", "vector")
    keyed = keyed.withColumn("key", F.when(is_valid, _key()))
    with working_tables(rows.sparkSession) as store:
        nodes = _build_nodes(keyed, store)
        if quantiser := _fit_quantiser_on_sample(nodes, cosine, recall, sample_vectors):
            components = _assign_components(
                nodes, _find_edges(nodes, quantiser, cosine, store), store
            )
        else:
            components = nodes.select(
                "key",
                F.col("copies").alias("n_links"),
                F.col("first_id").alias("component_id"),
            )
        component_id = F.coalesce("component_id", "vec_id").cast("bigint")
        return stored(
            join_lookup(keyed, components, "key").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.equal_null("vec_id", component_id).alias("kept"),
            )
        )
