"""Second phase of a concept import: link each created concept to the answers and set members listed in its file.

Files reference these by name, but the clinical system requires UUIDs, which exist only after the concepts are created.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.text import fold, parse_list_items
from catchwork.operators.keyed import keep_first, join_lookup
from catchwork.plans.delivery.outcomes import responses_for_batch, with_delivery_status
from catchwork.session import run_concurrently
from catchwork.sinks.outbox import (
    CONCEPT,
    CONCEPT_LINKS,
    to_outbox_requests,
    write_outbox,
)
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.concept_files import (
    CONCEPT_HEADERS,
    LINK_HEADERS,
    load_concept_lines,
    parse_concepts,
)
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

# Maps each list column to its UUID output column and its key in the request payload.
_LIST_FIELDS = {
    "answers": ("answer_uuids", "answers"),
    "set_members": ("member_uuids", "setMembers"),
}
_LINE_COLUMNS = ["line_id", "file_name", "line_no"]


def created_concepts(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the created records that have a `concept_uuid`, with their normalized name (`term`) and list columns."""
    records = parse_concepts(lines, CONCEPT_HEADERS | LINK_HEADERS).where(
        F.isnull("reason")
    )
    created = with_delivery_status(records, responses, CONCEPT, "line_id").where(
        F.col("created_uuid") != ""
    )
    uuid = F.col("created_uuid").alias("concept_uuid")
    term = fold("concept_name").alias("term")
    return created.select(*_LINE_COLUMNS, uuid, term, *LINK_HEADERS)


def resolve_items(created: DataFrame) -> DataFrame:
    """Explode created concepts' lists into one row per `item`, with its `list`, position (`place`) and `target` UUID.

    The target is the first created concept with that name in the same file, falling back to any file, or null.
    """
    lists = F.create_map(
        *(
            expr
            for name in _LIST_FIELDS
            for expr in (F.lit(name), F.array_distinct(parse_list_items(name)))
        )
    )
    items = created.select(
        *_LINE_COLUMNS, "concept_uuid", F.explode(lists).alias("list", "items")
    ).select(
        *_LINE_COLUMNS,
        "concept_uuid",
        "list",
        F.posexplode("items").alias("place", "item"),
    )
    candidates = created.select("file_name", "term", "line_id", "concept_uuid")
    file_lookup = keep_first(
        candidates.toDF("file_name", "item", "first", "target"),
        ["file_name", "item"],
        ["first"],
    )
    global_lookup = keep_first(file_lookup, ["item"], ["first"]).select(
        "item", F.col("target").alias("elsewhere")
    )
    joined = join_lookup(
        join_lookup(items, file_lookup, ["file_name", "item"]), global_lookup, "item"
    )
    return joined.select(
        *items.columns, F.coalesce("target", "elsewhere").alias("target")
    )


def build_link_updates(items: DataFrame) -> DataFrame:
    """Build the UUID lists, `unresolved` item count and `payload` for each concept with at least one list item."""

    def collect_target_uuids(name: str) -> Column:
        link = F.when(
            (F.col("list") == name) & F.isnotnull("target"), F.struct("place", "target")
        )
        return F.array_distinct(F.sort_array(F.collect_list(link))["target"]).alias(
            name
        )

    # All of a concept's items come from one input line, so they are safe to collect into a single row.
    unresolved = (
        F.size(F.collect_set(F.when(F.isnull("target"), F.col("item"))))
        .cast("bigint")
        .alias("unresolved")
    )
    non_empty_lists = {
        key: F.when(F.size(name) > 0, F.col(name))
        for name, (_, key) in _LIST_FIELDS.items()
    }
    payload = F.to_json(
        F.struct(*(uuids.alias(key) for key, uuids in non_empty_lists.items()))
    )
    return (
        items.groupBy("line_id", "concept_uuid")
        .agg(*map(collect_target_uuids, _LIST_FIELDS), unresolved)
        .select(
            "line_id",
            "concept_uuid",
            *(
                F.array_join(name, ",").alias(column)
                for name, (column, _) in _LIST_FIELDS.items()
            ),
            "unresolved",
            F.when(F.coalesce(*non_empty_lists.values()).isNotNull(), payload).alias(
                "payload"
            ),
        )
    )


def run_concept_linking(
    spark: SparkSession, concept_files: Source, responses: Source, output: str
) -> DataFrame:
    """Queue an update with the answers and set members of each created concept, and return every concept's links.

    `output` may be the import's output folder: the `outbox` and `unresolved` tables are written to its `links`
    subfolder. The files must be the ones that were imported, because responses reference line IDs.
    """
    lines = load_concept_lines(spark, concept_files)
    folder = OutputFolder(spark, output).folder("links")
    folder.claim(lines)
    created = materialize(
        created_concepts(
            lines,
            responses_for_batch(folder, load_table(spark, responses, "responses")),
        )
    )
    items = materialize(resolve_items(created))
    unresolved = items.where(F.isnull("target")).groupBy(*_LINE_COLUMNS, "item")
    updates, _ = run_concurrently(
        spark,
        lambda: materialize(build_link_updates(items)),
        lambda: folder.write(
            "unresolved",
            unresolved.agg(F.sort_array(F.collect_set("list")).alias("lists")),
        ),
    )
    write_outbox(
        folder,
        to_outbox_requests(
            updates.dropna(subset="payload"),
            CONCEPT_LINKS,
            "line_id",
            0,
            "concept_uuid",
        ),
    )
    return updates
