"""Import concept files into the clinical system and merge them into the stored dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.payloads import build_concept_payload
from catchwork.functions.text import fold, is_blank, or_default, or_empty, strip
from catchwork.operators.keyed import keep_first, keep_last
from catchwork.operators.ordering import continue_row_order
from catchwork.plans.delivery.outcomes import responses_for_batch, with_delivery_status
from catchwork.session import run_concurrently
from catchwork.sinks.outbox import CONCEPT, to_outbox_requests, write_outbox
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.concept_files import (
    CONCEPT_DEFAULTS,
    CONCEPT_HEADERS,
    load_concept_lines,
    parse_concepts,
)
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

_VALUE_COLUMNS = ("description", "concept_class", "datatype")
_REJECT_COLUMNS = ["line_id", "file_name", "line_no", "line_text", "reason"]


def plan_concepts(lines: DataFrame) -> DataFrame:
    """Parse concept lines, returning each record with its `payload` or its rejection `reason`."""
    is_valid = F.isnull("reason")
    defaults = {
        name: F.when(is_valid, F.coalesce(name, F.lit(value)))
        for name, value in CONCEPT_DEFAULTS.items()
    }
    return (
        parse_concepts(lines)
        .withColumns(defaults)
        .withColumn("payload", F.when(is_valid, build_concept_payload()))
    )


def concept_requests(plan: DataFrame) -> DataFrame:
    """Build outbox requests for the valid records."""
    return to_outbox_requests(plan.where(F.isnull("reason")), CONCEPT, "line_id")


def run_concept_import(
    spark: SparkSession,
    concept_files: Source,
    output: str,
    responses: Source | None = None,
) -> DataFrame:
    """Queue a request for each concept that `responses` does not report as created; return every record's outcome.

    The output folder is tied to one set of files: responses reference line IDs, which would shift with other files.
    """
    lines = load_concept_lines(spark, concept_files)
    folder = OutputFolder(spark, output)
    folder.claim(lines)
    batch_responses = responses_for_batch(
        folder, load_table(spark, responses, "responses")
    )
    records = materialize(
        with_delivery_status(plan_concepts(lines), batch_responses, CONCEPT, "line_id")
    )
    is_valid = F.isnull("reason")
    failures = records.where(is_valid & (F.col("delivery") == "failed"))
    run_concurrently(
        spark,
        lambda: folder.write(
            "failures",
            failures.select("line_id", "file_name", "line_no", "concept_name", "error"),
        ),
        lambda: folder.write(
            "rejects", records.where(~is_valid).select(_REJECT_COLUMNS)
        ),
        lambda: write_outbox(
            folder, concept_requests(records.where(F.col("delivery") != "created"))
        ),
    )
    outcome = F.when(is_valid, F.col("delivery")).otherwise("rejected")
    error = F.when(is_valid, F.col("error"))
    return records.select(
        "line_id",
        outcome.alias("outcome"),
        *CONCEPT_HEADERS,
        "payload",
        error.alias("error"),
    )


def merge_terms(concepts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the merged values and change type for each normalized name in the dictionary or the parsed records.

    Each term's first stored row is joined to its last incoming record. Only non-empty values overwrite stored ones.
    """

    def with_term_key(df: DataFrame) -> DataFrame:
        return df.where(~is_blank("concept_name")).withColumn(
            "term", fold("concept_name")
        )

    existing = keep_first(with_term_key(concepts), ["term"]).select(
        "term",
        "row_order",
        F.struct(*(or_empty(strip(name)).alias(name) for name in _VALUE_COLUMNS)).alias(
            "old"
        ),
    )
    incoming = keep_last(with_term_key(records), ["term"], ["line_id"]).select(
        "term", "line_id", F.struct(*_VALUE_COLUMNS).alias("new")
    )

    def merge_column(name: str) -> Column:
        insert_value = F.coalesce(f"new.{name}", F.lit(CONCEPT_DEFAULTS.get(name, "")))
        return F.when(F.isnull("old"), insert_value).otherwise(
            or_default(F.col(f"new.{name}"), F.col(f"old.{name}"))
        )

    change_type = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .when(F.struct(*_VALUE_COLUMNS) == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    return (
        existing.join(incoming, "term", "full")
        .withColumns({name: merge_column(name) for name in _VALUE_COLUMNS})
        .select(
            "term", change_type.alias("change"), *_VALUE_COLUMNS, "row_order", "line_id"
        )
    )


def build_merged_dictionary(
    concepts: DataFrame, records: DataFrame, terms: DataFrame
) -> DataFrame:
    """Upsert the result of `merge_terms` into the dictionary, keeping all stored rows and appending new terms."""
    updates = terms.where(F.col("change") == "updated").select(
        "row_order", F.struct(*_VALUE_COLUMNS).alias("new")
    )
    updated = concepts.join(updates, "row_order", "left").withColumns(
        {name: F.coalesce(f"new.{name}", name) for name in _VALUE_COLUMNS}
    )
    inserted = (
        continue_row_order(
            terms.where(F.col("change") == "inserted"), ["line_id"], concepts
        )
        .join(records.select("line_id", "concept_name"), "line_id")
        .select("row_order", *CONCEPT_HEADERS)
    )
    return updated.drop("new").unionByName(inserted, allowMissingColumns=True)


def run_dictionary_merge(
    spark: SparkSession, concepts: Source, concept_files: Source, output: str
) -> DataFrame:
    """Merge concept files into a dictionary by name, write it as a new table, and return each term's change."""
    existing = load_table(spark, concepts, "concepts")
    records = materialize(parse_concepts(load_concept_lines(spark, concept_files)))
    terms = materialize(merge_terms(existing, records))
    OutputFolder(spark, output).write_all(
        concepts=build_merged_dictionary(existing, records, terms),
        quarantine=records.where(is_blank("concept_name"))
        .fillna("blank_name", "reason")
        .select(_REJECT_COLUMNS),
    )
    return terms
