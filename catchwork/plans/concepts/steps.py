"""Run individual concept import steps on a directory of tables, to trace a record through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.concepts import importing
from catchwork.sinks import outbox
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.concept_files import CONCEPT_HEADERS
from catchwork.sources.tables import read_table


def _plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return importing.plan_concepts(read_table(spark, data_dir, "concept_lines"))


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed fields of valid records, with defaults for columns missing from a file."""
    return (
        _plan(spark, data_dir)
        .where("reason IS NULL")
        .select("line_id", *CONCEPT_HEADERS)
    )


def concept_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request payload for each valid record."""
    return _plan(spark, data_dir).where("reason IS NULL").select("line_id", "payload")


def write_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outbox for an initial import and return it as the sender would read it."""
    return outbox.write_outbox(
        OutputFolder.scratch(spark, "outbox"),
        importing.concept_requests(_plan(spark, data_dir)),
    )
