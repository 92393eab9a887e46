"""Build a human-readable report of the accounts, locations and concepts that could not be created."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.operators.columns import require_columns
from catchwork.plans.delivery.outcomes import (
    REQUEST_KEY,
    is_shared_log,
    request_key,
    request_outcomes,
)
from catchwork.sinks.outbox import CONCEPT, LOCATION, USER_EXACT, USER_FUZZY
from catchwork.sinks.report import CSV_OPTIONS
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.concept_files import load_concept_lines, parse_concepts
from catchwork.sources.rosters import EXACT_ROSTER, FUZZY_ROSTER, load_roster
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, load_table

_RECORD_SCHEMA = "job string, source_row bigint, record_name string, file_name string, line_no bigint"


def named_records(df: DataFrame, name_col: Column) -> DataFrame:
    """Select the `source_row` and `record_name` of each roster or org unit row."""
    return df.select(
        F.col("row_order").alias("source_row"), name_col.alias("record_name")
    )


def named_concept_lines(lines: DataFrame) -> DataFrame:
    """Return each concept line's file position and `record_name` (null for headers, empty lines and rejects)."""
    names = parse_concepts(lines).select(
        "line_id", F.col("concept_name").alias("record_name")
    )
    named_lines = lines.select("line_id", "file_name", "line_no").join(
        names, "line_id", "left"
    )
    return named_lines.withColumnRenamed("line_id", "source_row")


def _require_one_batch(responses: DataFrame, jobs: Sequence[str]) -> None:
    by_job = responses.where(F.col("job").isin(*jobs)).groupBy("job")
    batch_bounds = by_job.agg(
        F.min("batch_id").alias("one"), F.max("batch_id").alias("other")
    )
    if (
        conflict := batch_bounds.where(F.col("one") != F.col("other"))
        .orderBy("job")
        .first()
    ):
        raise ValueError(
            f"The log holds several batches of {conflict.job}, such as {conflict.one!r} and {conflict.other!r}; "
            "say in batch_ids which of them the given source belongs to"
        )


def failed_records(responses: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each request that never succeeded, with its last error and its record from `sources`, keyed by job.

    Requests with no matching record, or whose job has no source, are kept with `source_found` false, as are shared-log
    requests with a null `batch_id`. A source corresponds to one batch, so its job must not have several in the log.
    """
    key, source_found = request_key(responses), F.isnotnull("found")
    if is_shared_log(responses):
        _require_one_batch(responses, list(sources))
        source_found &= F.isnotnull("batch_id")
    records = responses.sparkSession.createDataFrame([], _RECORD_SCHEMA).limit(0)
    for job, source_df in sources.items():
        records = records.unionByName(
            source_df.withColumn("job", F.lit(job)), allowMissingColumns=True
        )
    return (
        request_outcomes(responses, key)
        .where(F.col("outcome") == "failed")
        .join(records.withColumn("found", F.lit(True)), REQUEST_KEY, "left")
        .select(
            *key,
            source_found.alias("source_found"),
            *(
                F.when(source_found, F.col(name)).alias(name)
                for name in ("record_name", "file_name", "line_no")
            ),
            *("attempts", "http_status", "error"),
        )
    )


def run_failure_report(
    spark: SparkSession,
    responses: Source,
    output: str,
    fuzzy_roster: Source | None = None,
    exact_roster: Source | None = None,
    org_units: Source | None = None,
    concept_files: Source | None = None,
    batch_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite each job's CSV report of failed requests, and return all failures.

    Record names are looked up in the given sources; passwords and payloads are never copied from them.
    For a shared log, `batch_ids` selects the batches to report.
    """
    log = load_table(spark, responses, "responses")
    if batch_ids is not None:
        log = require_columns(log, ["batch_id"]).where(
            F.col("batch_id").isin(*batch_ids)
        )
    sources = {}
    if fuzzy_roster is not None:
        sources[USER_FUZZY] = named_records(
            load_roster(spark, fuzzy_roster, FUZZY_ROSTER), F.col("full_name")
        )
    if exact_roster is not None:
        full_name = F.concat_ws(" ", "first_name", "surname")
        sources[USER_EXACT] = named_records(
            load_roster(spark, exact_roster, EXACT_ROSTER), full_name
        )
    if org_units is not None:
        sources[LOCATION] = named_records(
            load_snapshot(spark, org_units, "org_units"), F.col("unit_name")
        )
    if concept_files is not None:
        sources[CONCEPT] = named_concept_lines(load_concept_lines(spark, concept_files))

    folder = OutputFolder(spark, output)
    failures = folder.write("failures", failed_records(log, sources))
    writer = (
        failures.orderBy(request_key(log))
        .write.partitionBy("job")
        .options(**CSV_OPTIONS)
    )
    folder.publish("failure_lists", writer.csv)
    return failures
