"""Match the delivery log to requests, to trace how each outcome was derived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.text import is_blank
from catchwork.operators.name_matching import ACCEPTED_SCORE
from catchwork.plans.accounts.exact import filter_named_rows
from catchwork.plans.accounts.matching import match_catchments
from catchwork.plans.concepts.importing import plan_concepts
from catchwork.plans.delivery.outcomes import (
    REQUEST_KEY,
    judge_responses,
    with_delivery_status,
)
from catchwork.plans.hierarchy.catchments import extract_catchments
from catchwork.plans.locations.sync import build_unit_hierarchy, plan_locations
from catchwork.sinks.outbox import CONCEPT, LOCATION, USER_EXACT, USER_FUZZY
from catchwork.sources.tables import read_table, read_tables


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every request of the four jobs as 'created', 'failed' or 'pending' (no response yet)."""
    fuzzy_roster, exact_roster, units, locations, concept_lines, responses = (
        read_tables(
            spark,
            data_dir,
            "roster_fuzzy",
            "roster_exact",
            "org_units",
            "locations",
            "concept_lines",
            "responses",
        )
    )
    matched = match_catchments(
        fuzzy_roster.where(~is_blank("full_name")),
        extract_catchments(units),
        floor=ACCEPTED_SCORE,
    )
    source_rows = {
        USER_FUZZY: matched.where("accepted").select("row_order"),
        USER_EXACT: filter_named_rows(exact_roster).select("row_order"),
        LOCATION: plan_locations(build_unit_hierarchy(units), locations).select(
            "row_order"
        ),
        CONCEPT: plan_concepts(concept_lines)
        .where(F.isnull("reason"))
        .select("line_id"),
    }
    status_dfs = (
        with_delivery_status(
            df.toDF("source_row"), responses, job, "source_row"
        ).withColumn("job", F.lit(job))
        for job, df in source_rows.items()
    )
    return reduce(DataFrame.unionByName, status_dfs).select(*REQUEST_KEY, "delivery")


def response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UUID or error message from each response."""
    return judge_responses(read_table(spark, data_dir, "responses")).select(
        "response_id", "uuid", "error"
    )
