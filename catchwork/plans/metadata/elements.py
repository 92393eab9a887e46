"""Build and validate the catalog of data elements: the questions on the forms that workers fill in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.json_fields import get_json_boolean, get_json_text
from catchwork.functions.text import is_blank
from catchwork.operators.columns import true_condition_names
from catchwork.operators.keyed import keep_last, join_lookup
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import (
    ENVELOPES,
    FETCH_ORDER,
    materialize_entry_fields,
    load_pages,
    find_page_errors,
)
from catchwork.sources.tables import Source

# Fields that every element should populate, and fields that must be unique across elements.
REQUIRED_FIELDS = (
    "element_name",
    "short_name",
    "domain_type",
    "value_type",
    "aggregation_type",
    "category_combo_id",
)
UNIQUE_FIELDS = ("element_name", "short_name", "code")
MAX_SHORT_NAME_LENGTH = 50


def parse_data_elements(pages: DataFrame) -> DataFrame:
    """Parse the entries of data element pages into typed columns."""
    fields = {
        "element_id": get_json_text("entry", "$.id"),
        "element_name": get_json_text("entry", "$.name"),
        "short_name": get_json_text("entry", "$.shortName"),
        "code": get_json_text("entry", "$.code"),
        "domain_type": get_json_text("entry", "$.domainType"),
        "value_type": get_json_text("entry", "$.valueType"),
        "aggregation_type": get_json_text("entry", "$.aggregationType"),
        "zero_is_significant": get_json_boolean("entry", "$.zeroIsSignificant"),
        "category_combo_id": get_json_text("entry", "$.categoryCombo.id"),
        "option_set_id": get_json_text("entry", "$.optionSet.id"),
    }
    return materialize_entry_fields(pages, fields)


def run_element_catalog(spark: SparkSession, pages: Source, output: str) -> DataFrame:
    """Write the latest definition of every data element as a typed catalog, and return it."""
    entries = parse_data_elements(load_pages(spark, pages, ENVELOPES["data_elements"]))
    latest = keep_last(
        entries.dropna(subset="element_id"),
        ["element_id"],
        FETCH_ORDER,
        times_seen=F.count("*"),
    )
    catalog, _ = OutputFolder(spark, output).write_all(
        data_elements=latest.drop(*FETCH_ORDER, "readable"),
        problems=find_page_errors(entries, "element_id"),
    )
    return catalog


def validate_data_elements(catalog: DataFrame) -> DataFrame:
    """Return the validation errors to fix before importing the catalog, one row per element, `field` and `problem`."""
    fields_to_validate = list(dict.fromkeys([*REQUIRED_FIELDS, *UNIQUE_FIELDS]))
    field_values = catalog.unpivot("element_id", fields_to_validate, "field", "value")
    field = F.col("field")
    duplicates = (
        field_values.where(field.isin(*UNIQUE_FIELDS) & ~is_blank("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    checks = {
        "missing": field.isin(*REQUIRED_FIELDS) & is_blank("value"),
        "not_unique": F.isnotnull("holders"),
        "too_long": (field == "short_name")
        & (F.length("value") > MAX_SHORT_NAME_LENGTH),
    }
    problem = F.explode(true_condition_names(checks))
    return join_lookup(field_values, duplicates, ["field", "value"]).select(
        "element_id", "field", problem.alias("problem"), "value"
    )
