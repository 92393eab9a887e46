"""Run the concept jobs on a directory of tables. Any output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.concepts import dictionary, importing, linking
from catchwork.sources.tables import read_table, read_tables
from catchwork.storage import scratch_folder


def concept_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request and delivery outcome for each record in the concept files."""
    lines, responses = read_tables(spark, data_dir, "concept_lines", "responses")
    return importing.run_concept_import(
        spark, lines, scratch_folder(spark, "concept-import"), responses
    )


def concept_link_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the updates that link each created concept to its answers and set members by UUID."""
    tables = read_tables(spark, data_dir, "concept_lines", "responses")
    return linking.run_concept_linking(
        spark, *tables, scratch_folder(spark, "concept-links")
    )


def concept_dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the concept files into the stored dictionary by name."""
    tables = read_tables(spark, data_dir, "concepts", "concept_lines")
    return importing.run_dictionary_merge(
        spark, *tables, scratch_folder(spark, "dictionary")
    )


def concept_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each concept's answers and set members to dictionary entries."""
    return dictionary.resolve_links(read_table(spark, data_dir, "concepts"))


def concept_set_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive members of every concept set."""
    return dictionary.expand_sets(read_table(spark, data_dir, "concepts"))


def concept_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wave in which each concept can be imported."""
    return dictionary.compute_import_waves(read_table(spark, data_dir, "concepts"))


def concept_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and synonyms used by more than one concept."""
    return dictionary.find_name_conflicts(read_table(spark, data_dir, "concepts"))


def similar_concept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names across the dictionary."""
    return dictionary.find_similar_names(read_table(spark, data_dir, "concepts"))
