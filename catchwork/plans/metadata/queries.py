"""Run the metadata jobs on a folder of tables. All output is written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.plans.metadata import elements, pulls
from catchwork.sources.tables import read_table, read_tables
from catchwork.storage import scratch_folder


def api_collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all fetched pages in order, plus one row per failed fetch."""
    return pulls.run_collection_scan(
        spark,
        read_table(spark, data_dir, "api_pages"),
        scratch_folder(spark, "entries"),
    )


def org_unit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly fetched units into the stored hierarchy, flagging new, renamed and moved units."""
    tables = read_tables(spark, data_dir, "org_units", "api_pages")
    return pulls.run_unit_refresh(spark, *tables, scratch_folder(spark, "unit-refresh"))


def data_element_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest definition of each data element."""
    pages = read_table(spark, data_dir, "api_pages")
    return elements.run_element_catalog(spark, pages, scratch_folder(spark, "catalog"))


def data_element_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, duplicate and overlong field values in the data element catalog."""
    return elements.validate_data_elements(data_element_catalog(spark, data_dir))
