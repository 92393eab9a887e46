"""Run the models on a directory of tables, writing saved models and evaluations to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchwork.models import (
    anomalies,
    concept_class,
    forecast,
    household_size,
    segments,
    unit_matcher,
)
from catchwork.sources.tables import read_table, read_tables
from catchwork.storage import scratch_folder


def impute_household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sizes and nets for households that the plans leave unallocated, and for a holdout set."""
    registrations = read_table(spark, data_dir, "registrations")
    return household_size.run_size_imputation(
        spark, registrations, scratch_folder(spark, "household-size")
    )


def learned_unit_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each roster row to its most likely catchment using a model trained on confirmed matches."""
    tables = read_tables(spark, data_dir, "roster_fuzzy", "org_units")
    return unit_matcher.run_unit_matcher(
        spark, *tables, scratch_folder(spark, "unit-matcher")
    )


def predict_concept_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for every concept."""
    concepts = read_table(spark, data_dir, "concepts")
    return concept_class.run_class_prediction(
        spark, concepts, scratch_folder(spark, "concept-class")
    )


def catchment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catchment areas into four segments by household size distribution."""
    registrations = read_table(spark, data_dir, "registrations")
    return segments.run_segmentation(
        spark, registrations, scratch_folder(spark, "segments")
    )


def worker_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workers by anomalies in household sizes, reported nets, duplicates and registration speed."""
    return anomalies.score_workers(read_table(spark, data_dir, "registrations"))


def facility_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's mid-campaign forecast and prediction interval with its actual registered demand."""
    return forecast.backtest_demand(
        *read_tables(spark, data_dir, "registrations", "org_units")
    )
