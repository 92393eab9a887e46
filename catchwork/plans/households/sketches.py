"""Approximate aggregations that use bounded-size sketches to avoid shuffling household IDs and card numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.clock import seconds_between, utc_date
from catchwork.functions.names import normalize_card_number
from catchwork.functions.numbers import total
from catchwork.plans.distribution.facility import NATIONAL_TOTAL, with_net_demand
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import Source, load_table

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
DELAY_PERCENTILES = (50, 90, 99)
# Sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 64


def daily_summaries(registrations: DataFrame) -> DataFrame:
    """Return the registration count and a HyperLogLog sketch of household IDs per facility and UTC sync date."""
    # Hash the IDs first, because the sketch ignores empty strings.
    household_hash = F.when(F.isnotnull("household_id"), F.xxhash64("household_id"))
    return (
        with_net_demand(registrations)
        .groupBy("facility", utc_date("synced_at").alias("sync_date"))
        .agg(
            F.count("*").alias("registrations"),
            F.hll_sketch_agg(household_hash, HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_households(summaries: DataFrame) -> DataFrame:
    """Estimate distinct households per facility and nationally from any subset of daily summaries."""
    agg_exprs = total("registrations").alias("registrations"), F.hll_union_agg(
        "sketch"
    ).alias("sketch")
    facility_totals = summaries.groupBy("facility").agg(*agg_exprs)
    national_total = (
        facility_totals.groupBy(F.pmod(F.xxhash64("facility"), F.lit(MERGE_GROUPS)))
        .agg(*agg_exprs)
        .agg(*agg_exprs)
    )
    return (
        facility_totals.withColumn("is_total", F.lit(False))
        .unionByName(
            national_total.withColumns(
                {"facility": F.lit(NATIONAL_TOTAL), "is_total": F.lit(True)}
            )
        )
        .select(
            "facility",
            "is_total",
            "registrations",
            F.hll_sketch_estimate("sketch").alias("households"),
        )
    )


def run_household_estimate(
    spark: SparkSession, registrations: Source, output_dir: str
) -> DataFrame:
    """Write the daily summaries and estimate distinct households from the stored sketches."""
    summaries = daily_summaries(load_table(spark, registrations, "registrations"))
    return estimate_households(
        OutputFolder(spark, output_dir).write("daily_summaries", summaries)
    )


def estimate_sync_delay(registrations: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in seconds between registration and sync, per facility."""
    delay = seconds_between("registered_at", "synced_at")
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in DELAY_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        with_net_demand(
            registrations.where(F.col("registered_at") <= F.col("synced_at"))
        )
        .groupBy("facility")
        .agg(
            F.count("*").alias("measured"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(DELAY_PERCENTILES)
            ),
            F.max(delay).alias("max_seconds"),
        )
    )


def find_frequent_card_numbers(
    registrations: DataFrame, rate_denominator: int = 500
) -> DataFrame:
    """Find likely placeholder card numbers: those on more than 1 in `rate_denominator` rows that have a card number.

    The frequent-items sketch never undercounts, and at this capacity it overcounts by less
    than a quarter of the threshold, so no frequent card number is missed and no rare one is reported.
    """
    max_items_tracked = F.lit(16 * rate_denominator)
    merge_group = F.spark_partition_id() % MERGE_GROUPS
    cards = registrations.select(
        normalize_card_number("head_id").alias("card"), merge_group.alias("lane")
    )
    partial_sketches = (
        cards.dropna()
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "card", max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would have no sketch to merge.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    top_cards = merged.select(
        "rows",
        F.inline(
            F.call_function(
                "approx_top_k_estimate", "sketch", F.lit(2 * rate_denominator)
            )
        ),
    )
    return (
        top_cards.where(F.col("count") * rate_denominator > F.col("rows"))
        .select("item", "count")
        .toDF("card", "uses")
    )
