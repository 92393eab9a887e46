"""Fieldwork monitoring: daily registration progress, worker workloads and verification sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwork.functions.clock import utc_date
from catchwork.functions.numbers import total, ceil_divide
from catchwork.operators.keyed import top_n_per_group
from catchwork.operators.ordering import add_row_numbers
from catchwork.plans.distribution.facility import with_net_demand
from catchwork.plans.distribution.worker import HOUSEHOLD_KEY, latest_per_worker
from catchwork.storage import materialize

DAYS_PER_WEEK = 7


def daily_progress(registrations: DataFrame) -> DataFrame:
    """Count registrations per facility and UTC sync date, with zero-filled date gaps and running totals."""
    group_cols = ["facility", "sync_date"]
    measures = ("registrations", "new_households", "nets")
    demand = with_net_demand(registrations).withColumn(
        "sync_date", utc_date("synced_at")
    )
    first_seen = (
        demand.where(F.isnotnull("household_id"))
        .groupBy("facility", "household_id")
        .agg(F.min("sync_date").alias("sync_date"))
    )
    daily_totals = (
        demand.select(*group_cols, F.lit(1).alias("registrations"), "nets")
        .unionByName(
            first_seen.select(*group_cols, F.lit(1).alias("new_households")),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols)
        .agg(*(total(measure).alias(measure) for measure in measures))
    )

    # Each window partition holds one row per day, regardless of facility size.
    date_window = Window.partitionBy("facility").orderBy("sync_date")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("sync_date").over(date_window), 1), "sync_date"
    )
    gap_filled = (
        daily_totals.withColumn("until", gap_end_date)
        .withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.datediff("until", "sync_date")))
        )
        .select(
            "facility",
            F.date_add("sync_date", "later").alias("sync_date"),
            *(
                F.when(F.col("later") == 0, F.col(measure)).otherwise(0).alias(measure)
                for measure in measures
            ),
        )
    )
    rolling_week_window = date_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    return gap_filled.withColumns(
        {
            "households_so_far": F.sum("new_households").over(date_window),
            "nets_so_far": F.sum("nets").over(date_window),
            "week_average": F.sum("registrations").over(rolling_week_window)
            / DAYS_PER_WEEK,
        }
    )


def top_workers_by_workload(registrations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each facility's `top_n` workers by household count, with their share of the facility total."""
    workloads = (
        with_net_demand(latest_per_worker(registrations))
        .groupBy("facility", "created_by")
        .agg(F.count("*").alias("households"))
    )
    facility_totals = workloads.groupBy("facility").agg(
        F.sum("households").alias("all")
    )
    top_workers = top_n_per_group(
        workloads, ["facility"], [F.desc("households"), "created_by"], top_n
    )
    share = F.col("households") / F.col("all")
    return top_workers.join(facility_totals, "facility").select(
        "facility", "place", "created_by", "households", share.alias("share")
    )


def draw_verification_sample(
    registrations: DataFrame, rate_denominator: int = 20, salt: str = "round1:"
) -> DataFrame:
    """Sample 1 in `rate_denominator` households per worker, rounded up, for supervisor verification visits.

    Households are ranked by the SHA-256 hash of the salt and their ID, so the sample is reproducible and auditable.
    """
    latest = latest_per_worker(registrations.where(F.isnotnull("household_id")))
    sample_hash = F.sha2(F.concat(F.lit(salt), "household_id"), 256)
    candidates = materialize(
        latest.select(
            *HOUSEHOLD_KEY,
            "row_order",
            "village",
            "members",
            sample_hash.alias("ticket"),
        )
    )
    household_counts = materialize(
        candidates.groupBy("created_by").agg(F.count("*").alias("households"))
    )
    sample_size = ceil_divide(F.col("households"), rate_denominator)
    return (
        add_row_numbers(candidates, ["ticket"], ["created_by"])
        .join(household_counts, "created_by")
        .where(F.col("position") <= sample_size)
        .select(
            *HOUSEHOLD_KEY,
            F.col("position").cast("int").alias("visit_no"),
            "row_order",
            "village",
            "members",
            "households",
            (F.col("households") / sample_size).alias("weight"),
        )
    )
