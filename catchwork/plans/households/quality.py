"""Data quality checks for missing, implausible and misreported registration values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwork.functions.clock import DAY, is_within_seconds_after
from catchwork.functions.names import normalize_registration_type
from catchwork.functions.numbers import total
from catchwork.functions.text import is_blank
from catchwork.plans.distribution.facility import with_net_demand
from catchwork.plans.distribution.worker import latest_per_worker
from catchwork.storage import materialize

# A sync delay longer than this indicates that the device clock was reset.
MAX_SYNC_DELAY = 365 * DAY
# Registration types that are expected to be large and are excluded from outlier detection.
INSTITUTIONAL_TYPES = ("school", "institution")
OUTLIER_IQR_MULTIPLIER = 3


def profile_quality(registrations: DataFrame) -> DataFrame:
    """Count missing values, invalid household sizes, duplicate IDs and implausible timestamps per facility."""
    non_blank_id = F.when(~is_blank("household_id"), F.col("household_id"))
    return (
        with_net_demand(registrations)
        .withColumn("known_id", non_blank_id)
        .groupBy("facility")
        .agg(
            F.count("*").alias("registrations"),
            F.count_if(F.isnull("known_id")).alias("missing_id"),
            F.count_if(is_blank("created_by")).alias("missing_creator"),
            F.count_if(is_blank("head_name")).alias("missing_head_name"),
            F.count_if(is_blank("village")).alias("missing_village"),
            F.count_if(F.isnull("members")).alias("missing_members"),
            F.count_if(F.col("members") <= 0).alias("invalid_members"),
            (F.count("known_id") - F.count_distinct("known_id")).alias("repeated_ids"),
            F.count_if(
                ~is_within_seconds_after("registered_at", "synced_at", MAX_SYNC_DELAY)
            ).alias("bad_clock"),
        )
    )


def audit_reported_nets(registrations: DataFrame) -> DataFrame:
    """Aggregate each worker's over- and under-reported nets relative to the allocation rule."""
    excess = F.col("nets_reported") - F.col("nets")
    return (
        latest_per_worker(registrations)
        .groupBy("created_by")
        .agg(
            F.count("*").alias("households"),
            F.count_if(F.isnull("nets_reported")).alias("unreported"),
            F.count_if(excess > 0).alias("over_rows"),
            F.count_if(excess < 0).alias("under_rows"),
            total(excess, excess > 0).alias("excess_nets"),
            total(-excess, excess < 0).alias("short_nets"),
            F.try_divide(F.count_if(excess > 0), F.count("nets_reported")).alias(
                "over_share"
            ),
        )
    )


def find_size_outliers(registrations: DataFrame) -> DataFrame:
    """Return households whose size is more than three interquartile ranges above their facility's upper quartile."""
    is_eligible = (F.col("members") >= 1) & ~normalize_registration_type(
        "registration_type"
    ).isin(*INSTITUTIONAL_TYPES)
    households = with_net_demand(registrations.where(is_eligible))

    # Compute exact quartiles from a histogram, so the window processes one row per size instead of per household.
    facility_window = Window.partitionBy("facility")
    histogram = (
        households.groupBy("facility", "members")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(facility_window.orderBy("members")),
                "all": F.sum("count").over(facility_window),
            }
        )
    )

    def compute_quartile(n: int) -> Column:
        return F.min(
            F.when(4 * F.col("up_to") >= n * F.col("all"), F.col("members"))
        ).over(facility_window)

    scaled_iqr = F.try_multiply(
        F.col("q3") - F.col("q1"), F.lit(OUTLIER_IQR_MULTIPLIER)
    )
    outlier_sizes = histogram.withColumns(
        {"q1": compute_quartile(1), "q3": compute_quartile(3)}
    ).where(F.col("members") - F.col("q3") > scaled_iqr)
    outliers = households.join(materialize(outlier_sizes), ["facility", "members"])
    return outliers.select(
        "row_order", "facility", "household_id", "members", "q1", "q3"
    )
