"""Forecast each facility's final demand for nets while registration is still in progress.

Registrations arrive in bursts: a worker covers a catchment and then moves on. Remaining demand is
therefore the rest of the active bursts, plus first bursts in catchments of the hierarchy that have
not started, plus repeat bursts in the others. The rate and size of each are estimated from the last
week, and the remaining duration from the decline in weekly starts since their peak.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.clock import DAY, epoch_period_index
from catchwork.functions.names import facility_of
from catchwork.functions.nets import NETS_PER_BALE, nets_for
from catchwork.functions.numbers import total, integer_divide
from catchwork.plans.hierarchy.units import CATCHMENT_LEVEL, find_units
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

WEEK = 7 * DAY
# Relative variance of the national forecast, calibrated by backtesting on past weeks.
OUTLOOK_VARIANCE = 0.1


def aggregate_catchment_demand(
    registrations: DataFrame, org_units: DataFrame
) -> DataFrame:
    """Sum nets per catchment (`so_far`, `last_week`, `week_before`) and add the weeks since it `started`."""
    (latest_sync,) = registrations.agg(F.max(F.unix_seconds("synced_at"))).first()
    weeks_ago = integer_divide((latest_sync or 0) - F.unix_seconds("synced_at"), WEEK)
    uploads_df = registrations.select(
        "org_unit_name", nets_for("members").alias("nets"), weeks_ago.alias("weeks_ago")
    )
    catchments_df = find_units(org_units, unit_level=CATCHMENT_LEVEL).select(
        F.col("unit_name").alias("org_unit_name")
    )
    return (
        uploads_df.unionByName(catchments_df, allowMissingColumns=True)
        .groupBy("org_unit_name")
        .agg(
            total("nets").alias("so_far"),
            total("nets", F.col("weeks_ago") == 0).alias("last_week"),
            total("nets", F.col("weeks_ago") == 1).alias("week_before"),
            F.max("weeks_ago").alias("started"),
        )
    )


def _estimate_remaining_weeks(catchments_df: DataFrame) -> float:
    """Estimate remaining catchment starts as a multiple of last week's, assuming they follow a Gaussian curve."""
    weekly_starts = dict(catchments_df.groupBy("started").count().collect())
    unstarted_count = weekly_starts.pop(None, 0)
    if 0 not in weekly_starts:
        return 0.0
    max_weeks = unstarted_count / weekly_starts[0]
    weeks_since_peak = max(sorted(weekly_starts), key=weekly_starts.get)
    if weeks_since_peak == 0:
        return max_weeks
    ratio_to_peak = weekly_starts[0] / weekly_starts[weeks_since_peak]
    # Tail area of the curve after the end of this week, normalized by this week's height.
    sigma = weeks_since_peak / math.sqrt(-2 * math.log(ratio_to_peak))
    remaining_weeks = (
        NormalDist(0, sigma).cdf(-weeks_since_peak - 0.5)
        * sigma
        * math.sqrt(math.tau)
        / ratio_to_peak
    )
    return min(remaining_weeks, max_weeks)


def _estimate_remaining_demand(catchments_df: DataFrame) -> tuple[Column, Column]:
    """Return the mean and variance of each catchment's remaining demand for nets."""
    last_week = F.col("last_week").cast("double")
    week_before = F.col("week_before")
    started = F.col("started")

    def moments_per_catchment(has_new_burst: Column, is_eligible: Column) -> Column:
        moments = (
            F.sum(F.when(has_new_burst, last_week**power))
            / F.greatest(F.count_if(is_eligible), F.lit(1))
            for power in (1, 2)
        )
        return F.array(*(F.coalesce(moment, F.lit(0.0)) for moment in moments))

    def weighted_sum(nets: Column, prior: float) -> Column:
        """Sum nets with square-root weighting by catchment size, since larger catchments vary more per week."""
        return (
            F.coalesce(
                F.sum(F.when(week_before > 0, nets / F.sqrt(last_week + week_before))),
                F.lit(0.0),
            )
            + prior
        )

    continuation_prob, first_burst_moments, repeat_burst_moments = catchments_df.agg(
        weighted_sum(last_week, prior=0.5)
        / weighted_sum(last_week + week_before, prior=1),
        moments_per_catchment(started == 0, started.isNull()),
        moments_per_catchment((started > 0) & (week_before == 0), started.isNotNull()),
    ).first()

    # An active burst's duration is geometrically distributed, and its rate's standard deviation equals its mean.
    burst_weeks = 1 / (1 - continuation_prob)
    active_mean = last_week * continuation_prob * burst_weeks
    active_variance = (
        active_mean**2 + 2 * continuation_prob * (last_week * burst_weeks) ** 2
    )
    # New bursts form a compound Poisson process, so their variance is given by the second moment of their size.
    weekly_moments = F.when(started.isNull(), F.lit(first_burst_moments)).otherwise(
        F.lit(repeat_burst_moments)
    )
    weeks = _estimate_remaining_weeks(catchments_df)
    return (
        active_mean + weeks * burst_weeks * weekly_moments[0],
        active_variance + weeks * burst_weeks**2 * weekly_moments[1],
    )


def _gamma_quantile(mean: Column, variance: Column, probability: float) -> Column:
    """Approximate a gamma quantile (Wilson-Hilferty), which suits skewed, non-negative quantities."""
    cube_root_variance = F.coalesce(F.try_divide(variance, 9 * mean * mean), F.lit(0.0))
    return mean * F.pow(
        F.greatest(
            1
            - cube_root_variance
            + NormalDist().inv_cdf(probability) * F.sqrt(cube_root_variance),
            F.lit(0.0),
        ),
        3,
    )


def get_median_upload_cutoff(registrations: DataFrame) -> datetime | None:
    """Return the end of the UTC day by which half of all uploads had arrived."""
    daily_counts = sorted(
        registrations.groupBy(epoch_period_index("synced_at", DAY)).count().collect()
    )
    remaining = sum(upload_count for _, upload_count in daily_counts) / 2
    for day, upload_count in daily_counts:
        if (remaining := remaining - upload_count) <= 0:
            return datetime.fromtimestamp((day + 1) * DAY, timezone.utc)
    return None


def forecast_demand(
    registrations: DataFrame,
    org_units: DataFrame,
    as_of: datetime | None = None,
    confidence: float = 0.9,
) -> DataFrame:
    """Return each facility's nets to date, forecast, prediction interval, and bales that can safely ship now.

    `as_of` limits the input to rows synced by that time, for backtesting against a finished campaign.
    """
    if as_of is not None:
        registrations = registrations.where(F.col("synced_at") <= as_of)
    catchments_df = materialize(aggregate_catchment_demand(registrations, org_units))
    remaining_demand, variance = _estimate_remaining_demand(catchments_df)
    facilities_df = catchments_df.groupBy(
        facility_of("org_unit_name").alias("facility")
    ).agg(
        F.count("started").alias("started_catchments"),
        F.count_if(F.isnull("started")).alias("silent_catchments"),
        F.sum("so_far").alias("nets_so_far"),
        F.sum(remaining_demand).alias("mean"),
        (F.sum(variance) + OUTLOOK_VARIANCE * F.pow(F.sum(remaining_demand), 2)).alias(
            "variance"
        ),
    )

    mean = F.col("mean")
    tail_prob = (1 - confidence) / 2
    remaining_estimates = {
        "forecast_nets": mean,
        "low_nets": F.least(mean, _gamma_quantile(mean, F.col("variance"), tail_prob)),
        "high_nets": F.greatest(
            mean, _gamma_quantile(mean, F.col("variance"), 1 - tail_prob)
        ),
    }
    totals = {
        name: F.col("nets_so_far") + F.round(nets).cast("bigint")
        for name, nets in remaining_estimates.items()
    }
    bales = integer_divide("low_nets", NETS_PER_BALE)
    return (
        facilities_df.withColumns(totals)
        .withColumn("bales_to_ship_now", bales)
        .drop("mean", "variance")
    )


def backtest_demand(registrations: DataFrame, org_units: DataFrame) -> DataFrame:
    """Forecast as of the median upload day and join the actual `registered_nets` from all uploads."""
    as_of = get_median_upload_cutoff(registrations)
    by_facility = registrations.groupBy(facility_of("org_unit_name").alias("facility"))
    actuals_df = by_facility.agg(F.sum(nets_for("members")).alias("registered_nets"))
    forecasts_df = forecast_demand(registrations, org_units, as_of).withColumn(
        "as_of", F.lit(as_of).cast("timestamp")
    )
    return forecasts_df.join(actuals_df, "facility", "left").fillna(
        0, "registered_nets"
    )


def run_demand_forecast(
    spark: SparkSession, registrations: Source, org_units: Source, output: str
) -> DataFrame:
    """Write each facility's demand forecast and prediction interval, using all uploads of an ongoing campaign."""
    uploads_df = load_table(spark, registrations, "registrations")
    units_df = load_snapshot(spark, org_units, "org_units")
    return OutputFolder(spark, output).write(
        "forecast", forecast_demand(uploads_df, units_df)
    )
