"""Detect workers whose registrations deviate from their peers' in ways that suggest inflated counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.clock import MINUTE, epoch_period_index
from catchwork.functions.names import normalize_registration_type
from catchwork.functions.nets import NET_CAP, PEOPLE_PER_NET, nets_for
from catchwork.functions.text import is_blank
from catchwork.models.training import DECIMALS
from catchwork.operators.ordering import add_row_numbers
from catchwork.plans.households.quality import INSTITUTIONAL_TYPES
from catchwork.storage import materialize

SIGNALS = ("large_households", "odd_sizes", "over_reporting", "repeats", "rushed")
# Minimum plausible visit duration. A second registration in the same time bucket counts as rushed.
MIN_VISIT_SECONDS = 2 * MINUTE
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Variance floor, so that a single occurrence of a rare signal does not produce an extreme z-score.
MIN_RATE = 0.02
REVIEW_THRESHOLD = 4.0


def compute_worker_signals(registrations: DataFrame) -> DataFrame:
    """Compute each signal's rate per worker, with the number of eligible rows in `<signal>_of`."""
    is_household = ~normalize_registration_type("registration_type").isin(
        *INSTITUTIONAL_TYPES
    )
    features_df = registrations.dropna(subset="created_by").select(
        "created_by",
        F.when((F.col("members") > 0) & is_household, F.col("members")).alias("size"),
        "nets_reported",
        F.when(~is_blank("household_id"), F.col("household_id")).alias("household_id"),
        epoch_period_index("registered_at", MIN_VISIT_SECONDS).alias("period"),
    )
    size = F.col("size")
    reported_nets = F.when(size.isNotNull(), F.col("nets_reported"))
    signal_counts = {
        "large_households": (F.count_if(nets_for(size) == NET_CAP), F.count(size)),
        # Adding one fabricated member entitles an even-sized household to an extra net.
        "odd_sizes": (F.count_if(size % PEOPLE_PER_NET == 1), F.count(size)),
        "over_reporting": (
            F.count_if(reported_nets > nets_for(size)),
            F.count(reported_nets),
        ),
        "repeats": (
            F.count("household_id") - F.count_distinct("household_id"),
            F.count("household_id"),
        ),
        "rushed": (F.count("period") - F.count_distinct("period"), F.count("period")),
    }
    return features_df.groupBy("created_by").agg(
        F.count("*").alias("registrations"),
        *(
            F.try_divide(flagged, eligible).alias(name)
            for name, (flagged, eligible) in signal_counts.items()
        ),
        *(
            eligible.alias(f"{name}_of")
            for name, (_, eligible) in signal_counts.items()
        ),
    )


def _robust_z_score(signal: str, quartiles: list[float] | None) -> Column:
    """Return a one-sided z-score against the median worker, accounting for peer and sampling variance."""
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    sampling_variance = F.try_divide(
        F.lit(max(median * (1 - median), MIN_RATE)), F.col(f"{signal}_of")
    )
    stddev = F.sqrt(((q3 - q1) / NORMAL_IQR) ** 2 + sampling_variance)
    return F.greatest((F.col(signal) - median) / stddev, F.lit(0.0))


def score_workers(registrations: DataFrame) -> DataFrame:
    """Return each worker's signals, `anomaly_score`, overall rank (`place`), `main_signal` and `needs_review`."""
    signals_df = materialize(compute_worker_signals(registrations))
    # Rounding limits each rate to 1,001 distinct values, which bounds the memory used by exact percentiles.
    quartiles = signals_df.agg(
        *(
            F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
            for name in SIGNALS
        )
    ).first()
    z_scores = {name: _robust_z_score(name, quartiles[name]) for name in SIGNALS}
    score = F.round(
        F.sqrt(sum(z_score * z_score for z_score in z_scores.values())), DECIMALS
    )
    top_signal = F.greatest(
        *(
            F.struct(z_score.alias("excess"), F.lit(name).alias("name"))
            for name, z_score in z_scores.items()
        )
    )
    scored_df = signals_df.select(
        "created_by",
        "registrations",
        *SIGNALS,
        score.alias("anomaly_score"),
        F.when(score > 0, top_signal["name"]).alias("main_signal"),
        (score >= REVIEW_THRESHOLD).alias("needs_review"),
    )
    ranked_df = add_row_numbers(
        scored_df.withColumn("descending", -F.col("anomaly_score")),
        ["descending", "created_by"],
        name="place",
    )
    return ranked_df.drop("descending")
