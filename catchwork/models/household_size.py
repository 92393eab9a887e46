"""Impute missing household sizes from registration type and location.

The model adds one effect per level, from coarse to fine. Each effect is the mean residual of the
coarser levels, with stronger shrinkage when groups are small or similar (empirical Bayes). Effects
are stored as one table per level and applied by joins, so the model scales to any number of catchments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.names import facility_of, normalize_registration_type
from catchwork.functions.nets import nets_for
from catchwork.functions.text import or_empty
from catchwork.models.training import DECIMALS, is_in_split, assign_split
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

LEAST_MEMBERS, MOST_MEMBERS = 1, 30
LEVELS = ("kind", "facility", "catchment")


def with_features(registrations: DataFrame) -> DataFrame:
    """Derive each registration's `split` and grouping key per level, dropping sizes above `MOST_MEMBERS`."""
    is_labelled = F.col("members").between(LEAST_MEMBERS, MOST_MEMBERS)
    return registrations.where(
        F.isnull("members") | (F.col("members") <= MOST_MEMBERS)
    ).select(
        "row_order",
        "members",
        assign_split(is_labelled, unlabelled="missing").alias("split"),
        normalize_registration_type("registration_type").alias("kind"),
        facility_of("org_unit_name").alias("facility"),
        or_empty("org_unit_name").alias("catchment"),
    )


def _add_effect(df: DataFrame, effects_df: DataFrame, level: str) -> DataFrame:
    estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    return (
        df.join(effects_df, level, "left")
        .withColumn("estimate", estimate)
        .drop("effect")
    )


def fit_size_model(train_df: DataFrame, model_folder: OutputFolder) -> None:
    """Fit and save the effects, scanning the training data only once."""
    row_count = F.col("rows")
    members = F.col("members")
    stats_df = materialize(
        train_df.groupBy(*LEVELS).agg(
            F.count("*").alias("rows"),
            F.sum(members).alias("members"),
            F.sum(members * members).alias("squares"),
        )
    )
    pooled_variance = F.try_divide(
        F.sum(F.col("squares") - members * (members / row_count)), F.sum(row_count - 1)
    )
    overall_df = stats_df.agg(
        F.coalesce(F.sum(members) / F.sum(row_count), F.lit(LEAST_MEMBERS)).alias(
            "mean"
        ),
        F.coalesce(pooled_variance, F.lit(0.0)).alias("noise"),
    )
    mean, within_variance = model_folder.write("overall", overall_df).first()

    stats_df = stats_df.withColumn("estimate", F.lit(mean))
    for level in LEVELS:
        residual = F.sum(members - row_count * F.col("estimate")) / F.sum(row_count)
        groups_df = materialize(
            stats_df.groupBy(level).agg(
                F.sum(row_count).alias("rows"), residual.alias("residual")
            )
        )
        (between_variance,) = groups_df.agg(
            F.greatest(
                F.avg(F.pow("residual", 2) - within_variance / row_count), F.lit(0.0)
            )
        ).first()
        shrinkage_weight = F.coalesce(
            F.try_divide(
                F.lit(between_variance), between_variance + within_variance / row_count
            ),
            F.lit(0.0),
        )
        effects_df = model_folder.write(
            level,
            groups_df.select(
                level, (shrinkage_weight * F.col("residual")).alias("effect")
            ),
        )
        stats_df = _add_effect(stats_df, effects_df, level)


def predict_sizes(df: DataFrame, model_folder: OutputFolder) -> DataFrame:
    """Add `predicted_members` and `training_mean` from a saved model. Unseen groups get an effect of zero."""
    mean = F.lit(model_folder.read("overall").first()["mean"])
    df = df.withColumns({"estimate": mean, "training_mean": mean})
    for level in LEVELS:
        df = _add_effect(df, model_folder.read(level), level)
    clamped_estimate = F.least(
        F.greatest("estimate", F.lit(LEAST_MEMBERS)), F.lit(MOST_MEMBERS)
    )
    return df.withColumn("predicted_members", F.round(clamped_estimate, DECIMALS))


def run_size_imputation(
    spark: SparkSession, registrations: Source, output: str
) -> DataFrame:
    """Train and save the model, then write predictions for holdout and missing sizes, and the holdout RMSE."""
    folder = OutputFolder(spark, output)
    features_df = with_features(load_table(spark, registrations, "registrations"))
    fit_size_model(features_df.where(is_in_split("train")), folder.folder("model"))

    scored_df = predict_sizes(
        features_df.where(~is_in_split("train")), folder.folder("model")
    )
    nets = nets_for(F.ceil("predicted_members")).alias("predicted_nets")
    predictions_df = folder.write(
        "predictions",
        scored_df.select(
            "row_order", "split", "predicted_members", nets, "members", "training_mean"
        ),
    )
    metrics = (
        F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("members"), 2))).alias(name)
        for name, prediction_col in {
            "model_rmse": "predicted_members",
            "mean_rmse": "training_mean",
        }.items()
    )
    folder.write(
        "evaluation",
        predictions_df.where(is_in_split("holdout")).agg(
            F.count("*").alias("holdout_rows"), *metrics
        ),
    )
    return predictions_df.drop("members", "training_mean")
