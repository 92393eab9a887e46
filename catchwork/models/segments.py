"""Segment catchment areas by household size distribution using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.nets import NET_CAP, nets_for
from catchwork.models.training import order_deterministically
from catchwork.operators.ordering import add_row_numbers
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

SHARE_COLUMNS = [f"share_{nets}" for nets in range(1, NET_CAP + 1)]


def compute_size_distributions(registrations: DataFrame) -> DataFrame:
    """Compute each catchment's share of registrations by number of nets needed (one to four)."""
    shares = (
        (F.count_if(nets_for("members") == nets) / F.count("*")).alias(name)
        for nets, name in enumerate(SHARE_COLUMNS, 1)
    )
    valid_df = registrations.where(
        F.isnotnull("org_unit_name") & (F.col("members") >= 1)
    )
    return valid_df.groupBy("org_unit_name").agg(
        F.count("*").alias("registrations"), *shares
    )


def cluster_size_distributions(distributions_df: DataFrame, segments: int) -> DataFrame:
    """Add a k-means `cluster` ID to each distribution. The numbering is arbitrary."""
    features_df = order_deterministically(distributions_df, "org_unit_name").withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    if features_df.isEmpty():
        return features_df.select(*distributions_df.columns, F.lit(0).alias("cluster"))
    return (
        KMeans(k=segments, seed=0, tol=1e-3, predictionCol="cluster")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )


def run_segmentation(
    spark: SparkSession, registrations: Source, output: str, segments: int = 4
) -> DataFrame:
    """Write each segment's size and mean shares, and return the catchments with their `segment`.

    Segments are numbered by their share of the largest households.
    """
    clustered_df = cluster_size_distributions(
        compute_size_distributions(load_table(spark, registrations, "registrations")),
        segments,
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("catchments"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )
    numbered_df = add_row_numbers(
        materialize(centroids_df), [*reversed(SHARE_COLUMNS), "cluster"], name="segment"
    )
    numbered_df = numbered_df.withColumn("segment", F.col("segment").cast("int"))
    profiles_df = OutputFolder(spark, output).write("segments", numbered_df)
    return clustered_df.join(profiles_df.select("cluster", "segment"), "cluster").drop(
        "cluster"
    )
