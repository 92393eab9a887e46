"""Spark session setup, with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loops and micro-batches rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds every household or form ever seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit.

    A local session defaults to one shuffle partition per core.
    """
    builder = SparkSession.builder.appName("catchwork").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that must not be coalesced based on its input size."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_PARTITIONS_SETTING))
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
