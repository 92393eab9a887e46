"""Helpers for reading the corpus, materializing intermediate tables and joining results back to documents."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from itertools import count

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.session import parallelism
from catchwork.storage import join_path, passing_folder, read_parquet, scratch_folder

Store = Callable[..., DataFrame]

# Shuffle partitions are sized for full texts, so one file per partition would give narrower tables many small files.
PARTITIONS_PER_COMPACT_FILE = 16
# Trigger garbage collection of completed steps when the driver heap exceeds this fraction of its maximum.
RESTING_HEAP_SHARE = 1 / 3

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return read_parquet(spark, [join_path(data_dir, f"{name}.parquet")])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _compact_file_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        parallelism(spark) // PARTITIONS_PER_COMPACT_FILE,
    )


def repartition_for_write(rows: DataFrame) -> DataFrame:
    """Repartition the small output of a Python step before writing it.

    Otherwise each write task would run the step for many partitions and hold all their buffers until it finishes.
    """
    return rows.repartition(_compact_file_count(rows.sparkSession))


@contextmanager
def _override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily base automatic broadcast joins on AQE runtime statistics only, using the session's threshold.

    Static estimates rely on file size, and near-duplicates compress to a tiny fraction of their in-memory size.
    """
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_CONF, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_CONF
    )
    return _override_spark_conf(
        spark,
        {_BROADCAST_THRESHOLD_CONF: "-1", _AQE_BROADCAST_THRESHOLD_CONF: threshold},
    )


def _trim_native_memory(spark: SparkSession) -> None:
    """Release native memory left over from JIT compilation to the OS, if the JVM supports it."""
    jvm = spark._jvm
    with suppress(Py4JError):
        # The MBean server's implementation class is inaccessible, so look up the method on the interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_args = [
            jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN),
            "systemTrimNativeHeap",
            None,
            None,
        ]
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        invoke_method.invoke(
            mbean_server, jvm.java.util.ArrayList(invoke_args).toArray()
        )


def _release_jvm_resources(spark: SparkSession) -> None:
    """Run garbage collection and trim native memory if the driver heap is over the threshold.

    Spark frees a step's plans and broadcasts only after a collection, and the JVM tends to grow the heap instead.
    """
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.totalMemory() > RESTING_HEAP_SHARE * runtime.maxMemory():
        runtime.gc()
        _trim_native_memory(spark)


def _materialize(rows: DataFrame, path: str, bulky: bool) -> DataFrame:
    """Write `rows` to Parquet and read them back, eagerly cleaning up shuffle files that are no longer needed."""
    spark = rows.sparkSession
    if not bulky:
        rows = rows.coalesce(_compact_file_count(spark))
    with _override_spark_conf(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(path, compression="zstd")
    _release_jvm_resources(spark)
    return read_parquet(spark, [path], rows.schema)


def stored(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory so that they survive executor loss.

    Set `bulky` to skip coalescing when the write tasks process a lot of text.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, "corpus"), bulky)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` for temporary tables that are deleted when the context exits."""
    table_ids = count()
    with passing_folder(spark, "corpus") as temp_dir:
        yield lambda rows, bulky=False: _materialize(
            rows, join_path(temp_dir, str(next(table_ids))), bulky
        )


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join the non-key columns of `results` to `docs`, matching its unique `key` column to the `key` expression."""
    result_columns = [name for name in results.columns if name != "key"]
    # Rebalancing lets AQE split skewed join partitions when many documents have the same key.
    rebalanced = results.hint("rebalance").alias("_found")
    joined = (
        docs.drop(*result_columns)
        .alias("_docs")
        .join(rebalanced, key == F.col("_found.key"), "left")
    )
    return joined.select("_docs.*", *(f"_found.{name}" for name in result_columns))


def select_one_per_key(
    docs: DataFrame, key: Column, target_keys: DataFrame
) -> DataFrame:
    """Return one document per `key` in `target_keys`. Partial aggregation deduplicates rows before the shuffle."""
    keyed_docs = docs.select(
        key.alias("key"), F.xxhash64("text").alias("lot"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.groupBy("key")
        .agg(F.min_by("row", "lot").alias("row"))
        .join(target_keys, "key", "semi")
        .select("row.*")
    )
