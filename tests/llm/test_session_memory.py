"""Tests for the driver memory usage of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from catchwork.llm import jaccard_join, tables
from tests.llm.support import counted, documents, get_physical_plan, generate_text

BROADCAST_THRESHOLD_KEYS = [
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
]


def test_jaccard_join_disables_auto_broadcast_and_restores_config(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet
    original_thresholds = [
        spark.conf.get(key, None) for key in BROADCAST_THRESHOLD_KEYS
    ]

    def record_and_write(writer: DataFrameWriter, path: str, **options: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    docs_df = documents(
        spark, [(doc_id, f"{generate_text(1, 200)} {doc_id}") for doc_id in range(20)]
    )
    assert counted(
        jaccard_join.find_near_duplicate_components(docs_df), "component_id"
    ) == {(0,): 20}
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert [
        spark.conf.get(key, None) for key in BROADCAST_THRESHOLD_KEYS
    ] == original_thresholds


def test_storing_table_triggers_full_gc_when_heap_exceeds_threshold(spark, monkeypatch):
    monkeypatch.setattr(tables, "RESTING_HEAP_SHARE", 0)
    gc_beans = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    gc_bean_class = spark._jvm.java.lang.Class.forName(
        "java.lang.management.GarbageCollectorMXBean"
    )
    get_collection_count = gc_bean_class.getMethod("getCollectionCount", None)
    full_gc_bean = gc_beans[len(gc_beans) - 1]
    initial_gc_count = get_collection_count.invoke(full_gc_bean, None)
    assert tables.stored(spark.range(3)).count() == 3
    assert get_collection_count.invoke(full_gc_bean, None) > initial_gc_count
