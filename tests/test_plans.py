"""Check physical plans for operators that would prevent a job from scaling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from catchwork import catalog
from catchwork.operators import name_matching, ordering

# Matches cross and nested loop joins, row-at-a-time Python UDFs, unpartitioned windows, and top-k with k >= 10.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
    r"|TakeOrderedAndProject\(limit=\d\d"
)
MAIN_JOBS = [
    "facility_plan",
    "worker_plan",
    "bale_packing_list",
    "drop_folder_plans",
    "household_history",
    "similar_household_heads",
    "family_net_plan",
    "hierarchy_net_rollup",
    "provision_users_fuzzy",
    "provision_users_exact",
    "location_sync_plan",
    "concept_import",
    "org_unit_refresh",
    "delivery_error_summary",
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_plans_avoid_broadcasts_cross_joins_and_single_partition_windows(
    spark, datasets, settings, monkeypatch, name
):
    # Lower the thresholds so the small test tables use the same code paths as large tables.
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(name_matching, "INDEXED_CHOICES", 10)
    monkeypatch.setattr(ordering, "UNCUT_ROWS", 0)
    monkeypatch.setattr(ordering, "LEAST_SLICE_ROWS", 1)
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def record_and_collect(df: DataFrame) -> list:
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(dataframe_cls, "collect", record_and_collect)
    plans.append(get_physical_plan(catalog.queries()[name](spark, datasets["awkward"])))
    assert len(plans) > 1
    assert (
        re.findall(f"{UNSCALABLE_PLAN_PATTERN}|BroadcastExchange", "\n".join(plans))
        == []
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, datasets, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    totals, units = (
        catalog.queries()[name](spark, datasets["empty"])
        for name in ("group_totals", "filter_org_units")
    )
    assert (
        "ReadSchema: struct<org_unit_name:string,members:bigint>"
        in get_physical_plan(totals)
    )
    assert "EqualTo(unit_level,5)" in get_physical_plan(units)
