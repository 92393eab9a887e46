"""Tests for shared storage and table sinks."""

from __future__ import annotations

from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from catchwork import storage
from catchwork.sinks import groups
from catchwork.sinks.merged import MergedTable
from catchwork.sources.tables import try_read_table
from tests.support import collect_sorted

SCHEMA = "key string, value int"


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(storage.shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.glob("rows-*"))
    materialized_df = storage.materialize(spark.range(3))
    assert set(shared_dir.glob("rows-*")) - paths_before
    assert materialized_df.count() == 3
    assert all(
        Path(urlparse(file).path).is_relative_to(shared_dir)
        for file in materialized_df.inputFiles()
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        conf={"spark.checkpoint.dir": "/shared/"},
    )
    assert storage.shared_folder(session).startswith("/shared/catchwork-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_collects_metrics_even_for_empty_input(spark):
    df = spark.range(10)
    materialized_df, row_count, odd_count = storage.materialize_with_metrics(
        df, F.count("*"), F.sum(F.col("id") % 2)
    )
    assert (materialized_df.count(), row_count, odd_count) == (10, 10, 5)
    empty_df = df.groupBy("id").count().where("count > 1").join(df, "id")
    assert storage.materialize_with_metrics(empty_df, F.count("*"), F.max("id"))[
        1:
    ] == (0, None)


def test_metrics_fall_back_to_table_scan_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(storage, "EVENT_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    assert storage.materialize_with_count(spark.range(10))[1] == 10


def test_merge_is_idempotent_per_batch_and_readable_as_plain_table(spark, output):
    table = MergedTable(output, "values", ["key"], SCHEMA)
    expected = {}
    for batch_id, changed_keys in enumerate(["abc", "a", "", "bd"]):
        for value in (batch_id, -1):
            table.merge(
                batch_id,
                spark.createDataFrame([(key, value) for key in changed_keys], SCHEMA),
            )
        expected |= dict.fromkeys(changed_keys, batch_id)
        assert (
            collect_sorted(table.read())
            == collect_sorted(try_read_table(spark, output.path("values")))
            == sorted(expected.items())
        )
    assert collect_sorted(
        table.read(matching=spark.createDataFrame([("c",), ("none",)], "key string"))
    ) == [("c", 0)]


def test_temporary_folder_is_deleted_on_exit(spark):
    with storage.passing_folder(spark, "test") as folder:
        spark.range(1).write.parquet(storage.join_path(folder, "rows"))
    assert not storage.exists(spark, folder)


def test_read_ignores_uncommitted_batch(spark, output):
    table = MergedTable(output, "values", ["key"], SCHEMA)
    table.merge(0, spark.createDataFrame([("a", 1)], SCHEMA))
    uncommitted_dir = Path(output.path("values", "version=2"))
    uncommitted_dir.mkdir()
    (uncommitted_dir / "_batch-1").touch()
    (uncommitted_dir / "part-0.parquet").write_text(
        "a file that a stopped write left behind"
    )
    assert collect_sorted(table.read()) == [("a", 1)]
    table.merge(1, spark.createDataFrame([("a", 2)], SCHEMA))
    assert collect_sorted(table.read()) == [("a", 2)]


def test_table_overwrite_is_atomic_and_retains_old_files(spark, output):
    output.write("numbers", spark.range(2))
    original_files = set(Path(output.root).rglob("*"))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        output.write(
            "numbers",
            spark.range(1).select(
                F.raise_error(F.lit("stopped")).cast("bigint").alias("id")
            ),
        )
    assert collect_sorted(output.read("numbers")) == [(0,), (1,)]

    output.write("numbers", output.read("numbers").where("id > 0"))
    assert (
        collect_sorted(output.read("numbers"))
        == collect_sorted(try_read_table(spark, output.path("numbers")))
        == [(1,)]
    )
    assert original_files <= set(Path(output.root).rglob("*"))


def test_large_group_is_written_by_multiple_tasks_and_can_be_emptied(
    spark, output, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_FILE", 100)
    df = spark.range(1_000).withColumn(
        "team", F.when(F.col("id") < 90, "small").otherwise("large")
    )
    table = groups.GroupedTable(output.folder("odd [name] %20"))
    table.replace(df, "team", ["id"])
    data_dir = table.folder.current("rows").removeprefix("file:")
    assert len(list(Path(data_dir).glob("group=small-*/*.parquet"))) == 1
    assert len(list(Path(data_dir).glob("group=large-*/*.parquet"))) > 3
    assert collect_sorted(table.read()) == collect_sorted(df)

    table.replace(df.limit(0), "team", ["id"], emptied=df)
    assert (table.read().columns, table.read().count()) == (["id", "team"], 0)
