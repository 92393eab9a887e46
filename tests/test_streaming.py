"""Streams give the batch result whatever the order of arrival, even if they stop in the middle of a batch."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from catchwork.operators.batches import split_by_key
from catchwork.sources.exports import EXPORT_HEADERS, FACILITY_PLAN_REQUIRED_COLUMNS
from catchwork.sources.tables import read_table
from catchwork.statements import build_statement
from catchwork.streaming import runner
from catchwork.streaming.fieldwork import HourlyDistrictRegistrations, WorkerSessions
from catchwork.streaming.plans import LiveFacilityPlan, LiveFolderTotals, LiveWorkerPlan
from tests.support import (
    NOON,
    connect_duckdb,
    normalise_result,
    drop,
    collect_sorted,
    make_table,
)

JOBS = {
    "stream_facility_plan": (runner.run_live_facility_plan, ["registrations"]),
    "stream_worker_plan": (runner.run_live_worker_plan, ["registrations"]),
    "stream_export_replacement": (runner.run_live_folder_totals, ["export_lines"]),
    "stream_drop_resent_rows": (runner.run_live_distinct_forms, ["registrations"]),
    "stream_district_hourly": (runner.run_live_district_hours, ["registrations"]),
    "stream_worker_outings": (runner.run_live_worker_outings, ["registrations"]),
    "stream_delivery_rates": (runner.run_live_delivery_rates, ["responses"]),
    "stream_account_turnaround": (
        runner.run_live_account_turnaround,
        ["roster_fuzzy", "responses"],
    ),
}
BATCH_SPLIT_KEYS = {
    "export_lines": ["file_name", "modified_at"],
    "responses": ["response_id"],
}


@pytest.mark.parametrize("name", JOBS)
def test_a_restart_loses_nothing_and_counts_nothing_twice(
    spark, datasets, tmp_path, monkeypatch, name
):
    (job, feeds), folder = JOBS[name], datasets["awkward"]
    inputs = [str(tmp_path / feed) for feed in feeds]
    if job is runner.run_live_district_hours:
        inputs.append(f"{folder}/org_units.parquet")

    for_each_batch = DataStreamWriter.foreachBatch
    stops = []
    stopped = set()

    def stopping_once(writer: DataStreamWriter, store) -> DataStreamWriter:
        def store_and_stop_once(rows, batch: int) -> None:
            store(rows, batch)
            if batch == 1 and store.__name__ not in stopped:
                stopped.add(store.__name__)
                stops[:] = [batch]
                raise RuntimeError("stopped between storing a batch and committing it")

        return for_each_batch(writer, store_and_stop_once)

    def run_to_the_end():
        """Each of a job's queries is stopped once."""
        before = len(stopped)
        try:
            return job(spark, *inputs, str(tmp_path / "output"))
        except StreamingQueryException:
            assert len(stopped) == before + 1
            return run_to_the_end()

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", stopping_once)
    for batch in range(3):
        for feed in feeds:
            rows = split_by_key(
                read_table(spark, folder, feed),
                BATCH_SPLIT_KEYS.get(feed, ["row_order"]),
                3,
            )[batch]
            rows.write.mode("append").parquet(str(tmp_path / feed))
        result = run_to_the_end()
        if job is runner.run_live_distinct_forms and batch == 1:
            # This job has Spark's own file sink. A stop between writing and committing leaves no commit on file.
            for commit in (tmp_path / "output").glob("checkpoints/forms/commits/*1*"):
                stops[:] = [batch]
                commit.unlink()
    assert stops == [1]
    assert normalise_result(result.toArrow()) == normalise_result(
        connect_duckdb(folder).sql(build_statement(name)).to_arrow_table()
    )


def test_a_backfill_stores_the_plan_after_each_batch_and_counts_a_returning_household_once(
    spark, output
):
    def uploads(*households: tuple):
        rows = (("Hill (Alpha)", *household) for household in households)
        return make_table(
            spark, "registrations", "org_unit_name household_id members", *rows
        ).coalesce(1)

    batches = [
        uploads(("H1", 2), ("H1", 2), (None, 0)),
        uploads(("H1", 3)),
        uploads((None, 1), ("H2", 8)),
    ]
    LiveFacilityPlan(output).backfill(batches)
    versions = spark.read.parquet(output.path("plan"))
    assert collect_sorted(
        versions, "version households population unallocated nets"
    ) == [(1, 2, 4, 1, 2), (2, 2, 7, 1, 4), (3, 3, 16, 1, 9)]


def test_a_backfill_without_batches_gives_an_empty_plan(output):
    assert LiveFacilityPlan(output).backfill([]).isEmpty()


def test_a_correction_takes_back_its_household_and_an_older_row_changes_nothing(
    spark, output
):
    def visits(*rows: tuple):
        columns = "created_by row_order household_id members"
        return make_table(
            spark, "registrations", columns, *(("w", *row) for row in rows)
        )

    batches = [
        visits((2, "H1", 8), (3, None, 0)),
        visits((5, "H1", 1), (4, "H1", 6)),
        visits((1, None, 9)),
    ]
    plan = LiveWorkerPlan(output).backfill(batches)
    assert collect_sorted(plan, "households population unallocated nets") == [
        (2, 1, 1, 1)
    ]
    assert collect_sorted(output.read("plan"), "created_by nets") == [("w", 1)]


def test_a_late_row_joins_two_outings(spark, output):
    def visits(*minutes: int):
        return make_table(
            spark,
            "registrations",
            "created_by registered_at",
            *(("w", NOON + timedelta(minutes=n)) for n in minutes),
        )

    outings = WorkerSessions(output).backfill([visits(0, 60, 91), visits(30)])
    assert collect_sorted(outings, "started_at registrations") == [
        (NOON, 3),
        (NOON + timedelta(minutes=91), 1),
    ]


def test_rows_that_do_not_count_are_set_aside_with_a_reason(spark, output):
    visits = [
        None,
        NOON + timedelta(seconds=1),
        NOON - timedelta(hours=73),
        NOON - timedelta(hours=72),
    ]
    uploads = make_table(
        spark,
        "registrations",
        "registered_at synced_at",
        *((visit, NOON) for visit in visits),
    )
    hours = output.folder("hours")
    workers = output.folder("workers")
    HourlyDistrictRegistrations(
        hours, spark.createDataFrame([], "district string, unit_name string")
    ).backfill([uploads])
    assert collect_sorted(hours.read_batches("set_aside"), "row_order reason") == [
        (1, "no_visit_time"),
        (2, "clock_ahead"),
        (3, "late"),
    ]
    LiveWorkerPlan(workers).backfill([uploads])
    assert (
        collect_sorted(workers.read_batches("rejects"), "reason")
        == [("no_creator",)] * 4
    )


def test_exports_without_required_columns_are_reported(spark, output):
    files = (
        ("team", name, NOON, 0, "Household System ID") for name in ("a.csv", "b.txt")
    )
    lines = make_table(
        spark, "export_lines", "folder file_name modified_at line_no line_text", *files
    )
    assert LiveFolderTotals(output).backfill([lines]).isEmpty()
    unusable = output.read_batches("unusable")
    assert collect_sorted(unusable, "file_name missing_for_facility_plan") == [
        ("a.csv", "org_unit_name,members")
    ]


def test_a_watched_folder_follows_its_newest_usable_export(spark, tmp_path, output):
    header = ",".join(
        EXPORT_HEADERS[column] for column in FACILITY_PLAN_REQUIRED_COLUMNS
    )

    def totals() -> list[tuple]:
        return collect_sorted(
            runner.run_live_drop_folders(spark, str(tmp_path / "drops"), output.root),
            "file_name nets",
        )

    drop(
        tmp_path / "drops" / "team 1" / "week [1].csv",
        f"{header}\nHill,H1,2\n",
        hour=1_000,
    )
    assert totals() == [("week [1].csv", 1)]

    drop(
        tmp_path / "drops" / "team 1" / "week [2].csv",
        f"{header}\nHill,H1,5\n",
        hour=1_001,
    )
    drop(
        tmp_path / "drops" / "team 1" / "broken.csv", "Village Name\nKopa\n", hour=1_002
    )
    drop(
        tmp_path / "drops" / "team 2" / "long ago.csv", f"{header}\nCove,H2,8\n", hour=1
    )
    assert totals() == [("long ago.csv", 4), ("week [2].csv", 3)]
