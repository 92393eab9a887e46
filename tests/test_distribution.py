"""End-to-end tests for the distribution jobs, using a campaign small enough to verify by hand."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from catchwork import cli
from catchwork.operators.columns import MissingColumnsError
from catchwork.plans.distribution import (
    drop_folders,
    facility,
    handouts,
    queries,
    steps,
    worker,
)
from catchwork.sinks.groups import GroupedTable
from catchwork.sinks.report import is_complete, read_list
from catchwork.sources.exports import EXPORT_HEADERS, WORKER_PLAN_REQUIRED_COLUMNS
from tests.support import NOON, drop, collect_sorted

HEADER = ",".join(EXPORT_HEADERS[column] for column in WORKER_PLAN_REQUIRED_COLUMNS)
# All workers and households are synthetic.
EXPORT = f"""{HEADER}
West (Alpha),"Moyo, Ada (amoyo)",H1,2
West (Alpha),"Moyo, Ada (amoyo)",H1,5.0
East (Alpha),"Moyo, Ada (amoyo)",H2,N/A
East (Alpha),"Moyo, Ada (amoyo)",H3,-1
Hill (Zeta),"Tembo, Ben (btembo)",H1,7
Hill (Zeta),"Tembo, Ben (btembo)",,3
Hill (Zeta),"Tembo, Ben (btembo)",,4
Lakeside,,H9,1
Hill (Zeta),"Tembo, Ben (btembo)",H4,five
"""


@pytest.fixture
def inbox(tmp_path) -> str:
    drop(tmp_path / "inbox" / "old.csv", f"{HEADER}\nOld (Old),x,H1,1\n", hour=1)
    drop(tmp_path / "inbox" / "week [2].csv", EXPORT, hour=2)
    drop(tmp_path / "inbox" / "notes.txt", "newer, but no export", hour=3)
    return str(tmp_path / "inbox")


def read_grouped_table(output, name: str):
    return GroupedTable(output.folder(name)).read()


def read_summary_lines(report) -> list[str]:
    return [
        line
        for part in sorted(Path(report.current("summary")).glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_cli_writes_facility_report(spark, inbox, output):
    cli.main(
        [
            "facility-plan",
            "--registrations",
            inbox,
            "--output",
            output.root,
            "--run-at",
            "2025-03-10T12:00",
        ]
    )
    report = output.folder("ITN_Report_20250310_1200")
    assert read_summary_lines(report) == [
        "Health Facility,Households,Total Population,Unallocated Households,"
        "Total ITNs Required,Bales Required,Loose Nets",
        "Alpha,3,6,2,4,0,4",
        "NATIONAL TOTAL,6,21,2,13,0,13",
        "Unspecified Facility,1,1,0,1,0,1",
        "Zeta,2,14,0,8,0,8",
    ]
    households = read_list(report, "Zeta").collect()
    assert [(row.household_id, row.nets) for row in households] == [
        ("H1", 4),
        *[("MISSING_ID", 2)] * 2,
    ]
    assert collect_sorted(report.read("rejects"), "line_no reason") == [
        (9, "bad_members")
    ]


def test_worker_report_accepts_export_with_only_required_columns(spark, inbox, output):
    worker.run_worker_plan(spark, inbox, output.root, NOON)
    report = output.folder("week [2]_processed_20250310_1200")
    assert read_summary_lines(report) == [
        ",".join(worker.HEADERS.values()),
        '"West (Alpha),East (Alpha)",Ada Moyo,3,4,1,3,3,0,3',
        "Hill (Zeta),Ben Tembo,2,11,0,6,6,0,6",
    ]
    households = read_list(report, "Ben Tembo - Hill (Zeta)").collect()
    assert [(row.household_id, row.members, row.superseded) for row in households] == [
        ("", 4, 1),
        ("H1", 7, 0),
    ]
    assert collect_sorted(report.read("rejects"), "reason") == [
        ("bad_members",),
        ("no_creator",),
    ]


def test_facility_lists_preserve_extra_export_columns(spark, tmp_path, output):
    drop(
        tmp_path / "a.csv",
        f"Event date,{HEADER},event.date\n2025-03-01,Hill (Zeta),w,H1,3,N/A\n",
        hour=1,
    )
    facility.run_facility_plan(spark, str(tmp_path / "a.csv"), output.root, NOON)
    list_df = read_list(output.folder(facility.report_name(NOON)), "Zeta")
    assert collect_sorted(list_df, "other_event_date other_event_date_ nets") == [
        ("2025-03-01", "N/A", 2)
    ]


def test_list_export_is_paginated_and_uses_source_headers(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(handouts, "ROWS_PER_PAGE", 2)
    report_path = output.path(facility.report_name(NOON))
    with pytest.raises(FileNotFoundError, match="no complete report"):
        handouts.run_list_export(spark, report_path, output.root)

    facility.run_facility_plan(spark, inbox, output.root, NOON)
    ((name,),) = collect_sorted(
        handouts.run_list_export(spark, report_path, output.root, ["Zeta"]), "list"
    )
    pages = sorted(Path(output.current("lists")).glob("*/*/*.csv"))
    assert [page.parts[-3:-1] for page in pages] == [
        (f"list={name}", "page=1"),
        (f"list={name}", "page=2"),
    ]
    header = f"{HEADER},Calculated ITNs"
    row_prefix = 'Hill (Zeta),"Tembo, Ben (btembo)"'
    assert [page.read_text().splitlines() for page in pages] == [
        [header, f"{row_prefix},H1,7,4", f"{row_prefix},MISSING_ID,3,2"],
        [header, f"{row_prefix},MISSING_ID,4,2"],
    ]


def test_worker_list_export_shows_required_nets(spark, inbox, output):
    worker.run_worker_plan(spark, inbox, output.root, NOON)
    handouts.run_list_export(
        spark, output.path("week [2]" + worker.report_suffix(NOON)), output.root
    )
    (page,) = Path(output.current("lists")).glob("list=Ben_Tembo*/*/*.csv")
    assert page.read_text().splitlines() == [
        ",".join(
            [
                "Catchment Area",
                *(
                    EXPORT_HEADERS[name]
                    for name in ("household_id", "members", "nets_reported")
                ),
            ]
        ),
        'Hill (Zeta),"",4,2',
        "Hill (Zeta),H1,7,4",
    ]


def test_rerun_after_failure_produces_one_complete_report(
    spark, datasets, output, monkeypatch
):
    registrations_path = f"{datasets['awkward']}/registrations.parquet"
    report = output.folder(facility.report_name(NOON))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(facility, "write_summary", lambda *_: 1 / 0)
        facility.run_facility_plan(spark, registrations_path, output.root, NOON)
    assert not is_complete(report)

    facility.run_facility_plan(spark, registrations_path, output.root, NOON)
    assert is_complete(report)
    assert os.listdir(output.root) == ["ITN_Report_20250310_1200"]
    assert (
        report.read("detail").count() == spark.read.parquet(registrations_path).count()
    )


def test_error_lists_all_missing_columns(spark, tmp_path, output):
    drop(tmp_path / "inbox" / "a.csv", "Household System ID\nH1\n", hour=1)
    with pytest.raises(
        MissingColumnsError, match="Organisation unit name.*Number of household members"
    ):
        facility.run_facility_plan(spark, str(tmp_path / "inbox"), output.root, NOON)
    with pytest.raises(
        MissingColumnsError, match="org_unit_name, created_by, household_id, members"
    ):
        worker.run_worker_plan(
            spark, spark.range(1).toDF("row_order"), output.root, NOON
        )
    assert not Path(output.root).exists()


def test_folder_without_export_raises(spark, tmp_path, output):
    drop(tmp_path / "inbox" / "a.CSV", EXPORT, hour=1)
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        facility.run_facility_plan(spark, str(tmp_path / "inbox"), output.root, NOON)


def test_invalid_folders_do_not_block_valid_folders(spark, tmp_path, output):
    drop(tmp_path / "drops" / "team 1+" / "a.csv", EXPORT, hour=1)
    drop(tmp_path / "drops" / "team2" / "old.csv", EXPORT, hour=1)
    drop(tmp_path / "drops" / "team2" / "new.csv", "Household System ID\nH1\n", hour=2)
    drop(tmp_path / "drops" / "team3" / "notes.txt", "nothing yet", hour=1)
    plans = drop_folders.run_drop_folder_plans(
        spark, str(tmp_path / "drops"), output.root
    )
    totals = collect_sorted(plans.where("is_total"), "folder nets")
    assert [(Path(folder).name, nets) for folder, nets in totals] == [("team 1+", 13)]
    problems = collect_sorted(output.read("problems"), "problem missing_columns")
    assert problems == [("missing_columns", "org_unit_name,members"), ("no_csv", None)]
    assert collect_sorted(read_grouped_table(output, "quarantine"), "reason") == [
        ("bad_members",),
        ("missing_columns",),
    ]


def test_ingest_overwrites_only_input_folders_even_when_export_is_empty(
    spark, tmp_path, output
):
    for team in ("one", "two"):
        drop(tmp_path / "drops" / team / "a.csv", EXPORT, hour=1)
    drop_folders.run_export_ingest(spark, str(tmp_path / "drops"), output.root)
    assert read_grouped_table(output, "households").count() == 16

    drop(tmp_path / "drops" / "two" / "b.csv", HEADER, hour=2)
    drop_folders.run_export_ingest(spark, str(tmp_path / "drops" / "two"), output.root)
    households = read_grouped_table(output, "households").collect()
    assert [(Path(row.folder).name, row.line_no) for row in households] == [
        ("one", line_no) for line_no in range(1, 9)
    ]
    assert read_grouped_table(output, "quarantine").count() == 1


def test_reports_empty_latest_export_and_empty_folder(spark, tmp_path, output):
    drop(tmp_path / "drops" / "emptied" / "old.csv", EXPORT, hour=1)
    drop(tmp_path / "drops" / "emptied" / "new.csv", "", hour=2)
    drop(tmp_path / "drops" / "sound 100%+é" / "old.csv", EXPORT, hour=1)
    (tmp_path / "drops" / "silent").mkdir()
    plans = drop_folders.run_drop_folder_plans(
        spark, str(tmp_path / "drops"), output.root
    )
    assert {Path(folder).name for (folder,) in collect_sorted(plans, "folder")} == {
        "sound 100%+é"
    }
    problems = [
        (Path(folder).name, *rest)
        for folder, *rest in collect_sorted(
            output.read("problems"), "folder file_name problem"
        )
    ]
    assert problems == [
        ("emptied", "new.csv", "missing_columns"),
        ("silent", None, "no_csv"),
    ]


def test_plans_reject_stored_table_missing_required_columns(spark, datasets, tmp_path):
    registrations = spark.read.parquet(f"{datasets['awkward']}/registrations.parquet")
    registrations.drop("members", "household_id").write.parquet(
        str(tmp_path / "registrations.parquet")
    )
    for query in (queries.facility_plan, queries.worker_plan):
        with pytest.raises(MissingColumnsError, match="household_id, members"):
            query(spark, str(tmp_path))
    assert set(
        steps.select_available(spark, str(tmp_path)).columns
    ) == EXPORT_HEADERS.keys() - {"members", "household_id"}
