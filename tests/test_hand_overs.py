"""Tests for user-facing output files and reports. All people, passwords and errors are synthetic."""

from __future__ import annotations

import csv
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catchwork.operators.columns import MissingColumnsError
from catchwork.plans.accounts.follow_up import (
    run_account_reconciliation,
    run_ledger_handout,
)
from catchwork.plans.accounts.from_lists import run_list_provisioning
from catchwork.plans.delivery.failures import run_failure_report
from catchwork.plans.distribution.facility import labelled_facilities
from catchwork.plans.distribution.worker import labelled_workers
from catchwork.plans.locations.crosswalk import run_location_crosswalk
from catchwork.sinks import handout
from catchwork.sinks.catchment_lists import read_catchment_lists, write_catchment_lists
from tests.support import NOON, collect_sorted, read_rows, make_table

EDGE_CASE_TEXTS = [
    ' a, "b" ',
    "x\ny",
    "x\r\ny\r",
    '"\n"',
    "\n",
    '""',
    "N/A",
    "null",
    "a/b\\",
    "+0é😀",
    "#1",
    "%41",
    "\t",
]
CATCHMENTS_SCHEMA = "district string, row_order long, unit_id string, unit_name string, unit_level int, parent_name string"


def answers(spark, job: str, *rows: tuple):
    return make_table(
        spark,
        "responses",
        "job sent_at source_row http_status body",
        *((job, NOON, *row) for row in rows),
    )


def read_csv_records(folder: str) -> list[list[list[str]]]:
    """Return the records of each CSV file under a folder, parsed with Python's csv module."""
    records_per_file = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records_per_file.append(list(csv.reader(file)))
    return records_per_file


def store_plan(batch, *accounts: tuple) -> str:
    """Write a plan from (row_order, full_name, username, password) tuples and return the batch's root path."""
    rows = [
        (*account[:3], json.dumps({"password": account[3]})) for account in accounts
    ]
    plan = batch.spark.createDataFrame(
        rows, "row_order long, full_name string, username string, payload string"
    )
    string_columns = (
        "facility",
        "unit_name",
        "unit_id",
        "phone",
        "email",
        "first_name",
        "surname",
    )
    batch.write(
        "plan", plan.withColumns(dict.fromkeys(string_columns, F.col("full_name")))
    )
    return batch.root


def store_lists(output, rows: list[tuple]) -> Path:
    write_catchment_lists(
        output,
        output.spark.createDataFrame(rows, CATCHMENTS_SCHEMA).withColumn(
            "parent_id", F.lit("")
        ),
    )
    return Path(output.current("catchment_lists"))


def test_facility_label_suffixes_avoid_collisions_with_base_labels(spark):
    expected = {
        "A*": "A_",
        "A/": "A_~4",
        "A?": "A_~6",
        "A[": "A_~7",
        "A*~2": "A_~2",
        "A_~2": "A_~2~2",
    }
    expected |= {
        name: name
        for name in ("A_~1", "A_~3", "A_~5", "A_~06", "A_~9", "B~2", "A_~" + "9" * 25)
    }
    totals = spark.createDataFrame(
        [(name, 1) for name in expected], "facility string, detail_rows long"
    )
    assert (
        dict(collect_sorted(labelled_facilities(totals), "facility label")) == expected
    )


def test_worker_label_suffixes_avoid_collisions_with_base_labels(spark):
    totals = spark.createDataFrame(
        [("a", "A", "B"), ("b", "A", "B"), ("c", "A", "B~2")]
    )
    labelled_df = labelled_workers(totals.toDF("created_by", "worker", "catchments"))
    assert collect_sorted(labelled_df, "created_by label") == [
        ("a", "A - B"),
        ("b", "A - B~3"),
        ("c", "A - B~2"),
    ]


def test_catchment_lists_round_trip_names_unchanged(spark, output):
    districts = [
        *EDGE_CASE_TEXTS,
        "",
        "%",
        "_x",
        ".x",
        "a*b:",
        "a b",
        "a+b",
        "Lake",
        "lake",
        "é" * 300,
        "é" * 301,
    ]
    rows = [
        (district, -n, text, text, 5, text)
        for district in districts
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    folder = store_lists(output, rows)
    assert (
        len(list(folder.glob("*_CA.csv"))) == len(districts)
        and (folder / "Lake_CA.csv").is_file()
    )
    assert all(
        [record[1] for record in records] == ["name", *EDGE_CASE_TEXTS[::-1]]
        for records in read_csv_records(folder)
    )
    expected = [
        (district, len(EDGE_CASE_TEXTS) + row_order, *values, None)
        for district, row_order, *values in rows
    ]
    assert collect_sorted(read_catchment_lists(spark, output.root)) == sorted(expected)


def test_provisioning_uses_lists_edited_in_place(spark, output):
    list_path = (
        store_lists(output, [("Lake", 1, "gone", "Hilltop", 5, "Alpha")])
        / "Lake_CA.csv"
    )
    rows = [
        ("Lake", "Ada Moyo", "Hilltop"),
        ("Lake", "Ben Tembo", "Riverside"),
        ("Lake", "Bea Zulu", "riverside"),
    ]
    roster = make_table(
        spark, "roster_fuzzy", "district full_name org_unit_name", *rows
    )
    batch = output.folder("batch")
    users = make_table(spark, "existing_users", "username", ("amoyo",))

    list_path.write_text("name,level\nRiverside,5\n")
    with pytest.raises(MissingColumnsError, match="'id'.*'parent_name'"):
        run_list_provisioning(spark, roster, output.root, users, batch.root, NOON)

    list_path.write_text(
        edited_csv := "name,parent_name,id\nRiverside,Alpha,\nRiverside,Beta,z\nRiverside,Gamma,z\n"
    )
    usage = run_list_provisioning(spark, roster, output.root, users, batch.root, NOON)
    assert collect_sorted(usage, "position accounts first_row") == [
        (1, 0, None),
        (2, 2, 2),
        (3, 0, None),
    ]
    assert collect_sorted(batch.read("list_problems"), "district position problem") == [
        ("Lake", 1, "no_id")
    ]
    assert collect_sorted(batch.read("rejects"), "row_order reason") == [
        (1, "no_match")
    ]
    assert batch.read("outbox").count() == 2 and list_path.read_text() == edited_csv

    list_path.write_text(edited_csv + "Hilltop,Alpha,y\n")
    for batch_path in (batch.root, store_plan(output.folder("from-tree"))):
        with pytest.raises(ValueError, match="own output folder"):
            run_list_provisioning(spark, roster, output.root, users, batch_path, NOON)


def test_handout_appends_accounts_without_duplicates(spark, output, caplog):
    ledger_output = output.folder("books")
    accounts = [
        (n, text, f"u{99 - n}", text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    first_batch = store_plan(output.folder("first"), *accounts[::-1])
    second_batch = store_plan(
        output.folder("second"),
        (1, "Ada Moyo", "amoyo", "made-up-secret"),
        (2, "", "btembo", None),
    )
    responses = answers(spark, "user_exact", *((row, 201, "") for row, *_ in accounts))

    assert run_ledger_handout(
        spark, first_batch, responses.limit(0), ledger_output.root
    ).isEmpty()
    assert not Path(ledger_output.root).exists()
    run_ledger_handout(
        spark, first_batch, responses, ledger_output.root, with_passwords=True
    )
    for _ in range(2):
        handout_df = run_ledger_handout(
            spark, second_batch, responses, ledger_output.root
        )
    assert [row[1:] for row in collect_sorted(handout_df)] == [
        *((text, text, username, *[text] * 4) for _, text, username, _ in accounts),
        ("Ada Moyo", "Ada Moyo", "amoyo", None, *["Ada Moyo"] * 3),
        (None, None, "btembo", *[None] * 4),
    ]
    records_per_file = read_csv_records(ledger_output.path("handout"))
    assert all(
        records[0] == list(handout.HEADERS.values()) for records in records_per_file
    )
    assert [record[3] for records in records_per_file for record in records[1:]] == [
        *EDGE_CASE_TEXTS,
        "",
        "",
    ]
    assert (
        "1 requests have no password" in caplog.text
        and "made-up-secret" not in caplog.text
    )
    assert "password" not in ledger_output.read("ledger").columns


def test_outcomes_reflect_log_and_failure_never_overrides_success(spark, output):
    batch_path = store_plan(
        output, *((row, "Ada Moyo", f"u{row}", "made-up-secret") for row in (1, 2, 3))
    )
    log_rows = [
        (1, 201, ""),
        (2, 409, '{"response":{"errorReports":[{"message":"taken"}]}}'),
    ]
    columns = "row_order outcome attempts http_status error"
    outcomes = run_account_reconciliation(
        spark, batch_path, answers(spark, "user_exact", *log_rows), batch_path
    )
    assert collect_sorted(outcomes, columns) == [
        (1, "created", 1, 201, None),
        (2, "failed", 1, 409, "taken"),
        (3, "pending", 0, None, None),
    ]
    updated_log = answers(
        spark,
        "user_exact",
        *log_rows,
        (1, 500, ""),
        (2, 201, ""),
        (3, 200, "{}"),
        (4, 201, ""),
    )
    run_account_reconciliation(
        spark, batch_path, updated_log.union(updated_log), batch_path
    )
    assert collect_sorted(output.read("outcomes"), columns) == [
        (1, "created", 2, 201, None),
        (2, "created", 2, 201, None),
        (3, "failed", 1, 200, "Unknown error"),
    ]
    assert "made-up-secret" not in str(collect_sorted(output.read("outcomes")))


def test_failure_lists_exclude_successfully_retried_records(spark, output):
    roster = make_table(spark, "roster_fuzzy", "full_name", (" Ada, Moyo",)).withColumn(
        "password", F.lit("made-up-secret")
    )
    log_rows = [(1, 409, '{"message":"taken"}'), (9, None, None)]
    unmatched_row = ["9", "false", "", "", "", "1", "", "Unknown error"]
    matched_row = ["1", "true", " Ada, Moyo", "", "", "1", "409", "taken"]
    for retries, expected in [
        ([], [matched_row, unmatched_row]),
        ([(1, 201, "")], [unmatched_row]),
    ]:
        run_failure_report(
            spark,
            answers(spark, "user_fuzzy", *log_rows, *retries),
            output.root,
            fuzzy_roster=roster,
        )
        records_per_file = read_csv_records(
            f"{output.current('failure_lists')}/job=user_fuzzy"
        )
        assert all(
            records[0][:3] == ["source_row", "source_found", "record_name"]
            for records in records_per_file
        )
        assert [
            record for records in records_per_file for record in records[1:]
        ] == expected


def test_crosswalk_finds_nearest_ancestor_location_and_handles_cycles(spark, output):
    parents = {"top": None, "new": "top", "low": "new", "lower": "low", "o": "unknown"}
    parents |= {"a": "b", "b": "a", "x": "y", "y": "x"}
    units = [(name, name, 5, {"id": parent}) for name, parent in parents.items()]
    crosswalk = run_location_crosswalk(
        spark,
        make_table(spark, "org_units", "unit_id unit_name unit_level parent", *units),
        output.root,
        make_table(
            spark,
            "locations",
            "location_uuid location_name",
            ("t2", "top"),
            ("t1", "top"),
            ("r", "b"),
            ("s", "X"),
        ),
        answers(spark, "location", (2, 201, '{"uuid":"n"}'), (3, 200, "{}")),
    )
    assert collect_sorted(
        crosswalk, "unit_id origin nearest_unit_id nearest_uuid steps_up"
    ) == [
        ("a", "none", "b", "r", 1),
        ("b", "existing", "b", "r", 0),
        ("low", "none", "new", "n", 1),
        ("lower", "none", "new", "n", 2),
        ("new", "created", "new", "n", 0),
        ("o", "none", None, None, None),
        ("top", "existing", "top", "t2", 0),
        ("x", "none", None, None, None),
        ("y", "none", None, None, None),
    ]


@pytest.mark.parametrize("name", ["catchment_handover"])
def test_unedited_lists_produce_same_plan_as_hierarchy(
    query_rows, datasets, dataset, name
):
    districts = {
        row["row_order"]: row["district"]
        for row in read_rows(datasets[dataset], "roster_fuzzy")
    }
    unit_order = {
        unit["unit_id"]: unit["row_order"]
        for unit in read_rows(datasets[dataset], "org_units")
    }
    rows_by_unit = defaultdict(list)
    positions = Counter()
    expected = []
    for row in query_rows("provision_users_fuzzy", dataset):
        rows_by_unit[districts[row["row_order"]], row["unit_id"]].append(
            row["row_order"]
        )
    for unit in sorted(
        query_rows("district_catchments", dataset),
        key=lambda unit: unit_order[unit["unit_id"]],
    ):
        district = unit["district"]
        rows = rows_by_unit[unit["district"], unit["unit_id"]]
        positions[district] += 1
        values = (
            unit[column] or None
            for column in (
                "unit_id",
                "unit_name",
                "unit_level",
                "parent_name",
                "parent_id",
            )
        )
        expected.append(
            (district, positions[district], *values, len(rows), min(rows, default=None))
        )
    assert sorted(tuple(row.values()) for row in query_rows(name, dataset)) == sorted(
        expected
    )


@pytest.mark.parametrize("name", ["ledger_handout"])
def test_handout_matches_ledger_with_payload_passwords(query_rows, dataset, name):
    payloads = {
        row["row_order"]: row["payload"]
        for row in query_rows("provision_users_fuzzy", dataset)
    }
    ledger = sorted(
        query_rows("created_users_ledger", dataset), key=lambda row: row["row_order"]
    )
    entries = [
        {**row, "password": json.loads(payloads[row["row_order"]])["password"]}
        for row in ledger
    ]
    expected = [
        (n, *(entry[column] or None for column in handout.HEADERS))
        for n, entry in enumerate(entries, 1)
    ]
    assert sorted(tuple(row.values()) for row in query_rows(name, dataset)) == expected


@pytest.mark.parametrize("name", ["reconcile_users_exact"])
def test_exact_accounts_are_reconciled_with_matching_responses(
    query_rows, datasets, dataset, name
):
    attempts_by_key, expected = defaultdict(set), []
    for row in read_rows(datasets[dataset], "responses"):
        attempts_by_key[row["job"], row["source_row"]].add(
            (row["sent_at"], row["response_id"], row["http_status"])
        )
    errors = {
        (row["job"], row["source_row"]): row["error"]
        for row in query_rows("delivery_outcomes", dataset)
    }
    for account in query_rows("provision_users_exact", dataset):
        attempts = sorted(attempts_by_key[key := ("user_exact", account["row_order"])])
        if success_times := [
            sent_at for sent_at, _, status in attempts if status == 201
        ]:
            outcome = "created", len(attempts), 201, success_times[0], None
        else:
            outcome = (
                ("failed", len(attempts), attempts[-1][2], None, errors[key])
                if attempts
                else ("pending", 0, *[None] * 3)
            )
        expected.append((*list(account.values())[:6], *outcome))
    assert sorted(tuple(row.values()) for row in query_rows(name, dataset)) == sorted(
        expected
    )
