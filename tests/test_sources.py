"""Tests for file-based sources, using synthetic data that is sometimes intentionally malformed."""

from __future__ import annotations

import csv
import json
from random import Random

import pytest

from catchwork import storage
from catchwork.operators.columns import MissingColumnsError
from catchwork.sources import (
    concept_files,
    csv_files,
    exports,
    listing,
    rosters,
    snapshots,
)
from tests.support import NOON, drop, collect_sorted, make_table


def test_multiline_csv_round_trips_across_input_splits(spark, tmp_path, settings):
    rng = Random(7)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", " ", ""]
    rows = [
        tuple("".join(rng.choices(tokens, k=4)) for _ in "abc") for _ in range(9_000)
    ]
    with open(tmp_path / "cells.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("A", "B", "C"), *rows])

    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    lines = csv_files.read_csv_lines(spark, str(tmp_path))
    layouts = csv_files.parse_header_layouts(
        lines, ["file_name"], {"a": "A", "b": "B", "c": "C"}
    )
    records = csv_files.split_records(
        lines.where(csv_files.is_record()).join(layouts, "file_name"), "abc"
    )
    assert [
        row[1:] for row in collect_sorted(records, "line_id well_formed a b c")
    ] == [(True, *row) for row in rows]


def test_unclosed_quote_does_not_consume_following_records(spark, tmp_path):
    records = [
        "A,B",
        '1,"cut',
        "2,plain",
        '3,"Moyo, Ada"',
        '4,"two\nlines"',
        '5,"cut again',
        "6,last",
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    lines = collect_sorted(
        csv_files.read_csv_lines(spark, str(tmp_path)), "line_no line_text"
    )
    assert lines == list(zip([0, 1, 2, 3, 4, 6, 7], records))


def test_trailing_quotes_in_unquoted_fields_do_not_merge_lines(spark, tmp_path):
    records = ["A,B", '1,5"', '2,6"', '3,"two\nlines"']
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert collect_sorted(
        csv_files.read_csv_lines(spark, str(tmp_path)), "line_no line_text"
    ) == list(enumerate(records))


def test_quoted_field_allows_unlimited_line_breaks(spark, tmp_path):
    records = ["A,B", '1,"' + "2,x\n" * 100_001 + '"', "3,y"]
    (tmp_path / "a.csv").write_text("\n".join(records))
    lines = collect_sorted(
        csv_files.read_csv_lines(spark, str(tmp_path)), "line_no line_text"
    )
    assert lines == list(zip([0, 1, 100_003], records))


def test_quoted_fields_do_not_span_files(spark, tmp_path):
    files = {"a.csv": ["A,B", '1,"cut'], "b.csv": ["A,B", '2,5"']}
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join(records))
    lines = collect_sorted(
        csv_files.read_csv_lines(spark, str(tmp_path)),
        "line_id file_name line_no line_text",
    )
    expected = [
        (name, *line) for name, records in files.items() for line in enumerate(records)
    ]
    assert lines == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_loads_roster_from_table_partitioned_by_district(spark, tmp_path):
    roster = make_table(
        spark,
        "roster_fuzzy",
        "district full_name",
        ("Lake", "Ada Moyo"),
        ("Hills", "Ben Tembo"),
    )
    roster.write.partitionBy("district").parquet(str(tmp_path / "rosters"))
    loaded = rosters.load_roster(spark, str(tmp_path / "rosters"), rosters.FUZZY_ROSTER)
    assert collect_sorted(loaded, "row_order district full_name") == collect_sorted(
        roster, "row_order district full_name"
    )


def test_district_rosters_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "Lake_users.csv").write_text(
        "User Full Name,orgUnitName,Phone Number\nAda Moyo,Hill,0001\n"
    )
    (tmp_path / "rest.csv").write_text(
        "orgUnitName,District,User Full Name\n,Hills,Ben Tembo\n"
    )
    roster = rosters.load_roster(spark, str(tmp_path), rosters.FUZZY_ROSTER)
    actual = [
        row[1:]
        for row in collect_sorted(
            roster, "row_order district full_name org_unit_name phone"
        )
    ]
    assert actual == [
        ("Lake", "Ada Moyo", "Hill", "0001"),
        ("Hills", "Ben Tembo", None, None),
    ]


def test_roster_errors_identify_missing_columns_and_malformed_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("surname\nMoyo\n")
    with pytest.raises(MissingColumnsError, match="firstName.*Level 5"):
        rosters.load_roster(spark, str(tmp_path / "a.csv"), rosters.EXACT_ROSTER)
    with pytest.raises(MissingColumnsError, match="district, full_name, org_unit_name"):
        rosters.load_roster(
            spark, spark.range(1).toDF("row_order"), rosters.FUZZY_ROSTER
        )
    (tmp_path / "b.csv").write_text(
        "firstName,surname,Level 5\nAda,Moyo,Hill\nBen,Tembo\n"
    )
    with pytest.raises(ValueError, match="Line 3 of b.csv"):
        rosters.load_roster(spark, str(tmp_path / "b.csv"), rosters.EXACT_ROSTER)


def test_loads_snapshot_from_envelope_and_json_lines_files(spark, tmp_path):
    units = [
        {"id": "z", "name": "Old", "level": 1},
        {"id": "b", "name": "Hill", "level": 2, "parent": {"id": "z"}},
    ]
    (tmp_path / "1.json").write_text(json.dumps({"organisationUnits": units}, indent=2))
    (tmp_path / "2.jsonl").write_text('{"id":"z","name":"Country","level":1}\n\n')
    assert collect_sorted(
        snapshots.load_snapshot(spark, str(tmp_path), "org_units")
    ) == [
        ("b", "Hill", 2, {"id": "z", "name": None}, 1),
        ("z", "Country", 1, None, 2),
    ]


@pytest.mark.parametrize(
    "body", ['{"users":[{"id":', '{"message":"Session has ended"}', ""]
)
def test_unreadable_snapshot_raises_instead_of_loading_as_empty(spark, tmp_path, body):
    (tmp_path / "users.json").write_text(body)
    with pytest.raises(snapshots.UnreadableSnapshotError):
        snapshots.load_snapshot(spark, str(tmp_path), "existing_users")


def test_missing_snapshot_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        snapshots.load_snapshot(spark, str(tmp_path / "gone"), "org_units")


def test_users_are_deduplicated_by_username_and_missing_username_raises(
    spark, tmp_path
):
    (tmp_path / "1.json").write_text(
        '{"users":[{"username":"amoyo"},{"username":"btembo"},{"username":"amoyo"}]}'
    )
    users = snapshots.load_snapshot(spark, str(tmp_path), "existing_users")
    assert collect_sorted(users, "username") == [("amoyo",), ("btembo",)]
    (tmp_path / "2.json").write_text('{"users":[{"id":"u1"}]}')
    with pytest.raises(
        snapshots.UnreadableSnapshotError, match="Entry 1 of page 2 has no username"
    ):
        snapshots.load_snapshot(spark, str(tmp_path), "existing_users")


def test_page_parsing_allows_duplicate_keys_and_does_not_coerce_strings(spark):
    entries = [{"id": 7, "level": "3", "parent": '{"id":"p"}'}, '{"id":"x"}']
    bodies = [
        '{"a":1,"a":2,"users":[{"id":"old","id":"new"}]}',
        '{"users":"[{}]"}',
        json.dumps({"users": entries}),
    ]
    pages = make_table(
        spark,
        "api_pages",
        "envelope http_status body",
        *(("users", 200, body) for body in bodies),
    )
    actual = collect_sorted(
        snapshots.flatten_entries(snapshots.explode_pages(pages)),
        "readable entry_id unit_level parent_id",
    )
    assert actual == [
        (True, None, None, None),
        (True, "7", None, None),
        (True, "new", None, None),
    ]


def test_pages_and_responses_support_21_million_character_strings(run):
    long_string = "x" * 21_000_000
    page = json.dumps(
        {
            "users": [
                {"id": "a", "note": long_string, "number": 10**2_000},
                {"id": "b", "username": "last"},
            ]
        }
    )
    pages = ("envelope http_status body", ("users", 200, page))
    assert run("api_collection_scan", "readable entry_id", api_pages=pages) == [
        (True, "a"),
        (True, "b"),
    ]
    response = (
        "location",
        1,
        NOON,
        200,
        json.dumps({"description": long_string, "uuid": "u1"}),
    )
    actual = run(
        "delivery_outcomes",
        responses=("job source_row sent_at http_status body", response),
    )
    assert actual == [("location", 1, 1, "created", 200, "u1", None)]


@pytest.mark.parametrize("header", ["password", "Password"])
def test_dataframe_roster_accepts_either_password_header(spark, header):
    schema = f"row_order long, District string, `User Full Name` string, orgUnitName string, {header} string"
    roster = spark.createDataFrame(
        [(1, "Lake", "Ada", "Hill", "made-up"), (2, "Lake", "Ben", "Hill", "")], schema
    )
    loaded = rosters.load_roster(spark, roster, rosters.FUZZY_ROSTER)
    assert "password" in loaded.columns and collect_sorted(
        loaded, "row_order password"
    ) == [(1, "made-up"), (2, None)]


@pytest.mark.parametrize("in_tasks", [True, False], ids=["in_tasks", "by_hadoop"])
def test_drop_folder_listing_includes_empty_files_and_folders(
    spark, tmp_path, monkeypatch, in_tasks
):
    if in_tasks:
        monkeypatch.setattr(storage, "entries", None)
    else:
        monkeypatch.setattr(listing, "ARROW_SCHEMES", {})
    files = {
        "a/old.csv": 1,
        "a/new.csv": 2,
        "a/newest.txt": 3,
        "a/_hidden.csv": 4,
        "deep/er/b %20#?/y.csv": 1,
    }
    files |= {
        "deep/er/b %20#?/x.csv": 1,
        "notes/readme.txt": 1,
        "_logs/skipped.csv": 1,
        "a/inner.csv/z.csv": 9,
    }
    for name, hour in files.items():
        drop(tmp_path / "drops" / name, "", hour)
    (tmp_path / "drops" / "empty").mkdir()
    actual = collect_sorted(
        csv_files.find_latest_csv_per_folder(spark, str(tmp_path / "drops"))
    )
    assert [(folder.partition("/drops/")[2], name) for folder, name in actual] == [
        ("a", "new.csv"),
        ("a/inner.csv", "z.csv"),
        ("deep/er/b %20#?", "x.csv"),
        ("empty", None),
        ("notes", None),
    ]
    assert csv_files.find_latest_csv_per_folder(
        spark, str(tmp_path / "drops" / "empty")
    ).isEmpty()
    assert csv_files.find_latest_csv(spark, str(tmp_path / "drops" / "a")) == str(
        tmp_path / "drops" / "a" / "new.csv"
    )
    for folder in ("empty", "missing"):
        with pytest.raises(FileNotFoundError, match="no CSV file"):
            csv_files.find_latest_csv(spark, str(tmp_path / "drops" / folder))


def test_reads_only_latest_export_and_casts_fields(spark, tmp_path):
    header = ",".join(
        exports.EXPORT_HEADERS[column]
        for column in exports.FACILITY_PLAN_REQUIRED_COLUMNS
    )
    drop(tmp_path / "z.csv", f"{header}\nOld,H0,1\n", hour=1)
    drop(
        tmp_path / "a.csv",
        f'{header}\n"Hill, ""East""",007,3.0\nN/A,NA,\nCove,H2,five\n',
        hour=2,
    )
    export = exports.load_registrations(
        spark, str(tmp_path), exports.FACILITY_PLAN_REQUIRED_COLUMNS
    )
    assert collect_sorted(export.registrations.drop("row_order")) == [
        (None, None, None),
        ('Hill, "East"', "007", 3),
    ]
    assert collect_sorted(export.quarantine, "line_no reason") == [(3, "bad_members")]


def test_concept_file_fields_are_parsed_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Datatype,Name,Description\nN/A, Pain ,"Dull, long"\n,null,\nText,One,too,many\n'
    )
    records = concept_files.parse_concepts(
        concept_files.load_concept_lines(spark, str(tmp_path))
    )
    assert collect_sorted(
        records, "line_no reason concept_name description concept_class datatype"
    ) == [
        (1, None, "Pain", "Dull, long", None, "N/A"),
        (2, None, "null", "", None, ""),
        (3, "malformed", *[None] * 4),
    ]
