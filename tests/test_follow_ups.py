"""Tests for post-import jobs and hierarchy change impact. All people, passwords, UUIDs and errors are synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from catchwork.plans.accounts.exact import run_exact_provisioning
from catchwork.plans.accounts.follow_up import run_account_reconciliation
from catchwork.plans.accounts.fuzzy import run_fuzzy_provisioning, run_ledger_update
from catchwork.plans.concepts.importing import run_concept_import
from catchwork.plans.concepts.linking import run_concept_linking
from catchwork.plans.delivery.shared_log import run_import_reconciliation
from catchwork.plans.hierarchy.catchments import extract_catchments
from catchwork.plans.locations.crosswalk import find_nearest_locations
from catchwork.plans.locations.sync import build_unit_hierarchy
from tests.support import NOON, collect_sorted, make_table

TREE = (
    "unit_id unit_name unit_level parent",
    ("d", "Lake-DHO", 3, None),
    ("f", "Alpha", 4, {"id": "d"}),
    ("c", "Riverside", 5, {"id": "f", "name": "Alpha"}),
)


def log(spark, job: str, *rows: tuple):
    """Build a responses DataFrame from (batch_id, source_row, http_status, body) tuples."""
    df = make_table(
        spark,
        "responses",
        "job sent_at source_row http_status body",
        *((job, NOON, *r[1:]) for r in rows),
    )
    return df.withColumn(
        "batch_id",
        F.get(F.lit([row[0] for row in rows]), F.col("response_id").cast("int") - 1),
    )


def concept_files(spark, **files: list[str]):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    return make_table(spark, "concept_lines", "file_name line_no line_text", *rows)


def test_linking_prefers_created_concepts_from_same_file(spark, output):
    lines = concept_files(
        spark,
        a=["Name,Description", "Yes,", "No,"],
        b=[
            "Name,Description,Set Members,Answers",
            "Pain,,pain;Lost, no;YES;;yes;lost",
            "yes,,,",
            "Lost,,,No",
            "X,,?,",
        ],
    )
    log_rows = [
        (None, line, 201, json.dumps({"uuid": f"u{line}"})) for line in (2, 3, 5, 6, 8)
    ] + [(None, 7, 409, "")]
    responses = log(spark, "concept", *log_rows).drop("batch_id")
    links = run_concept_linking(spark, lines, responses.union(responses), output.root)
    payload = '{"answers":["u3","u6"],"setMembers":["u5"]}'
    assert collect_sorted(links) == [
        (5, "u5", "u3,u6", "u5", 1, payload),
        (8, "u8", "", "", 1, None),
    ]
    links_output = output.folder("links")
    assert collect_sorted(links_output.read("outbox"), "job concept_uuid payload") == [
        ("concept_links", "u5", payload)
    ]
    assert collect_sorted(
        links_output.read("unresolved"), "file_name line_no item lists"
    ) == [("b", 1, "lost", ["answers", "set_members"]), ("b", 4, "?", ["set_members"])]


def test_concept_reconciliation_ignores_responses_from_other_batches(spark, output):
    lines = concept_files(spark, a=["Name,Description", "Pain,", "Fever,"])
    run_concept_import(spark, lines, output.root)
    (batch_id,) = {
        batch for (batch,) in collect_sorted(output.read("outbox"), "batch_id")
    }
    shared_log = log(
        spark,
        "concept",
        ("other", 2, 201, ""),
        (None, 2, 201, ""),
        (batch_id, 3, 201, ""),
    )
    outcomes = run_import_reconciliation(
        spark, output.path("outbox"), shared_log, output.path("all")
    )
    assert collect_sorted(outcomes, "record_no outcome") == [
        (2, "pending"),
        (3, "created"),
    ]
    assert collect_sorted(
        run_concept_import(spark, lines, output.root, shared_log), "line_id outcome"
    ) == [(2, "pending"), (3, "created")]
    assert collect_sorted(output.read("outbox"), "source_row") == [(2,)]


def test_exact_accounts_use_roster_password_resolved_facility_and_batch_responses(
    spark, output
):
    roster_rows = [
        ("Ada", "Moyo", "Typed Wrongly", "Riverside"),
        ("Ben", "Tembo", "Alpha", "Riverside"),
    ]
    roster = make_table(
        spark, "roster_exact", "first_name surname level_4 level_5", *roster_rows
    )
    snapshots = (
        make_table(spark, "org_units", *TREE),
        make_table(spark, "user_groups", ""),
        make_table(spark, "existing_users", ""),
    )
    roster = roster.withColumn("Password", F.lit("made-up-secret"))
    plan = run_exact_provisioning(
        spark, roster, *snapshots, output.root, NOON, derive_passwords=True
    )
    assert {
        json.loads(payload)["password"]
        for (payload,) in collect_sorted(plan, "payload")
    } == {"made-up-secret"}

    shared_log = log(
        spark, "user_exact", (output.batch_id(), 1, 201, ""), ("other", 2, 201, "")
    )
    outcomes = run_account_reconciliation(spark, output.root, shared_log, output.root)
    assert collect_sorted(outcomes, "row_order outcome attempts") == [
        (1, "created", 1),
        (2, "pending", 0),
    ]
    ledger = run_ledger_update(spark, output.root, shared_log, output.path("books"))
    assert collect_sorted(ledger, "username facility org_unit_name") == [
        ("amoyo", "Alpha", "Riverside")
    ]


def test_min_score_hides_weak_matches_without_changing_planned_accounts(spark, output):
    rows = [
        ("Lake", "Ada Moyo", "Riversidx"),
        ("Lake", "Ben Tembo", "Riverxxxx"),
        ("Lake", "Bea Zulu", "Riversixx"),
    ]
    roster = make_table(
        spark, "roster_fuzzy", "district full_name org_unit_name", *rows
    )
    inputs = (
        roster,
        make_table(spark, "org_units", *TREE),
        make_table(spark, "existing_users", ""),
        output.root,
        NOON,
    )
    with pytest.raises(ValueError, match="between 0 and 80"):
        run_fuzzy_provisioning(spark, *inputs, least_score=81)
    assert collect_sorted(
        run_fuzzy_provisioning(spark, *inputs, least_score=70),
        "row_order outcome score",
    ) == [(1, "planned", 88), (2, "no_match", None), (3, "no_match", 77)]


def test_batch_rerun_leaves_other_batches_unchanged(spark, output):
    rows = [
        ("concept", batch, record, f"{batch}{record}")
        for batch in ("a", "")
        for record in (1, 2)
    ]
    requests = spark.createDataFrame(
        rows, "job string, batch_id string, record_no bigint, payload string"
    )
    log_rows = [
        ("a", 1, 201, ""),
        ("a", 1, 500, ""),
        ("", 1, 409, '{"error":{"message":"taken"}}'),
        (None, 2, 201, ""),
    ]
    outcomes = run_import_reconciliation(
        spark, requests, log(spark, "concept", *log_rows), output.root
    )
    assert collect_sorted(outcomes.drop("job")) == [
        ("", 1, 1, "failed", "taken"),
        ("", 2, 0, "pending", None),
        ("a", 1, 2, "created", None),
        ("a", 2, 0, "pending", None),
    ]
    assert collect_sorted(output.read("outbox"), "batch_id record_no payload") == [
        ("", 1, "1"),
        ("", 2, "2"),
        ("a", 2, "a2"),
    ]

    updated_log = log(spark, "concept", *log_rows, ("a", 2, 201, ""), ("", 1, 201, ""))
    run_import_reconciliation(
        spark,
        requests.where("batch_id = 'a'"),
        updated_log.union(updated_log),
        output.root,
    )
    assert collect_sorted(output.read("outbox"), "batch_id record_no") == [
        ("", 1),
        ("", 2),
    ]
    assert collect_sorted(
        output.read("outcomes"), "batch_id record_no attempts outcome"
    ) == [
        ("", 1, 1, "failed"),
        ("", 2, 0, "pending"),
        ("a", 1, 2, "created"),
        ("a", 2, 1, "created"),
    ]
    with pytest.raises(ValueError, match="name no batch"):
        run_import_reconciliation(
            spark, requests.replace("", None, "batch_id"), updated_log, output.root
        )


def test_tree_change_impact_includes_descendants_and_ignores_renames(run):
    extra_units = [
        ("v", "Well", 6, {"id": "c"}),
        ("twin", "Riverside", 5, {"id": "f"}),
        ("same", "Hill", 5, {"id": "f"}),
    ]
    api_units = [
        {"id": "new", "name": "Beta", "level": 4, "parent": {"id": "new"}},
        {"id": "c", "name": "Renamed", "level": 5, "parent": {"id": "new"}},
        {"id": "twin", "name": "Riverside", "level": 4, "parent": {"id": "f"}},
        {"id": "same", "name": "Hilltop", "level": 5, "parent": {"id": "f"}},
    ]
    actual = run(
        "tree_change_impact",
        org_units=(*TREE, *extra_units),
        api_pages=(
            "envelope http_status body",
            ("organisationUnits", 200, json.dumps({"organisationUnits": api_units})),
        ),
        registrations=(
            "org_unit_name members",
            ("Riverside", 3),
            ("Riverside", 9),
            ("Renamed", 1),
        ),
        existing_users=("unit_ids", (["v", "v", "c"],), (["v"],), (None,)),
    )
    assert actual == [
        ("c", "Riverside", "f", "new", "d", None, 2, 6, 1),
        ("twin", "Riverside", "f", "twin", "d", "d", 0, 0, 0),
        ("v", "Well", "f", "new", "d", None, 0, 0, 2),
    ]


def test_deep_hierarchy_traversal_writes_bounded_values_per_unit(spark, monkeypatch):
    length = 2_000
    value_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_values(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        footers = (
            pq.read_metadata(file).to_dict()
            for file in pq.ParquetDataset(path.removeprefix("file:")).files
        )
        chunks = (
            chunk
            for footer in footers
            for row_group in footer["row_groups"]
            for chunk in row_group["columns"]
        )
        value_counts.append(sum(chunk["num_values"] for chunk in chunks))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_values)
    chain = [
        (str(n), f"{n}-DHO", 3 if n + 1 < length else 5, {"id": str(n - 1)})
        for n in range(length)
    ]
    units = make_table(spark, "org_units", TREE[0], *chain)
    assert collect_sorted(build_unit_hierarchy(units), "depth") == [
        (depth,) for depth in range(length)
    ]
    assert extract_catchments(units).count() == length - 1
    locations = spark.createDataFrame(
        [("0-DHO", "u", "existing")], ["unit_name", "location_uuid", "origin"]
    )
    assert collect_sorted(find_nearest_locations(units, locations), "steps_up") == [
        (steps,) for steps in range(length)
    ]
    assert max(value_counts) <= 12 * length
