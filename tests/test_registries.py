"""Test the outputs and idempotency of the hierarchy, location, concept and household jobs."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from catchwork.plans.concepts import importing
from catchwork.plans.hierarchy import catchments, coverage
from catchwork.plans.households.registry import HouseholdRegistry, run_registry_merge
from catchwork.plans.locations import sync
from catchwork.plans.metadata import pulls
from catchwork.sinks.groups import GroupedTable
from catchwork.sinks.merged import MergedTable
from catchwork.sources.snapshots import UnreadableSnapshotError
from catchwork.sources.tables import read_table, read_tables
from tests.support import NOON, collect_sorted, make_table

TREE = [
    ("c1", "Hill", 5, "f1"),
    ("n", "Country", 1, None),
    ("d", "Lake-DHO", 3, "n"),
    ("f1", "Alpha", 4, "d"),
    ("e", "../é-DHO", 3, "n"),
    ("c2", "Hill", 5, "e"),
    ("bare", "Bare-DHO", 3, "n"),
    ("x", "LoopX", 4, "y"),
    ("y", "LoopY", 4, "x"),
    ("t", "Tail", 5, "x"),
]


def make_org_units(spark, units=TREE):
    rows = [(*unit, parent and {"id": parent, "name": None}) for *unit, parent in units]
    return make_table(spark, "org_units", "unit_id unit_name unit_level parent", *rows)


def answers(spark, job: str, rows: list[tuple]):
    return make_table(
        spark,
        "responses",
        "job sent_at source_row http_status body",
        *((job, NOON, *row) for row in rows),
    )


def test_extract_overwrites_only_requested_districts(spark, output):
    catchments.run_catchment_extract(spark, make_org_units(spark), output.root)
    assert collect_sorted(output.read("problems")) == [("Bare", "no_catchments")]

    updated_units = make_org_units(spark, [("c3", "Cove", 5, "f1"), *TREE[1:]])
    catchments.run_catchment_extract(
        spark, updated_units, output.root, ["Lake", "Nowhere"]
    )
    assert collect_sorted(catchments.read_extracts(output), "district unit_id") == [
        ("../é", "c2"),
        ("Lake", "c3"),
    ]
    assert collect_sorted(catchments.read_extracts(output, ["Lake"]), "unit_id") == [
        ("c3",)
    ]
    assert collect_sorted(output.read("problems")) == [("Nowhere", "unknown_district")]


def test_rollup_reports_names_missing_from_hierarchy(spark, output):
    registrations = make_table(
        spark,
        "registrations",
        "org_unit_name members",
        ("Hill", 3),
        ("Cove", 1),
        (None, 1),
    )
    rollup_df = coverage.run_need_rollup(
        spark, registrations, make_org_units(spark), output.root
    )
    assert collect_sorted(rollup_df.where("nets > 0"), "unit_id nets") == [
        ("c1", 2),
        ("d", 2),
        ("f1", 2),
        ("n", 2),
    ]
    assert collect_sorted(output.read("unplaced")) == [(None, 1), ("Cove", 1)]


def test_location_sync_links_each_location_to_its_parent(spark, output):
    units = make_org_units(spark)
    sync.run_location_plan(spark, units, output.root, source_label="Registry")
    assert collect_sorted(output.read("rejects"), "unit_id reason") == [
        ("t", "below_ring"),
        ("x", "in_ring"),
        ("y", "in_ring"),
    ]
    pending, responses = (
        collect_sorted(output.read("outbox").where("wave = 0"), "source_row payload"),
        [],
    )
    assert json.loads(pending[0][1]) == {
        "name": "Country",
        "description": "Registry ID: n",
    }

    while pending:
        responses += [
            (row, 201, json.dumps({"uuid": "#" + json.loads(payload)["name"]}))
            for row, payload in pending
        ]
        sync.run_location_resume(
            spark, units, answers(spark, "location", responses), output.root
        )
        pending = collect_sorted(
            output.read("outbox", "source_row bigint, payload string"),
            "source_row payload",
        )
    assert len(responses) == 6
    assert dict(
        collect_sorted(output.read("locations"), "location_name parent_uuid")
    ) == {
        "Country": None,
        **dict.fromkeys(["Lake-DHO", "../é-DHO", "Bare-DHO"], "#Country"),
        "Alpha": "#Lake-DHO",
        "Hill": "#../é-DHO",
    }


def test_imported_concepts_stay_queued_until_created(spark, tmp_path, output):
    input_dir = tmp_path / "terms"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        'Name,Description,Class\n Cough ,Dry,N/A\n"Ache, mild",Dull,\nRash,Red, raised,Finding\n'
    )
    (input_dir / "b.csv").write_text("Description,Name\nHot,Fever\n")
    records = importing.run_concept_import(spark, str(input_dir), output.root)
    assert collect_sorted(
        records, "line_id outcome concept_name concept_class datatype"
    ) == [
        (2, "pending", "Cough", "N/A", "N/A"),
        (3, "pending", "Ache, mild", "", "N/A"),
        (4, "rejected", None, None, None),
        (6, "pending", "Fever", "Symptom", "N/A"),
    ]
    assert collect_sorted(output.read("rejects"), "line_text reason") == [
        ("Rash,Red, raised,Finding", "malformed")
    ]

    importing.run_concept_import(
        spark,
        str(input_dir),
        output.root,
        answers(spark, "concept", [(2, 201, ""), (3, 502, "down")]),
    )
    assert collect_sorted(output.read("outbox"), "source_row") == [(3,), (6,)]

    (input_dir / "0.csv").write_text("Name,Description\nItch,Dry skin\n")
    with pytest.raises(ValueError, match="own output folder"):
        importing.run_concept_import(spark, str(input_dir), output.root)


def test_dictionary_merge_is_idempotent(spark, datasets, output):
    concepts, lines = read_tables(
        spark, datasets["awkward"], "concepts", "concept_lines"
    )
    first = output.folder("first")
    second = output.folder("second")
    changes = importing.run_dictionary_merge(spark, concepts, lines, first.root)
    assert (
        first.read("concepts").count()
        == concepts.count() + changes.where("change = 'inserted'").count()
    )
    assert set(collect_sorted(first.read("quarantine"), "reason")) == {
        ("blank_name",),
        ("malformed",),
        ("missing_columns",),
    }

    rerun_changes = importing.run_dictionary_merge(
        spark, first.path("concepts"), lines, second.root
    )
    assert set(collect_sorted(rerun_changes, "change")) == {("kept",), ("unchanged",)}
    assert collect_sorted(second.read("concepts")) == collect_sorted(
        first.read("concepts")
    )


def test_unit_refresh_is_idempotent(spark, datasets, output):
    units, pages = read_tables(spark, datasets["awkward"], "org_units", "api_pages")
    first = output.folder("first")
    second = output.folder("second")
    pulls.run_unit_refresh(spark, units, pages, first.root)
    assert set(collect_sorted(first.read("problems"), "reason")) == {
        ("entry_without_id",),
        ("unreadable_page",),
    }

    rerun_changes = pulls.run_unit_refresh(
        spark, first.path("org_units"), pages, second.root
    )
    assert set(collect_sorted(rerun_changes, "change")) == {("unchanged",), ("unseen",)}
    assert collect_sorted(second.read("org_units")) == collect_sorted(
        first.read("org_units")
    )


def test_collection_scan_stores_entries_by_collection_unless_strict(
    spark, datasets, output
):
    pages = read_table(spark, datasets["awkward"], "api_pages")
    with pytest.raises(UnreadableSnapshotError):
        pulls.run_collection_scan(spark, pages, output.root, strict=True)
    users_df = pulls.run_collection_scan(spark, pages, output.root).where(
        "readable AND envelope = 'users'"
    )
    stored_df = GroupedTable(output.folder("entries")).read(only=["users"])
    assert collect_sorted(stored_df, "page_id position") == collect_sorted(
        users_df, "page_id position"
    )


def test_registry_handles_failed_merge_late_data_and_replayed_batch(
    spark, output, monkeypatch
):
    def make_uploads(*rows: tuple):
        timestamped_rows = [
            (order, household, members, NOON + timedelta(days=day), NOON)
            for order, household, members, day in rows
        ]
        return make_table(
            spark,
            "registrations",
            "row_order household_id members registered_at synced_at",
            *timestamped_rows,
        )

    batches = [
        make_uploads((1, "H1", 5, 2), (2, None, 1, 0)),
        make_uploads((3, "H1", 1, 1), (4, "H2", 2, 0)),
    ]
    registry = HouseholdRegistry(output)
    registry.merge_all(batches[:1])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergedTable, "merge", lambda *_: 1 / 0)
        registry.merge_all(batches)
    assert collect_sorted(registry.current(), "household_id members uploads") == [
        ("H1", 5, 1)
    ]

    HouseholdRegistry(output).merge_all([*batches, batches[1]])
    assert collect_sorted(registry.current(), "household_id members uploads") == [
        ("H1", 5, 2),
        ("H2", 2, 1),
    ]
    assert collect_sorted(output.read_batches("quarantine"), "row_order reason") == [
        (2, "no_household_id")
    ]


def test_incremental_registry_merge_adds_only_new_uploads(spark, output):
    rows = [(f"H{i % 4}", i, NOON + timedelta(hours=i)) for i in range(1, 9)]
    uploads = make_table(
        spark, "registrations", "household_id members synced_at", *rows
    )
    run_registry_merge(spark, uploads.where("row_order <= 5"), output.root, batches=2)
    registry = run_registry_merge(
        spark, uploads.where("row_order > 3"), output.root, batches=2
    )
    assert collect_sorted(registry, "household_id members uploads") == [
        ("H0", 8, 2),
        ("H1", 5, 2),
        ("H2", 6, 2),
        ("H3", 7, 2),
    ]


def test_registry_merge_shuffles_only_households_with_multiple_rows(
    spark, output, shuffles
):
    rows = [(f"H{i % 890}", i, NOON + timedelta(hours=i)) for i in range(900)]
    uploads = make_table(
        spark, "registrations", "household_id members synced_at", *rows
    )
    registry = run_registry_merge(spark, uploads, output.root)
    assert (
        sum(
            row_count
            for columns, row_count in shuffles(registry)
            if "household_id" in columns
        )
        < 50
    )
    expected = {
        household: (household, members, 1 + members // 890)
        for household, members, _ in rows
    }
    assert collect_sorted(registry, "household_id members uploads") == sorted(
        expected.values()
    )
