"""Test the delivery log shared by all jobs and batches. All people, passwords, UUIDs and errors are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catchwork.plans.accounts.exact import run_exact_provisioning
from catchwork.plans.accounts.fuzzy import run_fuzzy_provisioning
from catchwork.plans.concepts.importing import run_concept_import
from catchwork.plans.delivery import queries
from catchwork.plans.delivery.failures import run_failure_report
from catchwork.plans.delivery.rebuild import run_outbox_rebuild
from catchwork.plans.delivery.shared_log import run_import_reconciliation
from catchwork.plans.locations.crosswalk import run_location_crosswalk
from catchwork.plans.locations.sync import run_location_plan, run_location_resume
from catchwork.sources.tables import table_path
from tests.support import (
    NOON,
    make_arrow_table,
    collect_sorted,
    make_table,
    write_tables,
)

UNITS = [
    {"row_order": 1, "unit_id": "d", "unit_name": "Lake-DHO", "unit_level": 3},
    {
        "row_order": 2,
        "unit_id": "c",
        "unit_name": "Riverside",
        "unit_level": 5,
        "parent": {"id": "d"},
    },
]


def write_log(data_dir, *rows: tuple) -> str:
    """Write (job, batch_id, source_row, http_status, body) responses, timestamped a minute apart, and return the path."""
    responses = [
        {"response_id": n, "sent_at": NOON + timedelta(minutes=n)}
        | dict(zip(("job", "batch_id", "source_row", "http_status", "body"), row))
        for n, row in enumerate(rows)
    ]
    data_dir.mkdir(exist_ok=True)
    batch_ids = pa.array([response["batch_id"] for response in responses], pa.string())
    pq.write_table(
        make_arrow_table("responses", responses).append_column("batch_id", batch_ids),
        data_dir / "responses.parquet",
    )
    return table_path(data_dir, "responses")


def test_delivery_reports_distinguish_same_source_row_across_batches(spark, tmp_path):
    responses = [
        ("a", 1, 503, "down"),
        ("b", 1, 503, "down"),
        (None, 1, 503, "lost"),
        ("c", 1, 201, ""),
    ]
    write_log(tmp_path, *(("concept", *response) for response in responses))
    data_dir = str(tmp_path)
    assert collect_sorted(
        queries.delivery_outcomes(spark, data_dir), "batch_id attempts outcome"
    ) == [
        (None, 1, "failed"),
        ("a", 1, "failed"),
        ("b", 1, "failed"),
        ("c", 1, "created"),
    ]
    assert collect_sorted(
        queries.delivery_retry_plan(spark, data_dir), "batch_id action"
    ) == [(None, "retry"), ("a", "retry"), ("b", "retry")]
    assert collect_sorted(
        queries.delivery_error_summary(spark, data_dir),
        "error requests example_batch example_row",
    ) == [("down", 2, "a", 1), ("lost", 1, None, 1)]
    assert collect_sorted(
        queries.delivery_outages(spark, data_dir), "responses requests_hit not_retried"
    ) == [(4, 3, 3)]


def test_failure_report_does_not_join_roster_from_another_batch(
    spark, tmp_path, output
):
    roster = make_table(spark, "roster_fuzzy", "full_name", ("Ada Moyo",))
    log_path = write_log(
        tmp_path / "two", ("user_fuzzy", "a", 1, 409), ("user_fuzzy", "b", 1, 201)
    )
    columns = "batch_id source_found record_name"
    with pytest.raises(ValueError, match="several batches of user_fuzzy"):
        run_failure_report(spark, log_path, output.root, roster)
    assert collect_sorted(
        run_failure_report(spark, log_path, output.root), columns
    ) == [("a", False, None)]
    batch_report = run_failure_report(
        spark, log_path, output.root, roster, batch_ids=["a"]
    )
    assert collect_sorted(batch_report, columns) == [("a", True, "Ada Moyo")]

    log_path = write_log(
        tmp_path / "unnamed", ("user_fuzzy", "a", 1, 409), ("user_fuzzy", None, 1, 409)
    )
    assert collect_sorted(
        run_failure_report(spark, log_path, output.root, roster), columns
    ) == [(None, False, None), ("a", True, "Ada Moyo")]


def test_location_does_not_reuse_uuid_of_same_source_row_in_another_tree(
    spark, tmp_path, output
):
    old_tree, new_tree = (
        make_table(spark, "org_units", "unit_id unit_name", unit)
        for unit in (("h", "Hill"), ("c", "Cove"))
    )
    run_location_plan(spark, old_tree, output.root)
    ((batch_id,),) = collect_sorted(output.read("outbox"), "batch_id")
    log_path = write_log(tmp_path, ("location", batch_id, 1, 201, '{"uuid": "hill"}'))

    reconciled_df = run_import_reconciliation(
        spark, output.path("outbox"), log_path, output.path("all")
    )
    assert collect_sorted(reconciled_df, "outcome") == [("created",)]
    for tree, state, uuid in (
        (old_tree, "created", "hill"),
        (new_tree, "pending", None),
    ):
        assert collect_sorted(
            run_location_resume(spark, tree, log_path, output.root),
            "state location_uuid",
        ) == [(state, uuid)]
        assert collect_sorted(
            run_location_crosswalk(spark, tree, output.root, responses=log_path),
            "location_uuid",
        ) == [(uuid,)]


def test_outbox_rebuild_preserves_original_batch_ids_and_passwords(
    spark, tmp_path, output
):
    lines = enumerate(["Name,Description", "Pain,", "Fever,"])
    data_dir = write_tables(
        tmp_path,
        {
            "org_units": UNITS,
            "roster_fuzzy": [
                {
                    "row_order": n,
                    "district": "Lake",
                    "full_name": name,
                    "org_unit_name": "Riverside",
                }
                for n, name in enumerate(["Ada Moyo", "Ben Tembo"], 1)
            ],
            "concept_lines": [
                {"line_id": n, "file_name": "a", "line_no": n, "line_text": text}
                for n, text in lines
            ],
        },
    )
    exact_roster = make_arrow_table(
        "roster_exact",
        [{"row_order": n, "first_name": "Bea", "surname": "Zulu"} for n in (1, 2)],
    )
    pq.write_table(
        exact_roster.append_column("Password", [["made-up-secret"] * 2]),
        tmp_path / "roster_exact.parquet",
    )

    def get_paths(*names: str) -> list[str]:
        return [table_path(data_dir, name) for name in names]

    jobs, (units_path, users_path) = (
        "concept",
        "location",
        "user_exact",
        "user_fuzzy",
    ), get_paths("org_units", "existing_users")
    run_concept_import(spark, *get_paths("concept_lines"), output.path("concept"))
    run_location_plan(spark, units_path, output.path("location"))
    exact_inputs = get_paths(
        "roster_exact", "org_units", "user_groups", "existing_users"
    )
    run_exact_provisioning(spark, *exact_inputs, output.path("user_exact"), NOON)
    run_fuzzy_provisioning(
        spark,
        *get_paths("roster_fuzzy"),
        units_path,
        users_path,
        output.path("user_fuzzy"),
        NOON,
    )
    batch_ids = {
        job: output.folder(job).read("outbox").first().batch_id for job in jobs
    }

    same_batch_responses = [
        (job, batch_ids[job], 1, 201, '{"uuid": "own"}') for job in jobs
    ]
    other_batch_responses = [
        (job, "other", row, 201, '{"uuid": "foreign"}')
        for job in jobs
        for row in (1, 2)
    ]
    write_log(tmp_path, *other_batch_responses, *same_batch_responses)
    run_outbox_rebuild(spark, data_dir, output.path("again"), NOON)
    outbox = output.folder("again").read("outbox")
    assert collect_sorted(outbox, "job batch_id source_row attempts") == [
        (job, batch_ids[job], 2, 0) for job in jobs
    ]
    payloads = {
        job: json.loads(payload)
        for job, payload in collect_sorted(outbox, "job payload")
    }
    assert payloads["user_exact"]["password"] == "made-up-secret"
    assert payloads["location"]["parentLocation"] == "own"
