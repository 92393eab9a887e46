"""Test built-in queries against hand-computed results on small synthetic inputs, and check cross-query invariants."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from catchwork.plans.concepts.importing import run_concept_import
from catchwork.plans.households.duplicates import find_similar_head_names
from catchwork.plans.locations.sync import run_location_resume
from catchwork.sources.exports import EXPORT_HEADERS, FACILITY_PLAN_REQUIRED_COLUMNS
from tests.support import NOON, collect_sorted, make_table

TREE = (
    "unit_id unit_name unit_level parent",
    ("d", "Lake-DHO", 3, None),
    ("f", "Alpha", 4, {"id": "d"}),
    *(
        (f"c{number}", f"Area {number}", 5, {"id": "f", "name": "Alpha"})
        for number in (10, 1, 2, 3)
    ),
)


def at(hours: float):
    return NOON + timedelta(hours=hours)


def test_stock_rationing_allocates_last_bale_by_largest_remainder(run):
    # A demand of 320 nets gives a stock of 5 bales, with proportional shares of 2.5, 1.875 and 0.625.
    rows = [("(A)", 8)] * 40 + [("(B)", 8)] * 30 + [("(C)", 8)] * 10
    actual = run("stock_rationing", registrations=("org_unit_name members", *rows))
    assert actual == [("A", 160, 2, 60), ("B", 120, 2, 20), ("C", 40, 1, -10)]


def test_household_allocation_can_span_two_bales(run):
    rows = [("(A)", "z", 1), ("(A)", "a", 0), *[("(A)", "a", 7)] * 13]
    actual = run(
        "bale_packing_list", registrations=("org_unit_name village members", *rows)
    )
    assert (actual[0], actual[1], actual[-1]) == (
        (1, "A", 1, 53, 2, 2, 1),
        (3, "A", 4, 1, 1, 1, 0),
        (15, "A", 4, 49, 1, 2, 2),
    )


def test_plan_reconciliation_attributes_each_discrepancy_to_one_cause(run):
    rows = [
        ("(A)", None, "H1", 1),
        ("(A)", "w", None, 3),
        ("(A)", "w", "", 7),
        ("(A)", "w", "H2", 5),
        ("(B)", "w", "H2", 1),
    ]
    actual = run(
        "plan_reconciliation",
        registrations=("org_unit_name created_by household_id members", *rows),
    )
    assert actual == [("A", 10, 1, 2, 3, 4), ("B", 1, 0, 0, 0, 1)]


def test_lower_net_cap_leaves_more_people_uncovered(run):
    registrations = ("org_unit_name members", ("(A)", 3), ("(A)", 9), ("(A)", -2))
    actual = run(
        "allocation_scenarios",
        "net_cap nets capped_rows people_uncovered nets_delta",
        registrations=registrations,
    )
    assert actual == [
        (2, 4, 1, 5, -2),
        (3, 5, 1, 3, -1),
        (4, 6, 1, 1, 0),
        (5, 7, 0, 0, 1),
        (6, 7, 0, 0, 1),
    ]


def test_detects_changes_between_two_exports(run):
    header = ",".join(
        EXPORT_HEADERS[column] for column in FACILITY_PLAN_REQUIRED_COLUMNS
    )
    files = [
        ["A,same,2", "A,grown,2", "A,gone,3"],
        ["A,same,2.0", "A,grown,3", "A,grown,7", "A,new,1"],
    ]
    lines = [
        ("team", f"{n}.csv", at(n), *line)
        for n, rows in enumerate(files)
        for line in enumerate([header, *rows])
    ]
    actual = run(
        "export_changes",
        export_lines=("folder file_name modified_at line_no line_text", *lines),
    )
    assert [row[1:] for row in actual] == [
        ("gone", "removed", 3, None, -2),
        ("grown", "changed", 2, 7, 3),
        ("new", "added", None, 1, 1),
    ]


def test_reverted_household_size_creates_new_version(run):
    visits = [
        ("H", at(3), 2),
        ("H", at(0), 2),
        ("H", at(1), 2),
        ("H", at(2), 5),
        ("H", None, 9),
    ]
    columns = "version_no nets valid_from valid_to uploads"
    actual = run(
        "household_history",
        columns,
        registrations=("household_id registered_at members", *visits),
    )
    assert actual == [
        (1, 1, at(0), at(2), 2),
        (2, 3, at(2), at(3), 1),
        (3, 1, at(3), None, 1),
    ]


def test_outage_ends_at_healthy_or_idle_hour(run):
    attempts = [(1, 0, 500), (2, 0.5, 201), (3, 1, None), (1, 2, 201), (4, 4, 503)]
    responses = (
        "job source_row sent_at http_status",
        *(("concept", row, at(hour), status) for row, hour, status in attempts),
    )
    assert run("delivery_outages", responses=responses) == [
        (at(0), at(2), 3, 2, 2, 1),
        (at(4), at(5), 1, 1, 1, 1),
    ]


def test_retry_plan_selects_action_by_failure_type(run):
    attempts = [
        (1, 0, 500),
        (1, 1, 429),
        (2, 0, None),
        (3, 0, 401),
        (4, 0, 409),
        (5, 0, 201),
    ]
    responses = (
        "job source_row sent_at http_status",
        *(("concept", row, at(hour), status) for row, hour, status in attempts),
    )
    assert run(
        "delivery_retry_plan", "source_row action retry_at", responses=responses
    ) == [
        (1, "retry", at(1) + timedelta(minutes=2)),
        (2, "verify", None),
        (3, "authorise", None),
        (4, "correct", None),
    ]


def test_request_without_response_is_pending_and_duplicate_json_keys_are_allowed(run):
    bodies = ['{"uuid":"u1","name":"a","name":"a"}', '{"uuid":7}']
    responses = (
        ("location", row, NOON, 201, body) for row, body in enumerate(bodies, 1)
    )
    actual = run(
        "classify_responses",
        org_units=TREE[:4],
        responses=("job source_row sent_at http_status body", *responses),
    )
    assert actual == [
        ("location", 1, "created"),
        ("location", 2, "failed"),
        ("location", 3, "pending"),
    ]


def test_nested_assignments_count_each_unit_once(run):
    users = (
        "username unit_ids",
        ("wide", ["d", "f", "f", "gone"]),
        ("narrow", ["c1"]),
        ("none", None),
    )
    actual = run("user_access_scope", existing_users=users, org_units=TREE)
    assert actual == [
        ("1", "wide", 2, 1, 6, 4, 3),
        ("2", "narrow", 1, 0, 1, 1, 5),
        ("3", "none", 0, 0, 0, 0, None),
    ]


def test_shortlist_includes_only_ties_and_low_score_matches(run):
    roster = (
        "district org_unit_name",
        ("Lake", "Area 1"),
        ("Lake", "Area 2"),
        ("Lake", "xx 3"),
    )
    actual = run(
        "fuzzy_match_shortlist",
        "row_order place reason unit_id score",
        roster_fuzzy=roster,
        org_units=TREE,
    )
    assert actual == [
        *[(1, 1, "tie", "c10", 100), (1, 2, "tie", "c1", 100), (1, 3, "tie", "c2", 83)],
        *[
            (3, 1, "low_score", "c3", 50),
            (3, 2, "low_score", "c10", 25),
            (3, 3, "low_score", "c1", 25),
        ],
    ]


def test_family_is_allocated_nets_once_by_latest_registration(run):
    rows = [
        ("(A)", "H1", "card7", 8),
        ("(B)", "H2", " CARD7", 3),
        ("(A)", None, "card7", 1),
    ]
    registrations = ("org_unit_name household_id head_id members", *rows)
    actual = run(
        "family_net_plan",
        "facility registrations families nets nets_saved",
        registrations=registrations,
    )
    assert actual == [("A", 2, 1, 1, 4), ("B", 1, 1, 2, 0)]


def test_misplaced_locations_are_moved_or_detached(run):
    rows = [
        ("ud", "Lake-DHO", "u1"),
        ("uf", "Alpha", "ud"),
        ("u1", "Area 1", None),
        ("u2", "Area 2", "ud"),
    ]
    locations = ("location_uuid location_name parent_uuid", *rows)
    actual = run(
        "location_repair_plan",
        "wave location_uuid action parent_uuid",
        locations=locations,
        org_units=TREE,
    )
    assert actual == [
        (0, "ud", "detach", None),
        (2, "u1", "move", "uf"),
        (2, "u2", "move", "uf"),
    ]


def test_reports_missing_duplicate_and_too_long_data_element_fields(run):
    defaults = {
        "name": "Nets",
        "domainType": "T",
        "valueType": "N",
        "aggregationType": "S",
        "categoryCombo": {"id": "c"},
    }
    elements = [
        defaults | {"id": "a", "shortName": "n" * 51},
        defaults | {"id": "b", "shortName": "n" * 50, "valueType": " "},
    ]
    pages = (
        "envelope fetched_at http_status body",
        ("dataElements", NOON, 200, json.dumps({"dataElements": elements})),
    )
    assert run("data_element_faults", "element_id field problem", api_pages=pages) == [
        ("a", "element_name", "not_unique"),
        ("a", "short_name", "too_long"),
        ("b", "element_name", "not_unique"),
        ("b", "value_type", "missing"),
    ]


def test_logistics_query_totals_reconcile_with_plans(query_rows, dataset):
    def sum_by_facility(query_name: str, column: str, **filters: object) -> Counter:
        totals = Counter()
        for row in query_rows(query_name, dataset):
            totals[row.get("facility")] += (
                row[column] if filters.items() <= row.items() else 0
            )
        return totals

    nets = sum_by_facility("facility_plan", "nets", is_total=False)
    assert (
        sum_by_facility("stock_rationing", "bales_granted").total()
        == 4 * nets.total() // 250
    )
    assert sum_by_facility("bale_packing_list", "loose_nets") == sum_by_facility(
        "facility_plan", "loose", is_total=False
    )
    assert (
        sum_by_facility("allocation_scenarios", "nets", net_cap=4)
        == sum_by_facility("plan_reconciliation", "facility_nets")
        == nets
    )
    assert (
        sum_by_facility("plan_reconciliation", "worker_nets").total()
        == sum_by_facility("worker_plan", "nets").total()
    )


def test_pairs_for_skewed_head_name_are_spread_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [("A", "Kopa", f"H{number}", "unknown") for number in range(3_000)]
    pairs = find_similar_head_names(
        make_table(
            spark,
            "registrations",
            "org_unit_name village household_id head_name",
            *rows,
        )
    )
    partition_sizes = [
        count for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_498_500 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_imports_report_failures_and_have_distinct_request_keys(
    spark, tmp_path, output
):
    error_response = ("concept", 2, NOON, 400, '{"error":{"message":"no"}}')
    responses = make_table(
        spark,
        "responses",
        "job source_row sent_at http_status body",
        error_response,
        ("location", *error_response[1:]),
    )
    request_keys = []
    for name in ("Cataract", "Glaucoma"):
        (tmp_path / f"{name}.csv").write_text(
            f"Name,Description\n{name},An eye disease\n"
        )
        run_concept_import(
            spark, str(tmp_path / f"{name}.csv"), output.path(name), responses
        )
        assert collect_sorted(
            output.folder(name).read("failures"), "concept_name error"
        ) == [(name, "no")]
        request_keys += collect_sorted(
            output.folder(name).read("outbox"), "batch_id request_id"
        )
    assert len(set(request_keys)) == 2

    run_location_resume(
        spark, make_table(spark, "org_units", *TREE), responses, output.root
    )
    assert collect_sorted(output.read("failures"), "location_name error") == [
        ("Alpha", error_response[-1])
    ]
