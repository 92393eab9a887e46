"""Test audits and reports on small synthetic inputs against hand-computed expected values."""

from __future__ import annotations

import hashlib
from datetime import date, timedelta

from tests.support import NOON


def units(*rows: tuple) -> tuple:
    """Build `org_units` columns and rows from (ID, name, level[, parent ID[, denormalised parent name]]) tuples."""
    return "unit_id unit_name unit_level parent", *(
        (*row[:3], dict(zip(["id", "name"], row[3:]))) for row in rows
    )


TREE = units(
    ("d", "Lake-DHO", 3),
    ("f1", "Alpha", 4, "d"),
    ("f2", " Beta ", 4, "d"),
    ("c1", "Hill", 5, "f1", "Old Alpha"),
    ("c2", "Hill", 5, "f2"),
    ("c3", "Cove (Beta)", 5, "f2"),
    ("v", "Well", 6, "c2"),
    ("ring", "Loop", 5, "ring"),
)


def test_village_plan_normalises_names_and_counts_latest_visit_per_worker(run):
    rows = [
        ("a", "H1", "Hill", "Old", 8),
        ("a", "H1", "Hill", " Big\tTree", 3),
        ("b", "H1", "Hill", "big tree", -2),
        (None, "H2", "Hill", "big tree", 4),
        ("a", None, None, "Gone", 1),
        ("a", "", None, " ", 9),
    ]
    assert run(
        "village_plan",
        registrations=("created_by household_id org_unit_name village members", *rows),
    ) == [("", "unspecified", 1, 1, 9, 4, 0, 4), ("Hill", "big tree", 2, 2, 1, 2, 0, 2)]


def test_crosstab_uses_null_keys_only_for_subtotals(run):
    rows = [("(A)", " School ", 9), ("(A)", None, None), ("no brackets", "school", 2)]
    assert run(
        "net_demand_crosstab",
        registrations=("org_unit_name registration_type members", *rows),
    ) == [
        (None, None, 1, 1, 0, 0, 1, 11, 5),
        (None, "school", 0, 1, 0, 0, 1, 11, 5),
        (None, "unspecified", 1, 0, 0, 0, 0, 0, 0),
        ("A", None, 1, 0, 0, 0, 1, 9, 4),
        ("A", "school", 0, 0, 0, 0, 1, 9, 4),
        ("A", "unspecified", 1, 0, 0, 0, 0, 0, 0),
        ("Unspecified Facility", None, 0, 1, 0, 0, 0, 2, 1),
        ("Unspecified Facility", "school", 0, 1, 0, 0, 0, 2, 1),
    ]


def test_quality_profile_counts_multiple_issues_per_row_and_allows_year_old_visits(run):
    year = timedelta(days=365)
    second = timedelta(seconds=1)
    rows = [
        ("H1", "w", "Ada", "Kopa", 3, NOON - year),
        ("H1", "w", "\xa0", "Kopa", 0, NOON - year - second),
        (" ", None, None, "", None, None),
        (" ", "w", "Ben", None, -1, NOON + second),
    ]
    columns = "org_unit_name synced_at household_id created_by head_name village members registered_at"
    actual = run(
        "registration_quality_profile",
        registrations=(columns, *(("(A)", NOON, *row) for row in rows)),
    )
    assert actual == [("A", 4, 2, 1, 2, 2, 1, 2, 1, 3)]


def test_progress_fills_date_gaps_and_computes_seven_day_rolling_average(run):
    visits = [("H1", 4, 0), (None, 1, 0), ("H1", 2, 7), ("H2", 8, 7), ("H3", None, 7)]
    rows = (
        ("(A)", household, members, NOON + timedelta(days=day))
        for household, members, day in visits
    )
    assert run(
        "registration_progress",
        registrations=("org_unit_name household_id members synced_at", *rows),
    ) == [
        ("A", date(2025, 3, 10), 2, 1, 3, 1, 3, 2 / 7),
        *(("A", date(2025, 3, day), 0, 0, 0, 1, 3, 2 / 7) for day in range(11, 17)),
        ("A", date(2025, 3, 17), 3, 2, 5, 3, 8, 3 / 7),
    ]


def test_reported_nets_are_compared_only_when_not_null(run):
    rows = [
        ("a", "H1", 2, 50),
        ("a", "H1", 2, 4),
        ("a", "H2", 8, 2),
        ("a", "H3", 3, 2),
        ("a", "H4", 3, None),
    ]
    rows.append(("b", "", 1, None))
    actual = run(
        "reported_nets_audit",
        registrations=("created_by household_id members nets_reported", *rows),
    )
    assert actual == [("a", 4, 1, 1, 1, 3, 2, 1 / 3), ("b", 1, 1, 0, 0, 0, 0, None)]


def test_outliers_are_strictly_beyond_three_iqr_fence(run):
    # Q1 and Q3 are the 2nd and 6th of the eight sizes, so the upper fence is 5 + 3 * (5 - 2).
    rows = [(size, None) for size in (1, 2, 3, 3, 4, 5, 14, 15)] + [
        (400, " SCHOOL"),
        (0, None),
        (None, None),
    ]
    actual = run(
        "household_size_outliers", registrations=("members registration_type", *rows)
    )
    assert actual == [(8, "Unspecified Facility", None, 15, 2, 5)]


def test_household_nets_from_all_but_latest_worker_are_surplus(run):
    rows = [
        ("a", "H1", "(A)", 8),
        ("b", "H1", "(B)", 5),
        ("a", "H1", "(A)", 1),
        (None, "H1", "(C)", 8),
        ("a", "H2", "(A)", 2),
        ("a", "H2", "(A)", 2),
        ("a", None, "(A)", 2),
        ("b", None, "(A)", 2),
    ]
    actual = run(
        "cross_worker_households",
        registrations=("created_by household_id org_unit_name members", *rows),
    )
    assert actual == [("H1", 2, 2, 4, 3, "a", 3)]


def test_busiest_workers_breaks_ties_by_name_and_computes_share_over_all_workers(run):
    rows = [("d", "1"), ("d", "2"), ("d", "2"), ("c", "1"), ("b", "1"), ("B", "1")]
    actual = run("busiest_workers", registrations=("created_by household_id", *rows))
    assert [row[1:] for row in actual] == [
        (1, "d", 2, 0.4),
        (2, "B", 1, 0.2),
        (3, "b", 1, 0.2),
    ]


def test_verification_samples_one_in_twenty_households_by_hash(run):
    households = [f"H{number}" for number in range(21)]
    first, second = sorted(
        households, key=lambda key: hashlib.sha256(f"round1:{key}".encode()).hexdigest()
    )[:2]
    rows = [*(("a", key) for key in households), ("b", "X"), ("b", "X"), ("b", None)]
    output_columns = "created_by visit_no household_id households weight"
    assert run(
        "verification_sample",
        output_columns,
        registrations=("created_by household_id", *rows),
    ) == [("a", 1, first, 21, 10.5), ("a", 2, second, 21, 10.5), ("b", 1, "X", 1, 1.0)]


def test_org_unit_paths_follow_parent_ids_regardless_of_level(run):
    tree = units(
        ("a", "A", 2, "gone"),
        ("b", "B", 4, "a", "Stale"),
        ("c", "C", 4, "b"),
        ("r", "R", 1, "r"),
    )
    assert run("org_unit_paths", org_units=tree) == [
        ("a", "a", 0, "/a", None, "A", None, None, None),
        ("b", "a", 1, "/a/b", None, "A", None, "B", None),
        ("c", "a", 2, "/a/b/c", None, "A", None, "C", None),
        ("r", *[None] * 8),
    ]


def test_lookup_by_facility_name_returns_direct_child_catchments(run):
    roster = ("level_4", ("Alpha",), ("Alpha",), ("Beta",), ("Lake-DHO",), (None,))
    assert run("org_unit_lookup", org_units=TREE, roster_exact=roster) == [
        ("Alpha", "c1", "Hill", "f1", "Old Alpha", 2),
        ("Beta", *[None] * 4, 1),
        ("Lake-DHO", *[None] * 4, 1),
    ]


def test_org_tree_integrity_reports_each_violation(run):
    tree = units(
        ("top", "Land", 1),
        ("sound", "Zone", 2, "top", "Land"),
        ("extra", "X", 2),
        ("lost", "Y", 2, "gone", "Gone"),
        ("twin1", "North  Side", 3, "sound", "Zone"),
        ("twin2", "north side", 4, "sound", "zone"),
        ("ring", "R", 5, "ring", "R"),
        ("tail", "T", 6, "ring", "R"),
    )
    assert run("org_tree_integrity", "unit_id problem", org_units=tree) == [
        ("extra", "extra_root"),
        ("lost", "unknown_parent"),
        ("ring", "in_ring"),
        ("ring", "level_gap"),
        ("tail", "below_ring"),
        ("twin1", "sibling_namesake"),
        ("twin2", "level_gap"),
        ("twin2", "sibling_namesake"),
        ("twin2", "stale_parent_name"),
    ]


def test_catchment_coverage_counts_only_directly_assigned_accounts(run):
    actual = run(
        "catchment_coverage_gaps",
        "unit_id registrations accounts gap",
        org_units=TREE,
        registrations=("org_unit_name", ("Hill",), ("Hill",), ("cove (beta)",)),
        existing_users=("unit_ids", (["c1", "f2"],), (["c3", "c3"],), (None,)),
    )
    assert actual == [
        ("c2", 2, 0, "no_account"),
        ("c3", 0, 1, "no_registrations"),
        ("ring", 0, 0, "both"),
    ]


def test_parsed_facility_name_is_compared_with_actual_parent(run):
    names = (
        "org_unit_name",
        *(
            (name,)
            for name in ["Cove (Beta)"] * 2
            + ["Hill", "Lake-DHO", "Well", "(New)", None]
        ),
    )
    assert run("facility_name_consistency", org_units=TREE, registrations=names) == [
        ("(New)", 1, "New", 0, None, None, "unknown_unit"),
        ("Cove (Beta)", 2, "Beta", 1, "c3", " Beta ", "agrees"),
        ("Hill", 1, "Unspecified Facility", 2, "c1", "Alpha", "ambiguous"),
        ("Lake-DHO", 1, "Unspecified Facility", 1, "d", None, "no_parent"),
        ("Well", 1, "Unspecified Facility", 1, "v", "Hill", "differs"),
    ]


def test_roster_validation_reports_all_errors_per_row(run):
    valid_row = ("Lake", "Ada Moyo", "Hill", "r", "g", "a@b")
    exact_row = ("Ada", "Moyo", "Hill", "r", "Staff", None)
    invalid_row = ("lake", " ", None, "", "x", "a@@b")
    actual = run(
        "roster_validation",
        org_units=TREE,
        user_groups=("group_id group_name", ("g", "Staff")),
        roster_fuzzy=(
            "district full_name org_unit_name role_id group_id email",
            valid_row,
            valid_row,
            invalid_row,
        ),
        roster_exact=(
            "first_name surname level_5 role_id group_name email",
            exact_row,
            ("Ben", None, "hill", "r", "g", "a b@c"),
        ),
    )
    expected_problems = [
        "bad_email",
        "blank_name",
        "blank_unit",
        "no_role",
        "unknown_district",
        "unknown_group",
    ]
    assert actual == [
        *(
            ("exact", 2, problem)
            for problem in ("bad_email", "blank_name", "unknown_group", "unknown_unit")
        ),
        ("fuzzy", 2, "repeated"),
        *(("fuzzy", 3, problem) for problem in expected_problems),
    ]


def test_full_path_disambiguates_duplicate_unit_names(run):
    rows = [
        ("Lake-DHO", None, "Hill"),
        (" Beta ", "Lake-DHO", "Hill"),
        (None, "Hill", "Hill"),
        (None, None, None),
    ]
    assert run(
        "roster_path_resolution",
        org_units=TREE,
        roster_exact=("level_3 level_4 level_5", *rows),
    ) == [
        (1, 2, 2, "c1", "c1", "same"),
        (2, 2, 1, "c1", "c2", "corrected"),
        (3, 2, 0, "c1", None, "path_mismatch"),
        (4, 0, 0, None, None, "unknown"),
    ]


def test_duplicate_requests_match_on_normalised_name_and_unit(run):
    rows = [
        ("Ada", "Moyo", "Hill"),
        (" ADA", "moyo", "Hill"),
        ("Ada", "Moyo", "Well"),
        ("Ada", " ", "Hill"),
    ]
    actual = run(
        "roster_repeat_requests",
        org_units=TREE,
        roster_exact=("first_name surname level_5", *rows, ("Ada", "Moyo", "Nowhere")),
        existing_users=(
            "user_id first_name surname unit_ids",
            *((key, "ada", "MOYO", ["v", "c2"]) for key in "ba"),
        ),
    )
    assert actual == [
        (1, "new", 1, None),
        (2, "repeat", 1, None),
        (3, "has_account", 3, "a"),
        (4, "unchecked", None, None),
        (5, "unchecked", None, None),
    ]


def test_username_availability_is_case_sensitive(run):
    actual = run(
        "username_availability",
        roster_fuzzy=("full_name", ("Ada B. Moyo",), ("A Moyo",), (" ",)),
        existing_users=("user_id username", ("u1", "abmoyo"), ("u2", "AMoyo")),
    )
    assert actual == [
        (1, 1, "amoyo", False, None, 2),
        (1, 2, "abmoyo", True, "u1", 1),
        (1, 3, "adab.moyo", False, None, 1),
        (2, 1, "amoyo", False, None, 2),
        (2, 2, "amoyo", False, None, 2),
    ]


def test_registrations_in_descendant_units_count_as_outside_assignment(run):
    worker = "Moyo (x), Ada (amoyo)"
    rows = [
        (worker, "Hill"),
        (worker, "Well"),
        (worker, None),
        ("guest (a) b", "Hill"),
        (None, "Hill"),
    ]
    actual = run(
        "worker_account_audit",
        org_units=TREE,
        registrations=("created_by org_unit_name", *rows),
        existing_users=("user_id username unit_ids", ("u", "amoyo", ["c2"])),
    )
    assert actual == [
        (worker, "amoyo", "u", 3, 1, 1, 1),
        ("guest (a) b", "guest (a) b", None, 1, 0, 0, 1),
    ]


def test_location_drift_assigns_first_matching_status(run):
    rows = [
        ("1", "Lake-DHO", None),
        ("2", "Alpha", "gone"),
        ("3", "Hill", "2"),
        ("4", "Hill", "2"),
        ("5", "Well", "1"),
        ("6", "Loop", None),
    ]
    assert run(
        "location_drift",
        org_units=TREE,
        locations=("location_uuid location_name parent_uuid", *rows),
    ) == [
        ("1", "Lake-DHO", None, None, "ok"),
        ("2", "Alpha", "Lake-DHO", None, "parent_missing"),
        ("3", "Hill", "Alpha", "Alpha", "ok"),
        ("4", "Hill", "Alpha", "Alpha", "duplicate"),
        ("5", "Well", "Hill", "Lake-DHO", "wrong_parent"),
        ("6", "Loop", None, None, "not_in_tree"),
    ]


def test_name_collisions_reparent_children_to_shallowest_unit(run):
    tree = (
        *TREE,
        *units(
            ("late", "Well", 1), ("twin", "Hill", 5, "f1"), ("lost", "Hill", 6, "ring")
        )[1:],
    )
    assert run("location_name_collisions", org_units=tree) == [
        ("c2", "Hill", 2, "c1", 3, 1, False),
        ("twin", "Hill", 2, "c1", 3, 0, True),
        ("v", "Well", 3, "late", 2, 0, False),
    ]


def test_concept_links_resolve_by_normalised_name_not_synonym(run):
    rows = [
        ("Pain", None, ";YES; ache ;yes;no", "pain"),
        ("Yes", "No", None, None),
        (" yes", None, "", None),
    ]
    assert run(
        "concept_links", concepts=("concept_name synonyms answers set_members", *rows)
    ) == [
        (1, "answer", "ache", 2, None, 0),
        (1, "answer", "no", 4, None, 0),
        (1, "answer", "yes", 1, 2, 2),
        (1, "member", "pain", 1, 1, 1),
    ]


def test_term_collisions_are_reported_only_across_concepts(run):
    rows = [
        ("Ache", "pain;PAIN;ache", "Symptom"),
        ("Pain", "pain", " symptom"),
        (None, "Pain;", ""),
        ("", ";", "Drug"),
    ]
    actual = run(
        "concept_name_clashes", concepts=("concept_name synonyms concept_class", *rows)
    )
    assert actual == [("pain", 3, 1, 1, 1)]
