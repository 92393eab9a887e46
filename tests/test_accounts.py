"""Test provisioning against a row-by-row Python reference and check job outputs. All people and passwords are fake."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catchwork.plans.accounts import (
    exact,
    follow_up,
    from_lists,
    fuzzy,
    onboarding,
    usernames,
)
from catchwork.plans.hierarchy.catchments import (
    run_catchment_extract,
    run_catchment_list,
)
from catchwork.sources.snapshots import UnreadableSnapshotError
from tests.brute_force import assert_valid_username_allocation, base_usernames
from tests.support import NOON, collect_sorted, read_rows, make_table

ORG_UNIT_FIELDS = ["organisationUnits", "dataViewOrganisationUnits"]


def index_by_row(rows: list[dict], key: str = "row_order") -> dict:
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def existing_usernames(folder: str) -> set[str]:
    return {user["username"] for user in read_rows(folder, "existing_users")}


def expected_request(
    first_name: str, surname: str, username: str, row: dict, ids: dict
) -> dict:
    text_fields = {
        "firstName": first_name,
        "surname": surname,
        "username": username,
        "email": row["email"],
        "phoneNumber": row["phone"],
    }
    return {
        "password": f"{first_name[0].upper()}{surname.lower()}@2025",
        **{key: value for key, value in text_fields.items() if value is not None},
        **{
            key: [{"id": value}]
            for key, value in {"userRoles": row["role_id"], **ids}.items()
            if value is not None
        },
    }


def test_allocated_usernames_are_available_unique_and_fair(
    query_rows, datasets, dataset
):
    roster = read_rows(datasets[dataset], "roster_fuzzy")
    names = {
        row["row_order"]: row["full_name"]
        for row in roster
        if (row["full_name"] or "").split()
    }
    actual = index_by_row(query_rows("allocate_usernames", dataset))
    assert_valid_username_allocation(
        {key: row["username"] for key, row in actual.items()},
        names,
        existing_usernames(datasets[dataset]),
    )
    assert all(
        row["first_choice"] == base_usernames(names[key])[0]
        for key, row in actual.items()
    )


def test_username_allocation_handles_skewed_names_and_trailing_digits(spark):
    names = ["Ada Moyo"] * 24_000 + ["Ada Moyo1", "Ada Moyo11"] * 20
    existing = {"amoyo", "adamoyo2", "adamoyo007", "adamoyo115", "adamoyo99999999"}
    roster = make_table(spark, "roster_fuzzy", "full_name", *zip(names))
    actual = usernames.unique_usernames(
        roster, make_table(spark, "existing_users", "username", *zip(existing))
    )
    assert_valid_username_allocation(
        dict(collect_sorted(actual, "row_order username")),
        dict(enumerate(names, 1)),
        existing,
    )


def test_fuzzy_plan_is_consistent_with_best_matches(query_rows, datasets, dataset):
    roster = index_by_row(read_rows(datasets[dataset], "roster_fuzzy"))
    units = read_rows(datasets[dataset], "org_units")
    parents = {unit["unit_id"]: unit["parent"] for unit in units}
    matches = index_by_row(query_rows("fuzzy_best_match", dataset))
    plan = index_by_row(query_rows("provision_users_fuzzy", dataset))
    assert plan.keys() == roster.keys()
    for key, row in roster.items():
        words = (row["full_name"] or "").split()
        match = matches[key]
        actual = plan[key]
        expected = {**dict.fromkeys(actual), "row_order": key, "score": match["score"]}
        expected["outcome"] = (
            "planned"
            if words and match["accepted"]
            else "no_match" if words else "blank_name"
        )
        if expected["outcome"] == "planned":
            ids = {
                "userGroups": row["group_id"],
                **dict.fromkeys(ORG_UNIT_FIELDS, match["unit_id"]),
            }
            assert json.loads(actual["payload"]) == expected_request(
                words[0], words[-1], actual["username"], row, ids
            )
            expected |= {
                "unit_id": match["unit_id"],
                "unit_name": match["unit_name"],
                "first_name": words[0],
                "surname": words[-1],
            }
            expected |= {
                "facility": parents[match["unit_id"]]["name"],
                "username": actual["username"],
                "payload": actual["payload"],
            }
        assert actual == expected

    planned = {
        key: row["username"] for key, row in plan.items() if row["outcome"] == "planned"
    }
    assert_valid_username_allocation(
        planned,
        {key: roster[key]["full_name"] for key in planned},
        existing_usernames(datasets[dataset]),
    )


def test_ledger_contains_created_accounts(query_rows, datasets, dataset):
    roster = index_by_row(read_rows(datasets[dataset], "roster_fuzzy"))
    first_success = {}
    for response in sorted(
        read_rows(datasets[dataset], "responses"),
        key=lambda response: response["sent_at"],
    ):
        if (response["job"], response["http_status"]) == ("user_fuzzy", 201):
            first_success.setdefault(response["source_row"], response["sent_at"])
    expected = {
        key: {
            **{
                column: roster[key][column]
                for column in ("row_order", "full_name", "phone", "email")
            },
            **{
                "facility": row["facility"],
                "username": row["username"],
                "org_unit_name": row["unit_name"],
            },
            "created_at": first_success[key],
        }
        for key, row in index_by_row(
            query_rows("provision_users_fuzzy", dataset)
        ).items()
        if row["outcome"] == "planned" and key in first_success
    }
    assert index_by_row(query_rows("created_users_ledger", dataset)) == expected


def test_exact_plan_matches_sequential_reference(query_rows, datasets, dataset):
    roster, units, groups = (
        sorted(read_rows(datasets[dataset], name), key=lambda row: row["row_order"])
        for name in ("roster_exact", "org_units", "user_groups")
    )
    taken = existing_usernames(datasets[dataset])
    expected = []
    for row in roster:
        first = (row["first_name"] or "").strip()
        last = (row["surname"] or "").strip()
        if not first or not last:
            continue
        candidates = [(first[0] + last).lower(), (first + last).lower()]
        username = next(
            (candidate for candidate in candidates if candidate not in taken),
            candidates[1] + "1",
        )
        unit_ids = [
            unit["unit_id"] for unit in units if unit["unit_name"] == row["level_5"]
        ]
        unit = unit_ids[0] if unit_ids else None
        group = next(
            (
                group["group_id"]
                for group in groups
                if group["group_name"] == row["group_name"]
            ),
            None,
        )
        ids = {
            "userGroups": group,
            **dict.fromkeys([*ORG_UNIT_FIELDS, "teiSearchOrganisationUnits"], unit),
        }
        request = expected_request(first, last, username, row, ids)
        expected.append(
            (
                row["row_order"],
                first,
                last,
                username,
                username in taken,
                unit,
                len(unit_ids),
                group,
                request,
            )
        )
        taken.add(username)
    actual = [
        {**row, "payload": json.loads(row["payload"])}
        for row in query_rows("provision_users_exact", dataset)
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_rebuilt_outbox_contains_all_outstanding_requests(
    query_rows, datasets, dataset
):
    requests = {
        (job, row[key]): (0, json.loads(row["payload"]))
        for job, query, key in [
            ("user_fuzzy", "provision_users_fuzzy", "row_order"),
            ("user_exact", "provision_users_exact", "row_order"),
            ("concept", "concept_import", "line_id"),
        ]
        for row in query_rows(query, dataset)
        if row["payload"]
    }
    units = index_by_row(read_rows(datasets[dataset], "org_units"), "unit_id")
    progress = index_by_row(
        query_rows("location_sync_resume", dataset), "location_name"
    )
    for row in query_rows("location_sync_plan", dataset):
        parent = progress[row["location_name"]]["parent_uuid"]
        request = json.loads(row["payload"]) | (
            {"parentLocation": parent} if parent else {}
        )
        requests["location", units[row["unit_id"]]["row_order"]] = row["wave"], request

    outcomes = {
        (row["job"], row["source_row"]): row
        for row in query_rows("delivery_outcomes", dataset)
    }
    expected = [
        (
            job,
            source,
            hashlib.sha256(f"{job}:{source}".encode()).hexdigest(),
            wave,
            delivery.get("attempts", 0),
            request,
        )
        for (job, source), (wave, request) in sorted(requests.items())
        if (delivery := outcomes.get((job, source), {})).get("outcome") != "created"
    ]
    actual = [
        {**row, "payload": json.loads(row["payload"])}
        for row in query_rows("request_outbox", dataset)
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_cross_roster_clashes_reports_usernames_in_both_plans(query_rows, dataset):
    def get_person_key(row: dict) -> tuple:
        return (
            row["first_name"].lower().split(),
            row["surname"].lower().split(),
            row["unit_id"],
        )

    fuzzy_by_username = index_by_row(
        [
            row
            for row in query_rows("provision_users_fuzzy", dataset)
            if row["username"]
        ],
        "username",
    )
    expected = [
        (
            row["row_order"],
            fuzzy_row["row_order"],
            row["username"],
            get_person_key(row) == get_person_key(fuzzy_row),
        )
        for row in query_rows("provision_users_exact", dataset)
        if (fuzzy_row := fuzzy_by_username.get(row["username"]))
    ]
    assert sorted(
        tuple(row.values()) for row in query_rows("cross_roster_clashes", dataset)
    ) == sorted(expected)
    assert expected or dataset == "empty"


@pytest.mark.parametrize(
    ("step", "job"),
    [
        ("allocate_usernames_capped", "provision_users_exact"),
        ("user_payload_exact", "provision_users_exact"),
        ("user_payload_fuzzy", "provision_users_fuzzy"),
        ("created_users", "created_users_ledger"),
        ("append_ledger", "created_users_ledger"),
    ],
)
def test_step_output_is_consistent_with_job_output(query_rows, step, job):
    step_rows = index_by_row(query_rows(step, "awkward"))
    job_rows = index_by_row(
        [row for row in query_rows(job, "awkward") if row["username"]]
    )
    assert step_rows and step_rows.keys() == job_rows.keys()
    assert all(row.items() <= job_rows[key].items() for key, row in step_rows.items())


@pytest.fixture
def district(spark):
    """Return the roster, org units and existing users for a small district."""
    roster = [
        ("Ada Moyo", "Riverzide"),
        ("Ben Tembo", "Rivreside"),
        (" ", "Riverside"),
        ("Bea Tembo", "RIVERSIDE"),
    ]
    units = [
        ("d", "Lake-DHO", 3, None),
        ("c", "Riverside CA", 5, {"id": "d", "name": "Alpha"}),
    ]
    return (
        make_table(
            spark,
            "roster_fuzzy",
            "district full_name org_unit_name",
            *(("Lake", *row) for row in roster),
        ),
        make_table(spark, "org_units", "unit_id unit_name unit_level parent", *units),
        make_table(spark, "existing_users", "username", ("amoyo",)),
    )


def answers(spark, *rows: tuple):
    return make_table(
        spark,
        "responses",
        "job sent_at source_row http_status body",
        *(("user_fuzzy", NOON, *row) for row in rows),
    )


def test_batch_rerun_preserves_usernames_and_ledger_update_is_idempotent(
    spark, district, output
):
    roster, units, users = district
    batch = output.folder("batch")
    ledger_output = output.folder("books")
    with pytest.raises(
        fuzzy.RejectedRowsError,
        match="'Rivreside' is closest to 'Riverside CA', with a score of 77",
    ):
        fuzzy.run_fuzzy_provisioning(
            spark, roster, units, users, batch.root, NOON, strict=True
        )
    assert not Path(batch.root).exists()

    updated_users = make_table(
        spark, "existing_users", "username", ("amoyo",), ("adamoyo",)
    )
    for snapshot in (users, updated_users):
        plan = fuzzy.run_fuzzy_provisioning(
            spark, roster, units, snapshot, batch.root, NOON
        )
        assert collect_sorted(plan.dropna(subset="username"), "username") == [
            ("adamoyo",),
            ("btembo",),
        ]
        assert collect_sorted(batch.read("outbox"), "source_row") == [(1,), (4,)]
    assert not any(
        "password" in payload
        for (payload,) in collect_sorted(batch.read("outbox"), "payload")
    )
    rejects = collect_sorted(batch.read("rejects"), "row_order reason best_match score")
    assert rejects == [
        (2, "no_match", "Riverside CA", 77),
        (3, "blank_name", "Riverside CA", 100),
    ]
    with pytest.raises(ValueError, match="own output folder"):
        fuzzy.run_fuzzy_provisioning(
            spark, roster.where("row_order > 1"), units, users, batch.root, NOON
        )
    for overrides in ({"scorer": "blocks"}, {"derive_passwords": True}):
        with pytest.raises(ValueError, match="other rows or options"):
            fuzzy.run_fuzzy_provisioning(
                spark, roster, units, users, batch.root, NOON, **overrides
            )
    assert collect_sorted(batch.read("warnings"), "username problem") == [
        ("adamoyo", "no_password"),
        ("btembo", "no_password"),
    ]

    failed_responses = [(1, 409, '{"message":"taken"}'), (4, 200, "{}")]
    assert fuzzy.run_ledger_update(
        spark, batch.root, answers(spark, *failed_responses), ledger_output.root
    ).isEmpty()
    assert not Path(ledger_output.path("ledger")).exists()
    assert collect_sorted(batch.read("failures"), "error") == [
        ("Unknown error",),
        ("taken",),
    ]
    for created in ([1], [1, 4], [1, 4]):
        ledger = fuzzy.run_ledger_update(
            spark,
            batch.root,
            answers(spark, *((row, 201, "") for row in created)),
            ledger_output.root,
        )
        assert collect_sorted(ledger, "row_order") == list(zip(created))
    assert "password" not in ledger_output.read("ledger").columns


def test_provisioning_from_stored_extracts_with_block_scorer_and_supplied_passwords(
    spark, district, output
):
    roster, units, users = district
    run_catchment_extract(spark, units, output.path("extracts"))
    roster = roster.withColumn(
        "password", F.when(F.col("row_order") == 1, "made-up-secret")
    )
    batch_path = output.path("batch")
    fuzzy.run_fuzzy_provisioning(
        spark,
        roster,
        output.path("extracts"),
        users,
        batch_path,
        NOON,
        "blocks",
        derive_passwords=True,
    )
    ledger = fuzzy.run_ledger_update(
        spark,
        batch_path,
        answers(spark, (1, 201, ""), (2, 201, "")),
        output.root,
        with_passwords=True,
    )
    assert collect_sorted(ledger, "username password") == [
        ("adamoyo", "made-up-secret"),
        ("btembo", "Btembo@2025"),
    ]


def test_truncated_user_snapshot_raises(spark, district, output, tmp_path):
    (tmp_path / "users.json").write_text('{"users":[{"id":"1","username":"amo')
    with pytest.raises(UnreadableSnapshotError):
        fuzzy.run_fuzzy_provisioning(
            spark, *district[:2], str(tmp_path / "users.json"), output.root, NOON
        )


def test_onboarding_resumes_from_last_completed_stage(
    spark, district, output, monkeypatch
):
    roster, units, users = district
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fuzzy, "plan_fuzzy_accounts", lambda *_: 1 / 0)
        onboarding.run_district_onboarding(
            spark, roster, units, users, output.root, NOON
        )

    responses = answers(spark, (1, 201, ""))
    progress = onboarding.run_district_onboarding(
        spark, roster, units.limit(0), users, output.root, NOON, responses
    )
    assert collect_sorted(progress) == [("Lake", 1, 4, 1, 1, 1, 0, 1, 1)]
    assert all(map(output.has, ["plan", "outbox", "rejects", "ledger"]))


def test_exact_provisioning_reports_failed_lookups(
    spark, district, output, tmp_path, caplog
):
    (tmp_path / "staff.csv").write_text(
        "firstName,surname,phoneNumber,Level 5,userGroupID,password\n"
        "Ada,Moyo,0001,Riverside CA,Gone,made-up-secret\n,Tembo,,,,\nBen,Tembo,,Nowhere,,\n"
    )
    _, units, users = district
    groups = make_table(spark, "user_groups", "group_id group_name", ("g", "Field"))
    plan = exact.run_exact_provisioning(
        spark, str(tmp_path / "staff.csv"), units, groups, users, output.root, NOON
    )
    assert (
        json.loads(collect_sorted(plan, "row_order payload")[0][1])["phoneNumber"]
        == "0001"
    )
    assert collect_sorted(output.read("rejects"), "surname reason") == [
        ("Tembo", "blank_name")
    ]
    assert collect_sorted(output.read("warnings"), "username problem") == [
        ("adamoyo", "unknown_group"),
        ("btembo", "no_password"),
        ("btembo", "unknown_unit"),
    ]
    assert output.read("outbox").count() == 2
    assert "1 requests have no password" in caplog.text

    responses = answers(spark, (2, 201, ""), (4, 409, "")).withColumn(
        "job", F.lit("user_exact")
    )
    follow_up.run_ledger_handout(
        spark, output.root, responses, output.root, with_passwords=True
    )
    assert collect_sorted(output.read("failures"), "full_name error") == [
        ("Ben Tembo", "Unknown error")
    ]
    assert read_csv_part_lines(output.path("handout")) == [
        "Facility,Full Name,Username,Password,Assigned Org Unit,Phone Number,Email",
        "Alpha,Ada Moyo,adamoyo,made-up-secret,Riverside CA,0001,",
    ]


def read_csv_part_lines(folder: str) -> list[str]:
    return [
        line
        for part in sorted(Path(folder).rglob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_provisioning_accepts_manually_corrected_catchment_list(
    spark, district, output, tmp_path
):
    roster, units, users = district
    run_catchment_list(spark, units, output.root)
    lines = read_csv_part_lines(output.current("catchment_lists"))
    assert lines == ["id,name,level,parent_name,parent_id", "c,Riverside CA,5,Alpha,d"]
    (tmp_path / "corrected.csv").write_text(
        f"district,{lines[0]}\nLake,{lines[1]}\nLake,x,Rivreside,5,Beta,e"
    )
    from_lists.run_list_provisioning(
        spark, roster, str(tmp_path / "corrected.csv"), users, output.path("b"), NOON
    )
    plan = output.folder("b").read("plan")
    assert collect_sorted(plan, "row_order unit_id facility")[:2] == [
        (1, "c", "Alpha"),
        (2, "x", "Beta"),
    ]


def test_reconciliation_does_not_write_passwords_to_scratch_folder(
    spark, district, output
):
    fuzzy.run_fuzzy_provisioning(
        spark, *district, output.root, NOON, derive_passwords=True
    )
    delivered, _ = fuzzy.reconcile_batch(output, answers(spark, (1, 201, "")), output)
    assert "@2025" in str(collect_sorted(output.read("outbox"))) and "@2025" not in str(
        collect_sorted(delivered)
    )
