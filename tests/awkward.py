"""Small input tables in which nearly every row is an edge case.

All names, card numbers and responses are synthetic, and much of the text is deliberately malformed. Values
are drawn from small pools to produce duplicate keys, name collisions and boundary timestamps.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import timedelta
from random import Random

from catchwork.sources.exports import EXPORT_HEADERS
from tests.support import NOON

BLANKS = [None, "", " ", "\t\xa0"]
LONG_FACILITY = "A facility with a very long name"
AREAS = [
    *(
        "Area 1 (Alpha)",
        "Area 10 (Alpha)",
        "area 1 (ALPHA)",
        "Riverside ( Alpha\xa0)",
        "Hill (Zeta)",
        "Hill  (Zeta)",
    ),
    *(
        "Érable (Zeta) (Old)",
        "Lakeside",
        "Cove ()",
        "Cut (Alpha",
        "x) y (b (c) d)",
        "Two (li\nnes)",
        "Ox",
        "***",
    ),
    *(
        "Cape (NATIONAL TOTAL)",
        "North (A/B: C?)",
        "South (A*B: C\\)",
        f"East ({LONG_FACILITY} 1)",
    ),
    *(
        f"West ({LONG_FACILITY} 2)",
        "Hut \U0001f3e0 (Zeta)",
        "Upper Riverside Market " * 4,
    ),
]
TYPED_AREAS = [
    "Area 1",
    "RIVERSIDE",
    "Riverzide",
    "Rivreside",
    "Rivex",
    "qqq",
    "Zeta/Hill",
    "erable",
    "a",
    "Hill C.A.",
]
DISTRICTS = ["Lake", "Hills", "lake", "", "007", "A/B=%20 é"]
WORKERS = [
    *(
        "Moyo, Ada (amoyo)",
        "Moyo, Ada (amoyo2)",
        "Moyo, Ada (a.moyo)",
        "Tembo, Bén (bté_1)",
        "solo",
        "(only)",
    ),
    *(" C, B, A\xa0(x) (btembo)", "odd (", "a/b: [c]"),
]
HEADS = [
    "Ada Moyo",
    "ADA  MOYO",
    "Ada Mojo",
    "Adá Moyo",
    "da Moy",
    "Ben Tembo",
    "Bne Tembo",
    "a",
    "ab",
    "xyz",
    "Long\nnote " * 40,
]
FIRST_NAMES = ["Ada", "ada ", "A", "Ab", "Abc", "Ada Joy", "Éva", "Ben"]
SURNAMES = [
    "Moyo",
    "Moyo1",
    "Moyo11",
    "damoyo",
    "cd",
    "bcd",
    "d",
    "O'Neil Jr",
    "\tTembo",
]
USERNAMES = [
    "amoyo",
    "adamoyo1",
    "adamoyo3",
    "adamoyo04",
    "adamoyo12",
    "Btembo",
    "btembo",
    "solo",
    "bté_1",
    "abcd1",
    "9" * 25,
]
TERMS = [
    "Cough",
    " cough ",
    "Dry cough",
    "Dry  Coughs",
    "Yes",
    "No",
    "ab",
    "abc",
    "abcabc",
    *(f"Chest pain {n}" for n in range(12)),
]
BODIES = [
    None,
    "",
    "<html>down</html>",
    "{}",
    "[]",
    "null",
    '{"uuid":"u1"}',
    '{"uuid":"u2"} ',
    '{"uuid":""}',
    '{"uuid":7}',
    '{"uuid":null}',
    '{"uuid":"cut',
    '{"uuid":"u3"} trailing',
    '{"uuid":"u4"}]',
    '{"uuid":"u5"},{}',
    "{'uuid':'u6'}",
    '{"message":"taken"}',
    '{"message":null}',
    '{"message":""}',
    '{"error":"text"}',
    '{"error":{"message":"b\\u00e4d"}}',
    '{"response":{"errorReports":[]}}',
    '{"response":{"errorReports":[{"message":"no role"},{"message":"x"}]}}',
    '[{"uuid":"u7","message":"listed"}]',
]
MICROSECOND = timedelta(microseconds=1)


def _random_timestamp(rng: Random, half_hours: int):
    return (
        NOON
        + timedelta(minutes=30) * rng.randrange(half_hours)
        + MICROSECOND * rng.choice([0, 0, 0, 1, -1])
    )


def _random_delay(rng: Random, *hours: int) -> timedelta:
    return timedelta(hours=rng.choice(hours)) + MICROSECOND * rng.choice([0, 0, 1, -1])


def _to_csv_record(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _household(rng: Random) -> dict:
    choice = rng.choice
    return {
        "org_unit_name": choice(AREAS + AREAS[:1] * 8 + BLANKS),
        "created_by": choice(WORKERS + WORKERS[:1] * 5 + BLANKS),
        "head_name": choice(HEADS + BLANKS),
        "head_id": choice(
            [*BLANKS, "0", "0", f"c{rng.randrange(120)}", f" C{rng.randrange(120)}"]
        ),
        "household_id": choice(
            [*BLANKS, "MISSING_ID", "\U0001f3e0", "￮", *[f"H{rng.randrange(150)}"] * 25]
        ),
        "village": choice(["Kopa", " KOPA", "Ko  pa", "Unspecified", *BLANKS]),
        "members": choice([None, -3, 0, 1, 2, 3, 3, 3, 4, 4, 4, 5, 6, 7, 13, 10**12]),
        "nets_reported": choice([None, -1, 0, 1, 2, 3, 4, 90]),
        "registration_type": choice(
            ["Household", "household ", "School", " INSTITUTION", "Mop-up", *BLANKS]
        ),
    }


def _registrations(rng: Random) -> list[dict]:
    rows = []
    for _ in range(500):
        visited_at = _random_timestamp(rng, rng.choice([12, 600]))
        synced_at = visited_at + _random_delay(rng, 0, 1, 12, 72, 100)
        registered_at = rng.choice(
            [visited_at] * 8 + [None, synced_at - _random_delay(rng, 365 * 24)]
        )
        rows.append(
            {**_household(rng), "registered_at": registered_at, "synced_at": synced_at}
        )
    return rows + [
        {**row, "synced_at": _random_timestamp(rng, 900)}
        for row in rng.sample(rows, 60)
    ]


def _file_lines(rng: Random, header: list[str], make_cell) -> list[dict]:
    header_line = rng.choice(
        [_to_csv_record(header)] * 6
        + ["\ufeff" + _to_csv_record(header), '"' + _to_csv_record(header), "", None]
    )
    lines = [header_line]
    for _ in range(rng.choice([0, 8, 20])):
        record = _to_csv_record([make_cell(name) for name in header])
        lines.append(
            rng.choice(
                [record] * 8
                + [
                    "",
                    " ",
                    record + ",",
                    record + ',"cut',
                    '"a"b' + record,
                    record + "\r",
                ]
            )
        )
    return [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines)
        if text is not None
    ]


def _export_lines(rng: Random) -> list[dict]:
    column_by_header = {header: column for column, header in EXPORT_HEADERS.items()}

    def make_cell(header: str) -> object:
        column = column_by_header.get(header, "village")
        if column in ("members", "nets_reported"):
            return rng.choice(
                [
                    "",
                    "N/A",
                    "3",
                    "5",
                    " 4.00 ",
                    "-2",
                    "007",
                    "2.5",
                    "3.",
                    "five",
                    "+1",
                    "\t3",
                    "1" * 16,
                    "3\n",
                ]
            )
        if column == "household_id":
            return rng.choice(["H1", "H2", "H3", "H4", "h1", "", "null"])
        return rng.choice([_household(rng)[column]] * 5 + ["NA", " NA", 'say "hi"'])

    rows = []
    for folder_index in range(12):
        for file_name in rng.sample(
            ["a.csv", "b.csv", "c.csv.csv", "Z.csv", "d.CSV", "notes.txt"],
            rng.randint(1, 4),
        ):
            header = rng.sample(list(column_by_header), rng.choice([9, 9, 9, 8]))
            header += rng.sample(["Extra", "Created by"], folder_index % 3)
            file_metadata = {
                "folder": f"drops/é {folder_index}",
                "file_name": file_name,
                "modified_at": _random_timestamp(rng, 2),
            }
            rows += [
                {**file_metadata, **line}
                for line in _file_lines(rng, header, make_cell)
            ]
    return rows


def _org_units(rng: Random) -> list[dict]:
    units = [("top", "Country", 1, None), ("zone", "Zone", 2, "top")]
    units += [
        (f"d{n}", f"{name}-DHO", 3, "zone")
        for n, name in enumerate(DISTRICTS + DISTRICTS[:1])
    ]
    units += [
        (f"f{n}", rng.choice(["Alpha", "Zeta ", "alpha", f"Post {n}"]), 4, f"d{n % 5}")
        for n in range(12)
    ]
    units += [
        (f"c{n}", rng.choice(AREAS), 5, f"f{rng.randrange(12)}") for n in range(70)
    ]
    units += [
        (f"v{n}", f"Village {n}", rng.choice([4, 5, 6]), rng.choice(units)[0])
        for n in range(25)
    ]
    units += [
        (
            f"deep{n}",
            f"Step {n}",
            5 if n in (30, 39) else 4,
            f"deep{n - 1}" if n else "d5",
        )
        for n in range(40)
    ]
    units += [
        (f"ring{n}", f"Loop{n}-DHO", [3, 4, 5][n % 3], f"ring{(n + 1) % 19}")
        for n in range(19)
    ]
    units += [
        ("self", "Self-DHO", 5, "self"),
        ("tail", AREAS[0], 5, "ring3"),
        ("tip", "Tip", 5, "self"),
    ]
    units += [
        ("lost", "Orphan", 5, "gone"),
        ("extra", "Alpha", 4, None),
        ("inner", "Inner-DHO", 4, "f0"),
    ]
    units += [("twice", "Twice", 5, "inner")]
    name_by_id = {unit_id: name for unit_id, name, _, _ in units}
    return [
        {
            "unit_id": unit_id,
            "unit_name": name,
            "unit_level": level,
            "parent": parent_id
            and {
                "id": parent_id,
                "name": rng.choice([name_by_id.get(parent_id)] * 8 + [None, "Stale"]),
            },
        }
        for unit_id, name, level, parent_id in units
    ]


def _api_pages(rng: Random, units: list[dict]) -> list[dict]:
    choice = rng.choice

    def make_entry() -> object:
        unit = choice(units[:30])
        fields = {
            "id": choice([unit["unit_id"]] * 4 + [None, "new1", "new2", ""]),
            "uuid": "u1",
            "name": choice([unit["unit_name"]] * 3 + [None, "", "Néw \U0001f3e0"]),
            "username": "amoyo",
            "level": choice(
                [unit["unit_level"]] * 4 + [None, "5", 4.5, 5.0, True, 2**40]
            ),
            "parent": choice([unit["parent"]] * 4 + [None, "text", {"id": "moved"}]),
            "shortName": choice(["", "Short"]),
            "zeroIsSignificant": choice([True, False, None]),
            "optionSet": choice([None, {}, {"id": "o1"}]),
        }
        return choice(
            [{key: value for key, value in fields.items() if rng.random() < 0.9}] * 9
            + [None, 5, []]
        )

    pages = []
    for _ in range(80):
        envelope = choice(
            [
                "organisationUnits",
                "organisationUnits",
                "dataElements",
                "users",
                "results",
            ]
        )
        valid_body = json.dumps(
            {"pager": {}, envelope: [make_entry() for _ in range(rng.randrange(8))]}
        )
        malformed_bodies = [
            valid_body[:-2],
            valid_body + " x",
            valid_body + valid_body,
            f"[{valid_body}]",
            json.dumps({envelope: {"id": "x"}}),
            "{}",
            "",
            None,
        ]
        status = choice([200] * 8 + [None, 401])
        pages.append(
            {
                "envelope": envelope,
                "fetched_at": _random_timestamp(rng, 3),
                "http_status": status,
                "body": choice([valid_body] * 16 + malformed_bodies),
            }
        )
    return pages


def _rosters(rng: Random, units: list[dict]) -> tuple[list[dict], list[dict]]:
    choice = rng.choice

    def make_contact() -> dict:
        email = choice(
            [
                None,
                "",
                "a@example.org",
                "a b@example.org",
                "a@b@example.org",
                "@example.org",
                "a@example.org\n",
            ]
        )
        return {
            "email": email,
            "phone": choice([None, "0001"]),
            "role_id": choice(["r1", "r1", *BLANKS]),
        }

    def make_full_name() -> str:
        return f"{choice(FIRST_NAMES)}\xa0{choice(SURNAMES)}"

    fuzzy_roster = [
        {
            "district": choice(
                [*DISTRICTS, *DISTRICTS[:3] * 3, None, "Nowhere", "Loop0", "Inner"]
            ),
            "full_name": choice(
                [make_full_name()] * 6
                + ["Ada Moyo"] * 4
                + ["Ada Moyo1", "Ada", "A B C D", choice(BLANKS)]
            ),
            "org_unit_name": choice(TYPED_AREAS * 2 + AREAS + BLANKS),
            "group_id": choice([None, "g1", "gone"]),
            "submitted_at": _random_timestamp(rng, 6),
            "confirmed_unit_id": choice([None, choice(units[21:91])["unit_id"]]),
            **make_contact(),
        }
        for _ in range(220)
    ]
    exact_roster = [
        {
            "first_name": choice(FIRST_NAMES * 4 + BLANKS),
            "surname": choice(SURNAMES * 4 + BLANKS),
            "level_1": choice([None, "Country", "Country"]),
            "level_2": choice([None, None, "Zone", "Country"]),
            "level_3": choice([None, "Lake-DHO", "Hills-DHO", "Loop7-DHO"]),
            "level_4": choice([None, None, "Alpha", "Zeta ", "Step 29", AREAS[0], ""]),
            "level_5": choice(
                [*AREAS[:6], *AREAS[:2] * 3, "Step 39", "Loop7-DHO", "Nowhere", *BLANKS]
            ),
            "group_name": choice([None, "Field", "field", ""]),
            **make_contact(),
        }
        for _ in range(160)
    ]
    return fuzzy_roster + fuzzy_roster[:10], exact_roster + exact_roster[:10]


def _existing_users(rng: Random, units: list[dict]) -> list[dict]:
    unit_ids = [
        None,
        "gone",
        "top",
        "ring1",
        "ring8",
        "tail",
        "self",
        *(unit["unit_id"] for unit in units),
    ]
    return [
        {
            "user_id": f"u{index}",
            "username": username,
            "first_name": rng.choice([*FIRST_NAMES, None]),
            "surname": rng.choice(SURNAMES),
            "unit_ids": rng.choice(
                [
                    None,
                    [],
                    rng.choices(unit_ids[:7], k=4),
                    *[rng.choices(unit_ids, k=40)] * 3,
                ]
            ),
        }
        for index, username in enumerate(USERNAMES + [f"other{n}" for n in range(40)])
    ]


def _concepts(rng: Random) -> list[dict]:
    def make_term_list() -> str | None:
        return rng.choice(
            [
                None,
                None,
                None,
                ";".join(rng.choices([*TERMS, "", " ", "unknown", "Wave 5"], k=2)),
            ]
        )

    classes = ["Symptom", " symptom", "Drug", *BLANKS]
    rows = [
        {
            "concept_name": name,
            "description": rng.choice(["Dry", " Dry ", *BLANKS]),
            "concept_class": rng.choice(classes),
            "datatype": rng.choice(["N/A", "Text", None]),
            **{
                column: make_term_list()
                for column in ("synonyms", "answers", "set_members")
            },
        }
        for name in TERMS * 2 + BLANKS
    ]
    rows += [
        {"concept_name": f"Wave {n}", "set_members": f"wave {n - 1};wave {n - 3}"}
        for n in range(7)
    ]
    rows += [
        {"concept_name": f"Ring {n}", "set_members": f"ring {(n + 1) % 3};ring 3"}
        for n in range(4)
    ]
    long_name = "".join(rng.choices("abcdefgh ", k=130))
    return rows + [
        {"concept_name": long_name[:length]} for length in (55, 62, 70, 80, 95, 130)
    ]


def _concept_lines(rng: Random) -> list[dict]:
    values = {
        "Name": [*TERMS, "New, term", "Other"],
        "Class": ["Symptom", "Drug"],
        "Datatype": ["N/A", "Text"],
    }
    layouts = [
        ["Name", "Description", "Class", "Datatype"],
        ["Datatype", "Description", "Name", "Name"],
        ["Name", "Class"],
    ]

    def make_cell(header: str) -> str:
        return rng.choice([*values.get(header, ["Dry", 'A "b",\nc']), "", "\xa0"])

    return [
        {"file_name": f"{n}.csv", **line}
        for n in range(18)
        for line in _file_lines(rng, layouts[n % 3], make_cell)
    ]


def _responses(rng: Random) -> list[dict]:
    rows = []
    for response_id in range(1500):
        sent_at = _random_timestamp(rng, 8) + _random_delay(rng, 0, 3, 24, 40, 200)
        statuses = (
            [None, 500, 503, 409]
            if sent_at.hour % 5 < 2
            else [200, 201, 201, 201, 409, 499, 500, None]
        )
        rows.append(
            {
                "response_id": response_id,
                "job": rng.choice(
                    [
                        "user_fuzzy",
                        "user_fuzzy",
                        "user_exact",
                        "location",
                        "location",
                        "concept",
                        "other",
                    ]
                ),
                "source_row": rng.randrange(400),
                "sent_at": sent_at,
                "logged_at": sent_at + _random_delay(rng, 0, 500),
                "http_status": rng.choice(statuses),
                "body": rng.choice(BODIES + BODIES[6:8] * 4),
            }
        )
    return rows + rng.sample(rows, 100)


def _with_linked_concepts(
    tables: dict[str, list[dict]], rng: Random
) -> dict[str, list[dict]]:
    """Add concept files that list answers and set members, with responses for most of their lines."""
    names = ["Pain", " pain ", "Yes", "No", "Red  eye", ""]

    def make_term_list() -> str:
        return ";".join(
            rng.choices([*names, "RED EYE", "Other", "unheard of"], k=rng.randrange(5))
        )

    for file_index, header in enumerate(
        ["Answers,Set Members", "Set Members,Answers", "Answers,Synonyms"]
    ):
        lines = [
            f"Name,Description,{header}",
            *(
                f"{rng.choice(names)},,{make_term_list()},{make_term_list()}"
                for _ in range(12)
            ),
        ]
        for line_no, text in enumerate(lines):
            line_id = 10_000 + 3 * line_no - file_index
            line = {
                "line_id": line_id,
                "file_name": f"linked{file_index}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            tables["concept_lines"].append(line)
            body = rng.choice(
                [f'{{"uuid":"c{line_id}"}}'] * 6
                + ['{"uuid":"same"}', '{"uuid":""}', "{}"]
            )
            response = {
                "job": "concept",
                "http_status": rng.choice([201] * 5 + [409]),
                "body": body,
            }
            response |= {"response_id": line_id, "source_row": line_id}
            tables["responses"].append(tables["responses"][0] | response)
    return tables


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def assign_random_ids(rows: list[dict], column: str = "row_order") -> list[dict]:
        return [
            {**row, column: row_id}
            for row, row_id in zip(rows, rng.sample(range(2 * len(rows)), len(rows)))
        ]

    units = _org_units(rng)
    fuzzy_roster, exact_roster = _rosters(rng, units)
    locations = [
        {
            "location_uuid": f"l{n}" if n else "",
            "location_name": rng.choice(
                [*(unit["unit_name"] for unit in units[:40]), "Stray", "Loop1-DHO"]
            ),
            "parent_uuid": rng.choice([None, "gone", "", f"l{rng.randrange(25)}"]),
        }
        for n in range(25)
    ]
    tables = {
        "registrations": assign_random_ids(_registrations(rng)),
        "export_lines": assign_random_ids(_export_lines(rng), "line_id"),
        "org_units": assign_random_ids(units),
        "locations": assign_random_ids(locations),
        "api_pages": assign_random_ids(_api_pages(rng, units), "page_id"),
        "roster_fuzzy": assign_random_ids(fuzzy_roster),
        "roster_exact": assign_random_ids(exact_roster),
        "existing_users": _existing_users(rng, units),
        "user_groups": assign_random_ids(
            [
                {"group_id": f"g{n}", "group_name": name}
                for n, name in enumerate(["Field", "Field", "Store"])
            ]
        ),
        "concepts": assign_random_ids(_concepts(rng)),
        "concept_lines": assign_random_ids(_concept_lines(rng), "line_id"),
        "responses": _responses(rng),
    }
    return _with_linked_concepts(tables, rng)
