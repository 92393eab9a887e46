"""Tests for column expressions against hand-computed values. All names are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catchwork.functions import csv_cells, json_fields, names, nets, similarity, text


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", expression(F.col("value"))).collect()) == cases

    return assert_cases


def test_net_allocation_follows_household_size_brackets(check):
    cases = {
        None: 0,
        -1: 0,
        0: 0,
        1: 1,
        2: 1,
        3: 2,
        4: 2,
        5: 3,
        6: 3,
        7: 4,
        30: 4,
        2**63 - 1: 4,
    }
    check(nets.nets_for, cases, "bigint")


def test_splits_nets_into_bales_of_fifty_and_remainder(check):
    cases = {
        49: [0, 49],
        50: [1, 0],
        107: [2, 7],
        2**62 + 1: list(divmod(2**62 + 1, 50)),
    }
    check(lambda value: F.array(*nets.bale_columns(value).values()), cases, "bigint")


def test_extracts_facility_from_first_parentheses(check):
    unspecified = dict.fromkeys([None, "a", "a (b", "a) (b"], "Unspecified Facility")
    check(
        names.facility_of,
        {
            "a ( b\xa0) (c)": "b",
            "a (b (c) d)": "b (c",
            "a ()": "",
            "(b\nc)": "b\nc",
            **unspecified,
        },
    )


def test_display_name_drops_plain_logins_only(check):
    check(
        names.display_name,
        {
            "Moyo, Ada (amoyo)": "Ada Moyo",
            "Moyo, Ada (a.moyo)": "Ada (a.moyo) Moyo",
            "solo": "solo",
        },
    )


def test_extracts_login_from_trailing_parentheses(check):
    check(
        names.login_of,
        {
            "Moyo (x), Ada (a.moyo)": "a.moyo",
            "solo": "solo",
            "a (b) c": "a (b) c",
            "()": "",
        },
    )


def test_labels_are_truncated_and_sanitized(check):
    check(
        names.facility_label, {"A/B: C?": "A_B: C_", "": "_", "x" * 29 + " y": "x" * 29}
    )
    check(
        lambda value: names.worker_label(F.lit("Ada Moyo"), value),
        {"A/B: C?": "Ada Moyo - AB C", "": "Ada Moyo - "},
    )


def test_username_candidates_use_middle_name_only_for_three_word_names(check):
    cases = {
        "ada joy moyo": ["amoyo", "ajmoyo", "adajoymoyo"],
        "ada b c moyo": ["amoyo", "adamoyo"],
        "\tada": ["aada", "adaada"],
    }
    check(lambda value: names.username_candidates(text.words(value)), cases)


def test_fold_and_strip_handle_all_whitespace_characters(check):
    check(
        text.fold,
        {f"{space}É{space}{space}b{space}": "é b" for space in text.WHITE_SPACE},
    )
    check(text.strip, {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE})


def test_headers_are_parsed_as_strict_csv(check):
    long = "x," * 50_000
    invalid = dict.fromkeys([None, "", '"cut', '"a"b', "a\nb"], [])
    valid = {
        '\ufeff"a",b\r': ["a", "b"],
        ",": ["", ""],
        '"a""b\n",5" nail': ['a"b\n', '5" nail'],
        f'"{long}"': [long],
    }
    check(csv_cells.header_names, valid | invalid)


def test_extracts_string_fields_only_from_valid_json(check):
    # These bodies are intentionally invalid.
    invalid = [
        None,
        "",
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"}]',
        '{"a":"x"},1',
        "{'a':'x'}",
        '{"a":1}',
    ]
    cases = {' {"a":"x"}\n': "x", **dict.fromkeys(invalid)}
    check(
        lambda value: json_fields.get_json_string(
            json_fields.parse_strict_json(value), "$.a"
        ),
        cases,
    )


def test_similarity_scores_differ_on_transpositions(check):
    def compute_scores(value):
        pair = text.match_text(value), F.lit("riverside ca")
        return F.array(similarity.edit_score(*pair), similarity.block_score(*pair))

    cases = {
        "RIVERSIDE": [100, 100],
        "Riverzide": [88, 89],
        "Rivex": [80, 80],
        "Rivreside": [77, 89],
    }
    check(compute_scores, {**cases, "qqq": [0, 0], None: [0, 0]})
