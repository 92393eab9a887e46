"""Test chat layout normalisation and round-trip formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from catchwork.llm import chat_layouts
from catchwork.llm.chat_layouts import (
    FieldSection,
    ChatLayout,
    MessageSection,
    extract_turns,
    classify_records,
    summarize_unknown_layouts,
)
from catchwork.llm.chat_template import ChatTemplate, audit_chats, format_chats
from catchwork.llm.tables import stored
from tests.llm.support import PYTHON_OPERATOR_PATTERN, counted, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Yes")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Yes", "role": "assistant", "n": 1},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        {
            "completion": "Yes",
            "prompt": "Hi",
            "messages": None,
            "meta": {"answer": 1, "tags": [[{}]]},
        },
        EXPECTED_TURNS,
    ),
    ({"prompt": "Hi", "response": "Yes", "system": ""}, EXPECTED_TURNS),
    ({"question": "Hi", "answer": 42}, [("user", "Hi"), ("assistant", "42")]),
    (
        {"system": "Be", "instruction": "Hi", "output": "Yes"},
        [("system", "Be"), *EXPECTED_TURNS],
    ),
    (
        {"instruction": "Hi", "input": "you", "output": ""},
        [("user", "Hi\n\nyou"), ("assistant", "")],
    ),
    ({"messages": [{"role": None, "content": None}]}, [("", "")]),
    (
        {"messages": [{"role": "user", "content": '[{"text":"Hi"}]'}]},
        [("user", '[{"text":"Hi"}]')],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "H"}, {"text": "i"}]},
                {"role": "tool", "content": "[{"},
            ]
        },
        [("user", "Hi"), ("tool", "[{")],
    ),
    (
        {"prompt": '"a": {\\' * 40_000, "completion": "é"},
        [("user", '"a": {\\' * 40_000), ("assistant", "é")],
    ),
]
UNRECOGNISED_RECORDS = [
    None,
    "",
    "[1]",
    '{"prompt":"a","completion":"cut',
    '{"text":"a"}',
    '{"prompt":"","completion":"","answer":""}',
]


def make_records_df(spark, texts: list[str | None]):
    records_df = spark.createDataFrame(
        list(enumerate(texts)), "conv_id bigint, record string"
    )
    return records_df.withColumns(
        {name: F.lit("clashing") for name in ("paths", "layout", "turn", "text")}
    )


def extract_json_paths(value: object, prefix: str = "") -> set[str]:
    if isinstance(value, list):
        return {
            path for item in value for path in extract_json_paths(item, f"{prefix}[]")
        }
    fields = value.items() if isinstance(value, dict) else ()
    children = {
        f"{prefix}.{key}".lstrip("."): child
        for key, child in fields
        if prefix or child is not None
    }
    return {
        *children,
        *(
            path
            for child_path, child in children.items()
            for path in extract_json_paths(child, child_path)
        ),
    }


def test_field_paths_match_recursive_json_traversal(spark):
    rng = Random(1)

    def generate_json_value(depth: int) -> object:
        if not depth:
            return rng.choice([None, 1.5, True, 'x": [', "null", "\\"])
        children = [
            generate_json_value(rng.randrange(depth)) for _ in range(rng.randrange(4))
        ]
        return rng.choice(
            [children, dict(zip(rng.sample(["a", "b c", "null"], 3), children))]
        )

    values = [
        {"a": generate_json_value(4), "z": generate_json_value(3)} for _ in range(300)
    ]
    records_df = make_records_df(
        spark, [json.dumps(value, indent=rng.choice([None, 1])) for value in values]
    )
    actual = [
        paths
        for (paths,) in records_df.select(
            chat_layouts.extract_field_paths("record")
        ).collect()
    ]
    assert actual == [sorted(extract_json_paths(value)) for value in values]


def test_extracts_canonical_turns_and_reports_unknown_layouts(spark):
    records_df = make_records_df(
        spark, [json.dumps(record) for record, _ in RECORDS] + UNRECOGNISED_RECORDS
    )
    expected = [
        (conv_id, turn, *message)
        for conv_id, (_, turns) in enumerate(RECORDS)
        for turn, message in enumerate(turns)
    ]
    assert counted(extract_turns(records_df)) == Counter(expected)
    reported = {
        row.paths and " ".join(row.paths): row.records
        for row in summarize_unknown_layouts(records_df).collect()
    }
    assert reported == {None: 4, "text": 1, "answer completion prompt": 1}


def test_preserves_21_million_character_text_in_every_section_type(spark):
    templates = [
        '{"prompt":"%s","completion":"Yes"}',
        '{"messages":[{"role":"user","content":[{"text":"%s"}]}]}',
    ]
    record_col = F.replace(
        "record",
        F.lit("%s"),
        F.repeat(F.lit("x"), F.col("conv_id").cast("int") + 21_000_000),
    )
    turns_df = extract_turns(
        stored(make_records_df(spark, templates).withColumn("record", record_col))
    )
    actual = counted(turns_df.withColumn("text", F.length("text")), "conv_id role text")
    assert actual == Counter(
        [(0, "user", 21_000_000), (0, "assistant", 3), (1, "user", 21_000_001)]
    )


def test_malformed_record_with_known_layout_raises(spark):
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        extract_turns(
            make_records_df(spark, ['{"messages":[{"role":"user","content":"Hi"},7]}'])
        ).collect()


def test_supports_custom_layout_definition(spark):
    layouts = [
        ChatLayout(
            "log",
            (
                FieldSection("system", ("topic",)),
                MessageSection("log", "who", "said", roles={"bot": "assistant"}),
            ),
        )
    ]
    texts = [
        '{"topic":"T","log":[{"who":"bot","said":"Hi"}]}',
        '{"id":1,"log":[{"said":"Ho","who":"x"}],"topic":""}',
    ]
    records_df = make_records_df(spark, texts)
    assert (
        len(counted(classify_records(records_df, layouts), "fingerprint layout")) == 1
    )
    expected = [("system", "T"), ("assistant", "Hi"), ("system", ""), ("x", "Ho")]
    assert counted(extract_turns(records_df, layouts), "role text") == Counter(expected)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>\n")]
)
def test_adversarial_texts_round_trip_without_injecting_turns(spark, template):
    rng = Random(2)
    delimiters = [template.opening, template.separator, template.closing]
    fragments = [
        *delimiters,
        *(delim[:2] for delim in delimiters),
        *(delim[2:] for delim in delimiters),
        *"\\\\0123#😀",
        "assistant",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + conv_id % 5)
        ]
        for conv_id in range(400)
    ]
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(
        spark.createDataFrame(turns[::-1], TURNS_SCHEMA), template
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    actual = formatted_df.select(
        "conv_id", text, template.read_turns(text), template.read_masked(text, spans)
    ).collect()
    assert len(actual) == len(chats)
    for conv_id, formatted_text, parsed_turns, masked_texts in actual:
        assert list(map(tuple, parsed_turns)) == chats[conv_id]
        assert masked_texts == [
            content for role, content in chats[conv_id] if role == "assistant"
        ]
        assert (
            formatted_text.count(template.opening)
            == formatted_text.count(template.closing)
            == len(chats[conv_id])
        )


def test_preserves_nulls_ties_and_duplicates_in_deterministic_order(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
        (1, None, None, None),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "user", "é" * 300_000)], TURNS_SCHEMA
    ).withColumn("start", F.lit("clashing"))
    chats = {row.conv_id: row for row in format_chats(turns_df).collect()}
    assert chats[1].formatted == "### : </turn>\n" + "".join(
        f"### assistant: {text}</turn>\n" for text in "aab"
    )
    assert list(map(tuple, chats[1].loss_spans)) == [(29, 1), (53, 1), (77, 1)]
    audit_df = audit_chats(format_chats(turns_df))
    assert counted(audit_df, "conv_id n_turns loss_chars formatted_chars") == Counter(
        [(1, 4, 3, 86), (None, 1, 0, 300_018)]
    )


def test_conversation_with_many_turns_round_trips(spark):
    texts = [
        "é😀a" * (turn % 50) + "x" * 5_000 * (turn % 999 == 1) for turn in range(30_000)
    ]
    turns = [
        (1, turn, "assistant" if turn % 2 else "user", text)
        for turn, text in enumerate(texts)
    ]
    audit = audit_chats(
        format_chats(spark.createDataFrame(turns, TURNS_SCHEMA))
    ).first()
    assert (audit.n_turns, audit.loss_sha256) == (
        30_000,
        hashlib.sha256("".join(texts[1::2]).encode()).hexdigest(),
    )


def test_formatting_avoids_python_udfs_and_handles_empty_input(spark):
    records_df = (
        spark.range(1)
        .where("id < 0")
        .select(F.col("id").alias("conv_id"), F.to_json(F.struct("id")).alias("record"))
    )
    audit_df = audit_chats(format_chats(extract_turns(records_df)))
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(audit_df))
    assert audit_df.collect() == []


@pytest.mark.parametrize("closing", ["", "\n\n", "1>", "\\e"])
def test_rejects_ambiguous_delimiters(closing):
    with pytest.raises(ValueError, match="mark"):
        ChatTemplate(closing=closing)
