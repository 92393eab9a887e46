"""Format canonical turns as training text with a loss mask and parse it back, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.text import or_empty
from catchwork.llm.expressions import let

LOSS_ROLE = "assistant"

_BLOCK_CHARACTERS = 2048


def _escape_controls(text: Column, controls: Sequence[str]) -> Column:
    """Replace each control string with a backslash and its index. The first control must be the backslash itself."""
    for index, control in enumerate(controls):
        text = F.replace(text, F.lit(control), F.lit(f"\\{index}"))
    return text


def _unescape_controls(text: Column, controls: Sequence[str]) -> Column:
    for index, control in reversed(list(enumerate(controls))):
        text = F.replace(text, F.lit(f"\\{index}"), F.lit(control))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `separator`, text and `closing`.

    These delimiters, stripped of surrounding whitespace, are escaped wherever they would be ambiguous. This prevents
    message text from injecting a turn and makes formatting reversible.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"

    def __post_init__(self):
        _, opening, *terminators = self._role_controls
        if any(
            not delimiter or re.search(r"^\d|\\", delimiter)
            for delimiter in (opening, *terminators)
        ):
            raise ValueError(
                "A mark must not be empty, start with a digit or hold a backslash"
            )
        if any(
            delimiter.endswith(delimiter[:size])
            for delimiter in terminators
            for size in range(1, len(delimiter))
        ):
            raise ValueError(
                "A mark that ends a role or text must not end as it starts"
            )

    @property
    def _role_controls(self) -> list[str]:
        return [
            "\\",
            *(
                delimiter.strip() or delimiter
                for delimiter in (self.opening, self.closing, self.separator)
            ),
        ]

    @property
    def _text_controls(self) -> list[str]:
        return self._role_controls[:-1]

    def header(self, role: Column) -> Column:
        """Return the turn prefix: the opening delimiter, escaped role and separator."""
        return F.concat(
            F.lit(self.opening),
            _escape_controls(role, self._role_controls),
            F.lit(self.separator),
        )

    def body(self, text: Column) -> Column:
        """Return the turn text with control strings escaped."""
        return _escape_controls(text, self._text_controls)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.separator, 1)
            text = F.substr(turn, F.length(role) + len(self.separator) + 1)
            role = _unescape_controls(role, self._role_controls)
            text = _unescape_controls(text, self._text_controls)
            return F.struct(role.alias("role"), text.alias("text"))

        rendered = F.array_remove(F.split(formatted, re.escape(self.closing)), "")
        return F.transform(
            F.transform(
                rendered, lambda turn: F.substr(turn, F.lit(len(self.opening) + 1))
            ),
            parse_turn,
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""

        def extract_span(blocks: Column, span: Column) -> Column:
            first_block, n_blocks = (
                F.floor(span[name] / _BLOCK_CHARACTERS).cast("int")
                for name in ("start", "length")
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, n_blocks + 2), ""
            )
            text = F.substr(
                block_text, span["start"] % _BLOCK_CHARACTERS + 1, span["length"]
            )
            return _unescape_controls(text, self._text_controls)

        # Seeking to a code point scans from the start of the string, so look up spans in fixed-size blocks.
        text_blocks = F.regexp_extract_all(
            formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0
        )
        return let(
            text_blocks,
            lambda blocks: F.transform(
                loss_spans, lambda span: extract_span(blocks, span)
            ),
        )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the rendered turn as `written`, with its body's `text_start` and `text_length`, without a shuffle.

    A null role or text is treated as ''. Works for conversations of any size.
    """
    header = template.header(or_empty("role"))
    body = template.body(or_empty("text"))
    rendered = F.concat(header, body, F.lit(template.closing))
    return turns.withColumns(
        {
            "written": rendered,
            "text_start": F.length(header),
            "text_length": F.length(body),
        }
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan, doubling the stride at each step."""

    def add_shifted(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, add_shifted
        )

    return let(values.cast("array<int>"), scan)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate rows of `turn`, `role` and `text` into `formatted` text and `loss_spans` for each `conv_id`.

    A span holds the zero-based `start` and the `length`, in code points, of one escaped assistant text. A null role or
    text is treated as ''. Rows with duplicate or null turn numbers are all kept, ordered by turn (nulls first), role
    and text. Rows with a null `conv_id` form one conversation. Each conversation is collected once into a single
    value; use `format_turns` if it would not fit in a task's memory.
    """
    message = F.struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("text")
    )

    def render_turn(turn: Column) -> Column:
        header = template.header(turn["role"])
        body = template.body(turn["text"])
        return F.struct(
            header.alias("header"),
            body.alias("body"),
            (turn["role"] == LOSS_ROLE).alias("is_learned"),
        )

    def build_loss_span(turn: Column, end: Column) -> Column:
        length = F.length(turn["body"])
        start = end - len(template.closing) - length
        return F.when(
            turn["is_learned"], F.struct(start.alias("start"), length.alias("length"))
        )

    chats = turns.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(message)), render_turn).alias("turns")
    )
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(turn["header"], turn["body"], F.lit(template.closing)),
    )
    spans = F.zip_with(
        "turns", _prefix_sums(F.transform("written", F.length)), build_loss_span
    )
    return chats.withColumn("written", rendered).select(
        "conv_id",
        F.array_join("written", "").alias("formatted"),
        F.array_compact(spans).alias("loss_spans"),
    )


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted chats and return sizes and digests of their turns and loss text for source reconciliation."""
    turns = template.read_turns(F.col("formatted"))
    loss_texts = template.read_masked(F.col("formatted"), F.col("loss_spans"))
    parsed = chats.select(
        "conv_id",
        "formatted",
        turns.alias("turns"),
        F.array_join(loss_texts, "").alias("masked"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
