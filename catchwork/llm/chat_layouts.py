"""Normalise chat records with different layouts to canonical turns, using only built-in Spark functions.

Nested field paths, such as `messages[].role`, are extracted from each JSON record. The record's fingerprint is a hash
of the paths used by any layout, so field order and extra metadata do not affect it. The fingerprint selects a
declarative `ChatLayout`, which maps the record's fields to roles and texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.json_fields import UNLIMITED_LENGTH_OPTIONS
from catchwork.functions.text import or_empty
from catchwork.llm.expressions import let

# Matches a bracket or a string. For an object key, the match includes the colon and any null value after it.
_JSON_TOKEN_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*+:(?:\s*+null)?)?|[{}\[\]]'


@dataclass(frozen=True)
class FieldSection:
    """Maps top-level fields to one turn, joining the non-empty values with a blank line."""

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def schema(self) -> str:
        return ", ".join(f"`{name}` string" for name in self.required + self.optional)

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(record[name], F.lit(""))
                for name in self.required + self.optional
            ),
        )
        return F.filter(
            F.array(_turn(F.lit(self.role), text)),
            lambda turn: (turn["text"] != "") | bool(self.required),
        )


@dataclass(frozen=True)
class MessageSection:
    """Maps each object in array `name` to a turn. If `part` is set, text may be an array of objects with that field."""

    name: str
    role: str
    text: str
    part: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)
    optional = ()

    @property
    def required(self) -> tuple[str, ...]:
        paths = f"{self.name}[].{self.role}", f"{self.name}[].{self.text}"
        return (*paths, f"{paths[1]}[].{self.part}") if self.part else paths

    def schema(self) -> str:
        return (
            f"`{self.name}` array<struct<`{self.role}`: string, `{self.text}`: string>>"
        )

    def turns(self, record: Column) -> Column:
        return F.transform(
            record[self.name],
            lambda message: self._turn(message[self.role], message[self.text]),
        )

    def _turn(self, role: Column, text: Column) -> Column:
        if self.part:
            parts_json = F.when(text.startswith("[{"), text)
            parts = F.from_json(
                parts_json,
                f"array<struct<`{self.part}`: string>>",
                UNLIMITED_LENGTH_OPTIONS,
            )[self.part]
            text = F.when(
                F.exists(parts, F.isnotnull), F.array_join(parts, "")
            ).otherwise(text)
        return _turn(
            F.coalesce(
                *(
                    F.when(role == alias, canonical)
                    for alias, canonical in self.roles.items()
                ),
                role,
            ),
            text,
        )


@dataclass(frozen=True)
class ChatLayout:
    """A named record layout that concatenates the turns of its sections in order."""

    name: str
    sections: tuple[FieldSection | MessageSection, ...]

    def path_sets(self) -> Iterator[list[str]]:
        """Yield the layout's sorted field paths for each combination of optional fields."""
        required = [path for section in self.sections for path in section.required]
        optional = [path for section in self.sections for path in section.optional]
        for subset in chain.from_iterable(
            combinations(optional, count) for count in range(len(optional) + 1)
        ):
            yield sorted([*required, *subset])

    def turns(self, record: Column) -> Column:
        """Parse a JSON record with this layout into an array of (`role`, `text`) structs."""
        schema = ", ".join(section.schema() for section in self.sections)
        parsed = F.from_json(
            record, schema, {**UNLIMITED_LENGTH_OPTIONS, "mode": "FAILFAST"}
        )
        return let(
            parsed,
            lambda fields: F.concat(
                *(section.turns(fields) for section in self.sections)
            ),
        )


_SYSTEM_SECTION = FieldSection("system", optional=("system", "system_prompt"))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    ChatLayout(
        "messages", (_SYSTEM_SECTION, MessageSection("messages", "role", "content"))
    ),
    ChatLayout(
        "message_parts",
        (_SYSTEM_SECTION, MessageSection("messages", "role", "content", part="text")),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_SECTION,
            MessageSection("conversations", "from", "value", roles=_ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_SECTION,
            FieldSection("user", ("instruction",), ("input",)),
            FieldSection("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "context",
        (
            _SYSTEM_SECTION,
            FieldSection("user", ("instruction",), ("context",)),
            FieldSection("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "completion",
        (
            _SYSTEM_SECTION,
            FieldSection("user", ("prompt",)),
            FieldSection("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "response",
        (
            _SYSTEM_SECTION,
            FieldSection("user", ("prompt",)),
            FieldSection("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "answer",
        (
            _SYSTEM_SECTION,
            FieldSection("user", ("question",), ("context",)),
            FieldSection("assistant", ("answer",)),
        ),
    ),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


def extract_field_paths(record: Column | str) -> Column:
    """Return a JSON object's sorted field paths, excluding null top-level fields, or null for a non-object."""

    def make_state(stack: Column, current_path: Column, paths: Column) -> Column:
        return F.struct(
            stack.alias("enclosing"), current_path.alias("here"), paths.alias("paths")
        )

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["enclosing"]
        current_path = state["here"]
        paths = state["paths"]
        parent_path = F.get(stack, 0)
        pushed_stack = F.concat(F.array(current_path), stack)
        field_path = F.concat_ws(".", parent_path, F.regexp_extract(token, '"(.*)"', 1))
        return (
            F.when(token == "{", make_state(pushed_stack, current_path, paths))
            .when(
                token == "[",
                make_state(pushed_stack, F.concat(current_path, F.lit("[]")), paths),
            )
            .when(
                token.isin("}", "]"),
                make_state(F.slice(stack, 2, F.size(stack)), parent_path, paths),
            )
            .when(
                token.endswith('"') | token.endswith("null") & parent_path.isNull(),
                state,
            )
            .otherwise(
                make_state(stack, field_path, F.array_union(paths, F.array(field_path)))
            )
        )

    empty_array = F.array().cast("array<string>")
    initial = make_state(empty_array, F.lit(None).cast("string"), empty_array)
    paths = F.aggregate(
        F.regexp_extract_all(record, F.lit(_JSON_TOKEN_PATTERN), 0),
        initial,
        consume_token,
    )["paths"]
    return F.when(F.isnotnull(F.json_object_keys(record)), F.sort_array(paths))


def classify_records(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add `paths`, `fingerprint` and `layout` columns based on the JSON `record` column.

    The layout is null if the record is null, is not a JSON object, matches no layout or mixes fields of two layouts.
    """
    path_sets = {
        tuple(paths): layout.name
        for layout in reversed(layouts)
        for paths in layout.path_sets()
    }
    known_paths = F.lit(sorted(set(chain.from_iterable(path_sets))))
    layout_map = F.create_map(
        *chain.from_iterable(
            (F.xxhash64(F.lit([*p])), F.lit(n)) for p, n in path_sets.items()
        )
    )
    return (
        records.withColumn("paths", extract_field_paths("record"))
        .withColumn("fingerprint", F.xxhash64(F.array_intersect(known_paths, "paths")))
        .withColumn("layout", F.try_element_at(layout_map, F.col("fingerprint")))
    )


def extract_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Explode rows of `conv_id` and JSON `record` into `conv_id`, `turn`, `role` and `text`, without a shuffle.

    A null role or text becomes '', and text length is unlimited. Records with an unknown layout produce no turns;
    `summarize_unknown_layouts` reports them. A record that matches a layout's fields but not its types raises an error.
    For a table with typed columns, build the record with `to_json(struct(...))`.
    """
    turns = reduce(
        lambda acc, layout: acc.when(
            F.col("layout") == layout.name, layout.turns(F.col("record"))
        ),
        layouts,
        F,
    )
    classified = classify_records(records.select("conv_id", "record"), layouts)
    return classified.select(
        "conv_id", F.posexplode(turns).alias("turn", "said")
    ).select("conv_id", "turn", "said.*")


def summarize_unknown_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return the `records` count and an example `conv_id` for each set of `paths` that matches no layout."""
    unmatched = classify_records(records, layouts).where(F.isnull("layout"))
    return unmatched.groupBy("paths").agg(
        F.count("*").alias("records"), F.min("conv_id").alias("conv_id")
    )
