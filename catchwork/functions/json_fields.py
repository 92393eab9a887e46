"""Extract fields from JSON bodies that may be truncated, empty or malformed.

A *document* is JSON text in which every string is prefixed with a marker. `from_json` parses it one level at a time,
and the marker distinguishes strings from numbers or objects with the same text. Duplicate keys take the last value.

Bodies, strings and numbers may have any length. The only limits are on key length (50,000 characters) and nesting
depth (1,000), as Spark has no option to raise those two parser limits.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Without these options, `from_json` returns null for a string of 20 million characters or a number of 1,000 digits.
UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))

_STRING_MARKER = "_"
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_LENGTH_OPTIONS,
}


def parse_strict_json(body: Column | str) -> Column:
    """Parse the body into a document, returning null unless it is exactly one valid JSON value.

    Spark ignores trailing content after the first value. To detect it, the body is wrapped in an array with its
    own hash as a sentinel, and is accepted only if the sentinel is parsed as the second element.
    """
    sentinel = F.xxhash64(body).cast("string")
    marked_body = F.regexp_replace(
        body, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1'
    )
    parsed = F.from_json(
        F.concat(F.lit("["), marked_body, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(
        F.get(F.filter(F.array(parsed), lambda items: F.get(items, 1) == sentinel), 0),
        0,
    )


def _parse_container(
    document: Column | str, opening_bracket: str, schema: str
) -> Column:
    """Parse a JSON object or array. Other types are filtered out first because the parser is slow to reject them."""
    candidates = F.filter(
        F.array(document), lambda text: text.startswith(opening_bracket)
    )
    return F.from_json(F.get(candidates, 0), schema, _STRICT_JSON_OPTIONS)


def is_object(document: Column | str) -> Column:
    """Return true if the document is a JSON object; false for null."""
    return F.coalesce(F.startswith(document, F.lit("{")), F.lit(False))


def get_array_items(document: Column | str, key: Column | str) -> Column:
    """Return the documents in the array at `key`, which may vary by row, or null if there is no such array."""
    entries = F.map_entries(_parse_container(document, "{", "map<string, string>"))
    matches = F.filter(
        entries, lambda entry: entry["key"] == F.concat(F.lit(_STRING_MARKER), key)
    )
    return _parse_container(
        F.try_element_at(matches, F.lit(-1))["value"], "[", "array<string>"
    )


def _extract_at_path(
    document: Column | str, path: str, convert: Callable[[Column], Column]
) -> Column:
    for key, index in re.findall(r"\.(\w+)|\[(\d+)\]", path):
        if key:
            document = _parse_container(document, "{", f"{_STRING_MARKER}{key} string")[
                _STRING_MARKER + key
            ]
        else:
            document = F.get(
                _parse_container(document, "[", "array<string>"), int(index)
            )
    return F.get(F.transform(F.array(document), convert), 0)


def _decode_marked_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def get_json_text(document: Column | str, path: str) -> Column:
    """Return the value at a path such as '$.errors[0].message' as text, or null if it is missing or a JSON null."""
    marked_string_pattern = f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}'
    return _extract_at_path(
        document,
        path,
        lambda value: F.coalesce(
            _decode_marked_string(value),
            F.regexp_replace(value, marked_string_pattern, '"$1'),
        ),
    )


def get_json_string(document: Column | str, path: str) -> Column:
    """Return the value at `path` if it is a JSON string, otherwise null."""
    return _extract_at_path(document, path, _decode_marked_string)


def get_json_integer(document: Column | str, path: str) -> Column:
    """Return the value at `path` if it is a JSON integer that fits in 32 bits, otherwise null."""
    return _extract_at_path(document, path, lambda value: value.try_cast("int"))


def get_json_boolean(document: Column | str, path: str) -> Column:
    """Return the value at `path` if it is a JSON boolean, otherwise null."""
    return _extract_at_path(
        document,
        path,
        lambda value: F.when(value.isin("true", "false"), value == "true"),
    )
