"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check results in tests.

Each statement is named after its query and stored in the adjacent `sql` folder. It can reference
another statement by name, as if it were a table, and can use the placeholders `$white_space` (the
characters to trim) and `$gap` (a regex matching a run of those characters).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

from catchwork.functions.text import WHITE_SPACE

_CONSTANTS = {"white_space": f"'{WHITE_SPACE}'", "gap": r"'[\t-\r\x{85}\p{Z}]+'"}


@cache
def _texts() -> dict[str, str]:
    sql_files = Path(__file__).parent.rglob("*.sql")
    return {
        path.stem: Template(path.read_text(encoding="utf-8")).safe_substitute(
            _CONSTANTS
        )
        for path in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    references = [
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN) (\w+)", _texts()[name])
        if ref in _texts()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for ref in references
                    for dependency in _resolve_dependencies(ref)
                ),
                name,
            ]
        )
    )


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _texts()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
