"""Reference DuckDB SQL that defines the expected result of each query.

Each statement is named after its query and stored in the ``sql`` folder next to the query's code.
The statements favor clarity over speed, and the tests compare query results against them.
A ``{{name}}`` placeholder expands to the shared subquery ``name.sql`` in this folder.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def expand_subqueries(statement: str) -> str:
    """Recursively inline the shared subqueries referenced in ``statement``."""

    def load_subquery(match: re.Match[str]) -> str:
        text = (files(__name__) / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_subqueries(text)})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, statement)


def load_statements() -> dict[str, str]:
    """Load all statements with their subqueries expanded, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): expand_subqueries(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in (files("threadmill") / package / "sql").iterdir()
    }
