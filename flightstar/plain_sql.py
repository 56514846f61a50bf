"""Reference implementations of the jobs in DuckDB SQL over the input tables.

Each package keeps its statements in a `sql` directory. They are not optimised for scale, so they are short enough to
serve as a specification, and the tests validate the Spark jobs against them. A `-- uses: a, b` line declares a
statement's dependencies; `a = c` substitutes statement `c` for `a` throughout the dependency tree.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including job queries and their shared dependencies."""
    return set(_load_statements())


def load_sql(name: str) -> str:
    """Return the named statement as executable SQL with its dependencies resolved."""
    return prepend_ctes(_load_statements()[name])


def prepend_ctes(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in _collect_dependencies(statement, {}).items()
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{statement})"])
        + "\nSELECT * FROM result"
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _collect_dependencies(statement: str, resolved: dict[str, str]) -> dict[str, str]:
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    for dependency in uses_match[1].split(", ") if uses_match else []:
        name, _, override = dependency.partition(" = ")
        if name not in resolved:
            body = _load_statements()[override or name]
            _collect_dependencies(body, resolved)
            resolved[name] = body
    return resolved
