"""Reference SQL definitions of the queries, stored in ``sql`` directories next to their implementations.

They target DuckDB, favour clarity over scalability, and read from views named after the input tables. A ``-- uses:``
header line declares dependencies on other SQL files, whose results are referenced by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Approximate and model-based queries have none."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the named query."""
    return prepend_sql_dependencies(_files()[name].read_text(encoding="utf-8"))


def prepend_sql_dependencies(sql: str) -> str:
    """Prepend the statement's direct and transitive ``-- uses:`` dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
            for name in line.split(", "):
                if name not in dependencies:
                    dependency_sql = _files()[name].read_text(encoding="utf-8")
                    collect_dependencies(dependency_sql)
                    dependencies[name] = dependency_sql

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
