"""Reference SQL that defines the expected contents of each table and report.

The ``sql`` directories next to the code hold one DuckDB query per result. The queries favour readability over
scalability, so they serve as both documentation and an independent check of the Spark code. A
``-- uses: a, b`` line declares a query's dependencies on other statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for the named result."""
    return name in _read_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for the named result. It expects views named after the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
