"""Reference SQL that documents what the jobs compute and provides expected results for tests.

The files are in each package's ``sql`` folder and target DuckDB, using views named after the source
tables. They favour readability over performance. A ``-- needs: a, b`` line declares dependencies on
other SQL files, which the query references as tables.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Load the named SQL file as a single statement that depends only on the source tables."""
    return inline_dependencies(_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name
            for line in _DEPENDENCY_PATTERN.findall(sql)
            for name in line.split(", ")
        ):
            if name not in ctes:
                dependency_sql = _files()[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = f"{name} AS (\n{dependency_sql})"

    collect_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
