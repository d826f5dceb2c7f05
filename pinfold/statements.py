"""Reference SQL statements that define each job's expected output, runnable in DuckDB.

Each ``sql/NAME.sql`` next to a job's module is a single query over the input tables. It can reference
another statement as a table by listing it in a leading ``-- uses:`` comment. The statements prioritize
clarity and correctness over performance, and the tests validate the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = []
    for line in USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            dependencies += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL statement."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = [
        f"{dependency} AS MATERIALIZED (\n{_load_sql_files()[dependency]})"
        for dependency in _resolve_dependencies(name)
    ]
    if not ctes:
        return _load_sql_files()[name]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_load_sql_files()[name]})"
