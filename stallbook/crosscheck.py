"""DuckDB SQL reference implementations of the Spark jobs, over the tables in a data directory.

Each package keeps these statements in its `sql` directory, and the tests validate the Spark jobs
against them. A statement declares its dependencies in lines like `-- uses: a, b`. To run another
statement on different input, shadow its tables with CTEs and inline it below them as `${name}`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def duckdb_sql(name: str) -> str:
    """Return the named SQL statement with all its dependencies resolved."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as CTEs and expand its `${name}` placeholders."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        declared_names = " ".join(re.findall(r"^-- uses: (.+)", sql, re.MULTILINE))
        for name in re.findall(r"\w+", declared_names):
            if name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if dependencies:
        ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{duckdb_sql(match[1])})", statement
    )


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
