"""DuckDB reference definitions of the named queries, written for readability rather than scale.

They read views named after the tables. A `-- uses: a, b` directive includes those definitions as
CTEs of the same name. `sql/shared` holds reusable subqueries, plus the deterministic parts of
queries whose generated text, model or estimate cannot be expressed in SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"
_SHARED_FOLDER_NAME = "shared"
_USES_PATTERN = re.compile(r"^\s*-- uses: (.+)$", re.MULTILINE)


def list_defined_queries() -> dict[str, str]:
    """Map each query that has a SQL definition to its module in this package."""
    files = sorted(_SQL_FOLDER.glob("*/*.sql"))
    return {
        file.stem: file.parent.name
        for file in files
        if file.parent.name != _SHARED_FOLDER_NAME
    }


def load_definition(name: str) -> str:
    """Return the full SQL statement for a query, including its dependencies."""
    return compose(_read_sql(name))


def compose(sql: str) -> str:
    """Prepend the transitive dependencies of `sql` as common table expressions."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(query: str) -> None:
        for name in (
            name.strip()
            for line in _USES_PATTERN.findall(query)
            for name in line.split(",")
        ):
            if name not in dependencies:
                resolve_dependencies(_read_sql(name))
                dependencies[name] = _read_sql(name)

    resolve_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{query})"
        for name, query in {**dependencies, "answer": sql}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM answer"


def _read_sql(name: str) -> str:
    (file,) = _SQL_FOLDER.glob(f"*/{name}.sql")
    return file.read_text(encoding="utf-8")
