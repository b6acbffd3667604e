"""Reference implementations of the jobs, written as plain DuckDB SQL over the raw tables.

The queries favor obvious correctness over performance: they use unoptimized joins and share no code with the
jobs. Tests compare the two. Each file defines one relation and may reference the others by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def statement(name: str) -> str:
    """Return a self-contained query for the relation defined in `<name>.sql`."""
    return prepend_ctes(_load_sql_definitions()[name])


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each relation that the query depends on, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _load_sql_definitions() and name not in dependencies:
                collect_dependencies(_load_sql_definitions()[name])
                dependencies[name] = _load_sql_definitions()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if dependencies else query


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_files = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
