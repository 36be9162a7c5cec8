"""Build a runnable DuckDB statement from the ``.sql`` files next to the queries.

A file declares its dependencies in a line like ``-- uses: model_points, claim_rollup``.
"""

from __future__ import annotations

import re
from pathlib import Path


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the ``.sql`` files in this package and ``extra_dirs``, keyed by relation name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def build_duckdb_sql(name: str, *extra_dirs: Path) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies as CTEs."""
    sql_files = find_sql_files(*extra_dirs)
    definitions: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in definitions:
            return
        sql = sql_files[relation].read_text()
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        definitions[relation] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
