"""DuckDB SQL equivalents of the jobs, defined over views of the input tables.

Each file in ``sql`` contains one SELECT and is named after its result. It may reference other files' results as tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    paths = [
        path
        for path in (resources.files(__package__) / "sql").iterdir()
        if path.name.endswith(".sql")
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def names() -> list[str]:
    """Return the sorted names of all SQL queries."""
    return sorted(_load_sql_files())


def resolve_query_steps(name: str) -> dict[str, str]:
    """Return the SELECT statements for the named query and its transitive dependencies, in topological order."""
    queries = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current]))
            & queries.keys()
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    return {
        step: queries[step] for step in TopologicalSorter(dependencies).static_order()
    }


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with each step as a CTE."""
    ctes = ",\n".join(
        f"{step} AS (\n{query})" for step, query in resolve_query_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
