"""Reference queries that define each job's expected output in plain DuckDB SQL over the input tables.

The `.sql` files next to the jobs are written for clarity rather than scale; the tests compare each
job with its reference query. A query can select from other queries by name, and can use the `{WS}`
placeholder inside a regex character class to match Unicode whitespace.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

from docgrid.functions.text import WHITE_SPACE_CLASS


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").replace(
            "{WS}", WHITE_SPACE_CLASS
        )
        for package in ("docgrid.plans", "docgrid.streaming")
        for file in (files(package) / "sql").iterdir()
    }


def list_definition_names() -> set[str]:
    return set(_load_sql_statements())


def get_sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    statements = _load_sql_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", statements[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
