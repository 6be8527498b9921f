"""Reference definitions of the job results, written in DuckDB SQL over the input tables.

Each package keeps its job definitions in its ``sql`` directory. They are written for clarity, not speed,
and share no code with the Spark jobs, so tests can compare the two implementations.

A definition may select from another by name. The directive ``-- Reads <other> as <name>.`` substitutes
``other`` for ``name`` in that definition and all of its dependencies.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> list[str]:
    return sorted(_load_sql_definitions())


def build_definition_query(name: str) -> str:
    """Build a single query for the named definition, with its dependencies as common table expressions."""
    definitions = _load_sql_definitions()
    overrides = {
        old: new
        for new, old in re.findall(
            r"^-- Reads (\w+) as (\w+)\.$", definitions[name], re.M
        )
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            f"FROM {overrides[cte_name]}"
            if cte_name in overrides
            else definitions[cte_name]
        )
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in definitions and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql.strip()

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql}\n)" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
