"""DuckDB reference queries used to validate the results of the Spark jobs.

Each package's ``sql`` folder contains one query definition per file. A definition can reference
the raw tables, as well as other definitions by file name.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL definitions in the library and in ``extra_folders``, keyed by name."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path.read_text()
        for folder in folders
        for path in folder.rglob("*.sql")
    }


def standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build a single SQL statement for a definition, with its dependencies included as CTEs."""
    cte_names: list[str] = []

    def add_with_dependencies(query_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(definitions[query_name]):
            if dependency in definitions and dependency not in cte_names:
                add_with_dependencies(dependency)
        cte_names.append(query_name)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
