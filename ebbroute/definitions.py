"""DuckDB SQL reference implementations of the jobs, used as documentation and test oracles.

Each `sql/<name>.sql` file next to a job's code defines one relation with a naive query, which may
use cross joins and is meant for small datasets only. A `-- uses: a, b` line declares the other
files it depends on.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map each relation name to its SQL file, searching this package and any `extra_dirs`."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }


def build_sql_query(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for a relation, referencing the input tables by name.

    A `uses` entry of the form `x = y` overrides relation x with file y throughout the query.
    """
    files = find_sql_files(*extra_dirs)
    relations: dict[str, str] = {}

    def add_relation(relation: str, file_name: str) -> None:
        if relation not in relations:
            sql = files[file_name].read_text(encoding="utf-8")
            for entry in filter(
                None, ", ".join(_USES_PATTERN.findall(sql)).split(", ")
            ):
                dependency, _, override = entry.partition(" = ")
                add_relation(dependency, override or dependency)
            relations[relation] = sql

    add_relation(name, name)
    ctes = ",\n".join(
        f"{key} AS MATERIALIZED (\n{sql})" for key, sql in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
