"""DuckDB SQL reference implementations of the queries, used for testing and not tuned for scale.

Each file in ``sql/`` holds one ``SELECT`` that may reference input tables and other files by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FILES = tuple(sorted((Path(__file__).parent / "sql").glob("*.sql")))


def build_statement(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build a runnable statement for the SQL file ``name``, with its dependencies as CTEs."""
    files = {file.stem: file for file in [*SQL_FILES, *extra_files]}
    queries, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text(encoding="utf-8")
        deps[current] = sorted(
            files.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", queries[current])
        )
        pending += [dep for dep in deps[current] if dep not in queries]
    ctes = (
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
