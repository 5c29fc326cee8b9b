"""Load the reference SQL definitions stored next to the queries in each package's ``sql`` folder.

They specify each query's expected result in the DuckDB dialect and are not optimized for speed.
A file can reference another by name, as if it were a table.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

PACKAGE = Path(__file__).parent


def definition(name: str, *extra_roots: Path) -> str:
    """Build one SQL statement for ``name`` over the source tables, with dependencies as CTEs."""
    roots = (PACKAGE, *extra_roots)
    queries = {
        path.stem: path.read_text()
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
        deps[current] = [table for table in tables if table in queries]
        pending += [table for table in deps[current] if table not in deps]
    ctes = [
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
