"""DuckDB reference queries that define each job's expected output. They are not meant to scale.

Tests compare the Spark jobs against these queries. A SQL file may select from another by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies inlined as CTEs."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    queries = {
        path.stem: path.read_text("utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }
    dependencies = {
        name: sorted(queries.keys() & _TABLE_REFERENCE_PATTERN.findall(sql))
        for name, sql in queries.items()
    }

    def build_statement(name: str) -> str:
        graph, pending = {}, [name]
        while pending:
            current = pending.pop()
            graph[current] = dependencies[current]
            pending += (dep for dep in dependencies[current] if dep not in graph)
        ctes = (
            f"{cte} AS (\n{queries[cte]})"
            for cte in TopologicalSorter(graph).static_order()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries}
