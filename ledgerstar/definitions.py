"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The queries in the ``sql`` directories next to the jobs are deliberately naive and enumerate every pair and cell.
They are used only by tests, to verify job output. A query can select from another by its file name.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the named SQL file, including its dependencies as CTEs."""
    cte_bodies = {}

    def add_cte(table: str) -> None:
        body = SQL_FILES[table].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in SQL_FILES and dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[table] = body

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{body})" for table, body in cte_bodies.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
