"""Reference SQL for the jobs with exact results, used to cross-check them on a second engine.

Each query is named after its job and stored in the adjacent `sql` directory. The queries target
DuckDB in a UTC session, with the input tables registered as views, and favor clarity over speed.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
JOB_SQL_DIRS = (PACKAGE_DIR / "plans" / "sql", PACKAGE_DIR / "streaming" / "sql")
SHARED_SQL_DIR = PACKAGE_DIR / "plans" / "sql" / "shared"


def load_statements() -> dict[str, str]:
    """Return self-contained SQL statements keyed by job name."""
    files = [file for sql_dir in JOB_SQL_DIRS for file in sorted(sql_dir.glob("*.sql"))]
    return {file.stem: with_shared_relations(file.read_text("utf-8")) for file in files}


def with_shared_relations(statement: str) -> str:
    """Prepend CTEs for the shared relations `statement` references, directly or transitively."""
    shared_ctes = {
        file.stem: file.read_text("utf-8") for file in SHARED_SQL_DIR.glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS (\n{sql.rstrip()}\n)" for name, sql in required_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement.rstrip()}\n)"
