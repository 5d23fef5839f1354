"""Independent reference implementations of the queries in DuckDB SQL.

`<query>.sql` reads the landing tables as views with the same names. It may also reference the shared steps in
`steps/`, which `build_statement` prepends as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its shared steps as CTEs."""
    query_sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    steps = _resolve_step_dependencies(query_sql, {})
    if not steps:
        return query_sql
    ctes = ",\n".join(
        f"{step_name} AS (\n{step_sql})" for step_name, step_sql in steps.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query_sql})"


def _resolve_step_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add the steps that `sql` transitively references to `resolved` in dependency order, and return it."""
    for name in re.findall(r"\b(?:FROM|JOIN|UNPIVOT) (\w+)", sql):
        path = _SQL_DIR / "steps" / f"{name}.sql"
        if name not in resolved and path.exists():
            step_sql = path.read_text(encoding="utf-8")
            _resolve_step_dependencies(step_sql, resolved)[name] = step_sql
    return resolved
