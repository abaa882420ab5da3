"""Reference SQL for cross-checking job and report results with DuckDB.

Each query is stored in the ``sql`` folder next to the code it checks. The SQL favours clarity over scalability
and shares no logic with that code. A ``-- uses: a, b`` directive includes other SQL files as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("plans", "streaming", "operators")
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def duckdb_sql(name: str) -> str:
    """Build a self-contained DuckDB query. The input tables must be registered under their own names."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_sql_dependencies(name: str, ctes: dict[str, str]) -> None:
    candidates = (
        files(__package__) / package / "sql" / f"{name}.sql" for package in _PACKAGES
    )
    sql_path = next((path for path in candidates if path.is_file()), None)
    if sql_path is None:
        raise KeyError(f"There is no SQL for {name}.")
    sql = sql_path.read_text(encoding="utf-8")
    for line in _USES.findall(sql):
        for dependency in line.split(", "):
            _collect_sql_dependencies(dependency, ctes)
    ctes[name] = sql
