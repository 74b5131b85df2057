"""Load the DuckDB reference SQL that tests compare query results against. It is written for clarity, not scale.

A query's reference SQL is in ``crosscheck/NAME.sql`` next to its module. A ``-- uses: a, b`` directive includes the
named reference queries from this library as common table expressions (CTEs).
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_LIBRARY = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def crosscheck_sql(query: Callable[..., object]) -> str | None:
    """Return self-contained reference SQL for a query with its default arguments, or None if there is no SQL file."""
    path = Path(inspect.getfile(query)).parent / "crosscheck" / f"{query.__name__}.sql"
    return _load_sql_with_ctes(path) if path.exists() else None


def _load_sql_with_ctes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    ctes = []
    for name in (
        name
        for names in _USES_DIRECTIVE_PATTERN.findall(sql)
        for name in names.split(", ")
    ):
        (cte_path,) = _LIBRARY.glob(f"*/crosscheck/{name}.sql")
        ctes.append(f"{name} AS (\n{_load_sql_with_ctes(cte_path)})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n" if ctes else sql
