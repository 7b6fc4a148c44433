"""Reference implementations of the queries in DuckDB SQL.

The statements favor clarity over speed and share no code with the Spark jobs; the tests compare
their results. `${name}` includes another file from this directory or from `parts`. The first line
of each fragment in `parts` lists the relations or columns the including statement must provide.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """Load a query's SQL and expand includes. It expects views named after the standard tables."""
    path = _SQL_DIR / f"{name}.sql"
    sql = (path if path.exists() else _SQL_DIR / "parts" / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"({load_query_sql(match[1])})", sql)
