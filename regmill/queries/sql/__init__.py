"""DuckDB reference SQL used to verify query results independently.

NAME.sql corresponds to the query of that name and references the data directory's tables by name.
A `{{view}}` placeholder expands to the subquery in views/view.sql.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_query_sql(name: str) -> str:
    """Return the query as a self-contained SQL statement with its views inlined."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({render_query_sql(f'views/{match[1]}')})",
        template,
    )
