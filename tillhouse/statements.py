"""DuckDB SQL reference implementations, used to cross-check query results.

Each query's SQL is in a file of the same name in the ``sql`` directory next to its module. The SQL
reads an extract's tables as views and may use the relations in ``sql/shared_relations.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS_PATH = Path(__file__).parent / "sql" / "shared_relations.sql"


def build_query_sql(query: Callable) -> str | None:
    """Return the complete reference SQL for a query, or None for estimates and models."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_relations(path.read_text("utf-8")) if path.exists() else None


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to a SQL statement."""
    return f"{_SHARED_RELATIONS_PATH.read_text('utf-8')}SELECT * FROM (\n{statement})"
