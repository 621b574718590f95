"""Reference SQL for the queries, in DuckDB's dialect.

Each statement is stored next to its query as ``NAME.sql``. It documents the expected result, and
tests validate the query against it. It may read the input tables and the shared views in this folder.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

# Order matters: a view may depend only on views listed after it.
_SHARED_VIEWS = (
    "first_figures",
    "latest_figures",
    "valid_records",
    "parsed_records",
    "yearly_growth",
    "yearly_tickets",
    "volume_indexes",
    "full_year_changes",
)


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL as a self-contained ``SELECT``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(sql: str) -> str:
    """Prepend a CTE for each shared view that the statement references."""
    for view in _SHARED_VIEWS:
        if view in sql:
            definition = (
                Path(__file__).with_name(f"{view}.sql").read_text(encoding="utf-8")
            )
            sql = f"WITH {view} AS (\n{definition})\nSELECT * FROM (\n{sql})\n"
    return sql
