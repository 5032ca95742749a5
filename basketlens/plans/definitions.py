"""Unoptimized DuckDB reference SQL defining the expected result of each exact query.

`sql/<query>.sql` may reference the shop's tables and the shared CTEs in `sql/_terms.sql`. The
tests compare each query's output against its reference SQL.
"""

from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files("basketlens.plans") / "sql"


def get_query_sql(query: Callable) -> str | None:
    """Return a query's self-contained reference SQL, or None for approximate and ML queries."""
    sql_file = _SQL_DIR / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Wrap a SQL statement so that it can reference the shared CTEs."""
    return f"{(_SQL_DIR / '_terms.sql').read_text()}SELECT * FROM (\n{statement}\n)"
