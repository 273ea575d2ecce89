"""Registry of the built-in queries and their reference SQL, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    analyses,
    loading,
    maintenance,
    predictions,
    quality,
    reporting,
    rules,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    reporting,
    quality,
    maintenance,
    analyses,
    streams,
    predictions,
    steps,
    rules,
)

_SQL_DIR = resources.files("tillhouse.queries") / "sql"
_SHARED_SQL_FILE = "cleaned_tables.sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a query to form a complete DuckDB statement."""
    return f"{(_SQL_DIR / _SHARED_SQL_FILE).read_text()}SELECT * FROM (\n{select_sql})"


def load_reference_sql() -> dict[str, str]:
    """Load the reference DuckDB SQL over the landing tables, for queries expressible in SQL."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text())
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name != _SHARED_SQL_FILE
    }
