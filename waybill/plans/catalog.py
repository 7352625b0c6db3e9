"""Discovery of queries and their reference SQL statements by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from waybill import plans

# Shared CTEs in `views/`, in dependency order: each may reference earlier ones.
_VIEWS = (
    "decoded_messages",
    "message_events",
    "log_events",
    "log_shipments",
    "log_loads",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    queries = {}
    for package in _list_query_packages():
        module = importlib.import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def all_statements() -> dict[str, str]:
    """Return the equivalent SQL statement for each query that has one, keyed by query name."""
    sql_files = _sql_files()
    return {name: load_statement(name) for name in all_queries() if name in sql_files}


def load_statement(name: str) -> str:
    """Load the named `.sql` file as a DuckDB statement, prepending the shared CTEs it uses."""
    sql = _sql_files()[name].read_text(encoding="utf-8")
    ctes: list[str] = []
    for view in reversed(_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([sql, *ctes])):
            view_sql = (files(plans) / "views" / f"{view}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{view} AS (\n{view_sql})")
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


@cache
def _sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _list_query_packages()
        for file in files(package).iterdir()
        if file.name.endswith(".sql")
    }


def _list_query_packages() -> list[str]:
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return [module.name for module in modules if module.ispkg]
