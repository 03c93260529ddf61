"""Registry of named queries: predefined jobs and reports over a directory of source tables."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("triloom.plans", "triloom.streaming")
_SHARED_SQL = Path(__file__).parent / "sources" / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_queries: dict[str, Query] = {}


def query(query_fn: Query) -> Query:
    """Register a ``(spark, data_dir)`` function as a query under its function name."""
    _queries[query_fn.__name__] = query_fn
    return query_fn


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def get_equivalent_sql(query_fn: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query, or ``None`` if it has none.

    The SQL is read from the ``sql`` directory next to the query's module. ``{{name}}``
    placeholders expand to shared subqueries.
    """
    sql_path = (
        Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    )
    return _expand_includes(sql_path) if sql_path.exists() else None


def _expand_includes(sql_path: Path) -> str:
    sql = sql_path.read_text("utf-8")
    return _INCLUDE.sub(
        lambda match: _expand_includes(_SHARED_SQL / f"{match[1]}.sql"), sql
    )
