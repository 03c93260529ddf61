"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from triloom.catalog import Query, get_equivalent_sql
from triloom.sources.tables import SCHEMAS, table_path

Rows = DataFrame | Iterable[Any]


def comparable(value: Any) -> Any:
    """Normalize Spark and DuckDB rows, structs and lists to a common hashable form."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows: Rows) -> Counter:
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra rows {extra[:3]}, {len(missing)} missing rows {missing[:3]}"
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that the result's columns and rows match the query's SQL run on the same tables."""
    expected = connect_duckdb(data_dir).sql(get_equivalent_sql(query))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
