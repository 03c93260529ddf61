"""Helpers for building small DataFrames from literal values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from positional rows, with size statistics available to the planner.

    Arrow transfers the rows directly to the JVM. A plain list would go through Python workers and
    have no size estimate, so it would never be broadcast automatically.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_single_column_table(
    spark: SparkSession, source: DataFrame | Iterable[Any], schema: str
) -> DataFrame:
    """Convert literal values to a single-column DataFrame, or return a DataFrame unchanged."""
    if isinstance(source, DataFrame):
        return source
    return create_literal_table(spark, ([value] for value in source), schema)
