"""Row validation and quarantine, so invalid rows neither fail a job nor get silently dropped."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.json import to_json_record
from triloom.functions.logic import column, holds


class ValidationResult(NamedTuple):
    """All input rows, split by validity. ``rejected`` has an extra ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, condition: Column, reason: str) -> ValidationResult:
    """Accept rows where ``condition`` is true and reject the rest with ``reason``."""
    rejected_df = df.where(~holds(condition)).withColumn("reason", F.lit(reason))
    return ValidationResult(df.where(condition), rejected_df)


def to_quarantine_rows(
    table_name: str, rejected_df: DataFrame, beside: Sequence[str] = ()
) -> DataFrame:
    """Convert rejected rows to the shared quarantine schema: table name, reason and JSON record.

    Like ``reason``, the columns in ``beside`` stay top-level and are left out of the JSON.
    """
    metadata_cols = ["reason", *beside]
    record = to_json_record(
        *(column(name) for name in rejected_df.columns if name not in metadata_cols)
    )
    return rejected_df.select(
        F.lit(table_name).alias("table_name"), *metadata_cols, record.alias("record")
    )


def is_header_row(first_column: str) -> Column:
    """Detect a CSV header loaded as data, where the first column's value equals its name."""
    return column(first_column).eqNullSafe(first_column)
