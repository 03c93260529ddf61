"""Numeric parsing and arithmetic that return null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept "1e3", "NaN", "3d" and tabs.
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"


def integer(text: Column) -> Column:
    """Parse ASCII digits as a bigint, returning null on invalid input or overflow.

    A sign and surrounding spaces are allowed.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double. Return null if invalid."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def scaled(value: Column, factor: int) -> Column:
    """Multiply ``value`` by ``factor``, returning null on overflow."""
    return F.try_multiply(value, F.lit(factor))


def is_positive(value: Column) -> Column:
    """Check that the value is positive and not NaN, which Spark orders above every number."""
    return (value > 0) & ~F.isnan(value)


def is_positive_finite(value: Column) -> Column:
    """Check that the value is positive and neither infinite nor NaN."""
    return (value > 0) & (value < float("inf"))
