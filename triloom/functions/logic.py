"""Helpers for column references and conditional expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first case whose condition is true, defaulting to ``otherwise``."""
    case_exprs = [F.when(condition, F.lit(name)) for name, condition in cases.items()]
    return F.coalesce(*case_exprs, F.lit(otherwise).cast("string"))
