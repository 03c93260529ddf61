"""Filter conditions for document collections.

Conditions are defined independently of a collection and resolved against its schema: a field
missing from the schema is treated as null, and an array matches if any element does.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from triloom.functions.logic import column, holds


@dataclass(frozen=True)
class Condition:
    """A predicate composable with ``&``, ``|`` and ``~``. ``on(df)`` resolves it to a Column.

    ``equalities`` holds the field values from equality predicates, which an upsert inserts.
    """

    on: Callable[[DataFrame], Column]
    equalities: Mapping[str, Any] = field(default_factory=dict)

    def __and__(self, other: "Condition") -> "Condition":
        equalities = {**self.equalities, **other.equalities}
        return Condition(
            lambda documents: self.on(documents) & other.on(documents), equalities
        )

    def __or__(self, other: "Condition") -> "Condition":
        return Condition(lambda documents: self.on(documents) | other.on(documents))

    def __invert__(self) -> "Condition":
        return Condition(lambda documents: ~holds(self.on(documents)))


MATCH_ALL = Condition(lambda _: F.lit(True))


@dataclass(frozen=True)
class Field:
    """A reference to a top-level field by exact name, used to build conditions."""

    name: str

    def equals(self, value: Any) -> Condition:
        """Match if the field equals ``value``. ``None`` matches a null or missing field."""
        return Condition(self.is_in([value]).on, {self.name: value})

    def is_in(self, values: Iterable[Any]) -> Condition:
        """Match if the field equals any of ``values``."""
        values = list(values)
        non_null_values = [value for value in values if value is not None]

        def matches_any_value(documents: DataFrame) -> Column:
            if self.is_array_in(documents):
                return F.arrays_overlap(self.of(documents), F.lit(non_null_values))
            return self.of(documents).isin(non_null_values)

        in_values = Condition(matches_any_value)
        if None not in values:
            return in_values
        is_null = Condition(lambda documents: self.of(documents).isNull())
        return in_values | is_null | self._matches(lambda value: value.isNull())

    def is_not_in(self, values: Iterable[Any]) -> Condition:
        """Negate ``is_in``. Empty arrays match, as do nulls unless ``values`` contains ``None``."""
        return ~self.is_in(values)

    def holds_all(self, values: Iterable[Any]) -> Condition:
        """Match if the field contains all of ``values``. An empty list matches nothing."""
        conditions = [self.is_in([value]) for value in values]
        return reduce(and_, conditions) if conditions else ~MATCH_ALL

    def between(self, lower_bound: Any, upper_bound: Any) -> Condition:
        """Match if the field is between ``lower_bound`` and ``upper_bound``, inclusive."""
        return self._matches(lambda value: value.between(lower_bound, upper_bound))

    def __lt__(self, bound: Any) -> Condition:
        return self._matches(lambda value: value < bound)

    def __le__(self, bound: Any) -> Condition:
        return self._matches(lambda value: value <= bound)

    def __gt__(self, bound: Any) -> Condition:
        return self._matches(lambda value: value > bound)

    def __ge__(self, bound: Any) -> Condition:
        return self._matches(lambda value: value >= bound)

    def of(self, documents: DataFrame) -> Column:
        """Return the field's column, or a null literal if it is not in the schema."""
        return column(self.name) if self.name in documents.columns else F.lit(None)

    def is_array_in(self, documents: DataFrame) -> bool:
        has_field = self.name in documents.columns
        return has_field and isinstance(documents.schema[self.name].dataType, ArrayType)

    def _matches(self, predicate: Callable[[Column], Column]) -> Condition:
        def resolve(documents: DataFrame) -> Column:
            value = self.of(documents)
            return (
                F.exists(value, predicate)
                if self.is_array_in(documents)
                else predicate(value)
            )

        return Condition(resolve)
