"""Merge-on-read keyed tables that support frequent small updates without a full rewrite."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from triloom.operators.keyed import get_latest_per_key
from triloom.operators.rows import union_all
from triloom.operators.skew import Key
from triloom.sinks.warehouse import Append, Replace, Warehouse, Write


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table whose ``merge`` function reduces its input to one row per key.

    Updates are appended as deltas and merged at read time, so write cost scales with the size of
    the update. Once ``max_pending`` deltas have accumulated, the next update compacts the table.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_pending: int = 16

    @classmethod
    def latest_wins(
        cls, name: str, key: Key, order_by: Key, **options: int
    ) -> "MergedTable":
        """Create an upsert table where the highest ``order_by`` wins, ignoring arrival order."""
        return cls(name, lambda df: get_latest_per_key(df, key, order_by), **options)

    def update(
        self, warehouse: Warehouse, df: DataFrame, *, one_per_key: bool = False
    ) -> Write:
        """Build an action to merge in ``df``. ``one_per_key`` skips a shuffle for unique keys."""
        delta_df = df if one_per_key else self.merge(df)
        if len(warehouse.folders(self.name)) <= self.max_pending:
            return Append(self.name, delta_df)
        return Replace(
            self.name, self.merge(union_all([warehouse.table(self.name), delta_df]))
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key."""
        df = warehouse.table(self.name)
        return df if len(warehouse.folders(self.name)) == 1 else self.merge(df)
