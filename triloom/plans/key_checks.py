"""Key constraint validation: store violations and report pass or fail for each key."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.operators.keys import (
    TableKey,
    Tables,
    find_violating_rows,
    find_violating_values,
)
from triloom.sinks.warehouse import Replace, Warehouse

VIOLATING_VALUES = "key_violations"
VIOLATING_ROWS = "key_violating_rows"


class KeyAudit(NamedTuple):
    """Audit result with the stored violating ``values`` and ``bad_rows`` counts by key name."""

    values: DataFrame
    bad_rows: Mapping[str, int]

    def missing_parents(self) -> DataFrame:
        """Format single-column foreign key violations as a readable report."""
        return self.values.select(
            F.col("table_name").alias("child_table"),
            F.get("key_columns", 0).alias("child_column"),
            F.get("key_values", 0).alias("missing_value"),
            F.col("row_count").alias("child_rows"),
        )


def audit_keys(
    tables: Tables,
    keys: Sequence[TableKey],
    warehouse: Warehouse,
    *,
    keep_rows: bool = False
) -> KeyAudit:
    """Store values that violate any key constraint, plus the full rows if ``keep_rows`` is set."""
    warehouse.commit(Replace(VIOLATING_VALUES, find_violating_values(tables, keys)))
    violations_df = warehouse.table(VIOLATING_VALUES)
    violation_counts = {key.name: 0 for key in keys}
    violation_counts.update(
        violations_df.groupBy("key_name").agg(F.sum("row_count")).collect()
    )
    results = {
        name: {"passed": count == 0, "bad_rows": count}
        for name, count in violation_counts.items()
    }
    warehouse.report("keys", results)
    if keep_rows:
        violated_keys = [key for key in keys if violation_counts[key.name]]
        warehouse.commit(
            Replace(
                VIOLATING_ROWS,
                find_violating_rows(tables, violated_keys, violations_df),
            )
        )
    return KeyAudit(violations_df, violation_counts)
