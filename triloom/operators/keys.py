"""Primary and foreign key constraint checks that return their violations.

Each check groups referencing and referenced rows by key value. This avoids a join, lets any number
of constraints share one shuffle, and reduces a hot key to one row per task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.logic import first_matching_case
from triloom.operators.keyed import lookup_by_key, anti_join_grouped
from triloom.operators.rows import union_all
from triloom.operators.screening import to_quarantine_rows
from triloom.operators.skew import HotKeys, lookup_join
from triloom.sources.literals import create_literal_table

Tables = Mapping[str, DataFrame]

# A row's role in a constraint. The highest role for a key value determines the violation reason.
_KEYED, _UNKEYED, _CHILD, _PARENT = range(4)


def has_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


@dataclass(frozen=True)
class PrimaryKey:
    """Constraint requiring unique key values with no nulls in any key column."""

    table: str
    columns: Sequence[str]

    @property
    def name(self) -> str:
        return f"{self.table}({', '.join(self.columns)})"

    def violations(self, tables: Tables) -> DataFrame:
        """Return null or duplicate key values, with ``row_count`` and ``reason``."""
        return _aggregate_violations(self.uses(tables))

    def uses(self, tables: Tables) -> DataFrame:
        """Return the key value and role of each row in the table."""
        role = F.when(has_null(self.columns), _UNKEYED).otherwise(_KEYED)
        return tables[self.table].select(role.alias("_role"), *self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """Constraint requiring every fully non-null key value to exist in the parent table.

    ``parent_columns`` defaults to the child's column names.
    """

    table: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str] | None = None

    @property
    def name(self) -> str:
        return f"{self.table}({', '.join(self.columns)}) -> {self.parent}"

    def parent_values(self, tables: Tables) -> DataFrame:
        """Return the parent's key columns, renamed to match the child's."""
        parent_keys = tables[self.parent].select(*(self.parent_columns or self.columns))
        return parent_keys.toDF(*self.columns)

    def violations(self, tables: Tables) -> DataFrame:
        """Return key values missing from the parent, with ``row_count`` and ``reason``."""
        return _aggregate_violations(self.uses(tables))

    def uses(self, tables: Tables) -> DataFrame:
        """Return the key value and role of all parent rows and of child rows with non-null keys."""
        children = tables[self.table].where(~has_null(self.columns))
        return union_all(
            df.select(F.lit(role).alias("_role"), *self.columns)
            for df, role in ((children, _CHILD), (self.parent_values(tables), _PARENT))
        )


TableKey = PrimaryKey | ForeignKey


def find_violating_values(tables: Tables, keys: Sequence[TableKey]) -> DataFrame:
    """Return one row per constraint and violating value, with key columns cast to strings.

    Foreign keys that are a proper subset of their table's primary key share one table scan. Other
    keys are scanned separately, since a task would otherwise hold more values than for any one key.
    """
    part_cols = [f"part_{i}" for i in range(max(len(key.columns) for key in keys))]
    pk_columns = {
        key.table: set(key.columns) for key in keys if isinstance(key, PrimaryKey)
    }
    occurrences, references = [], defaultdict(list)
    for key_index, key in enumerate(keys):
        aliases = zip_longest(map(F.col, key.columns), part_cols, fillvalue=F.lit(None))
        key_exprs = [
            F.lit(key_index).alias("key"),
            *(col.cast("string").alias(name) for col, name in aliases),
        ]
        if isinstance(key, ForeignKey) and set(key.columns) < pk_columns.get(
            key.table, set()
        ):
            occurrences.append(
                key.parent_values(tables).select(
                    F.lit(_PARENT).alias("_role"), *key_exprs
                )
            )
            references[key.table].append(
                F.when(~has_null(key.columns), F.struct(*key_exprs))
            )
        else:
            occurrences.append(key.uses(tables).select("_role", *key_exprs))
    for table, fk_structs in references.items():
        children = tables[table].select(
            F.lit(_CHILD).alias("_role"), F.inline(F.array(*fk_structs))
        )
        occurrences.append(children.dropna(subset="key"))

    violations = _aggregate_violations(union_all(occurrences))
    key_columns = F.lit([list(key.columns) for key in keys])[F.col("key")]
    return violations.select(
        F.lit([key.name for key in keys])[F.col("key")].alias("key_name"),
        F.lit([key.table for key in keys])[F.col("key")].alias("table_name"),
        key_columns.alias("key_columns"),
        F.slice(F.array(*part_cols), 1, F.size(key_columns)).alias("key_values"),
        "row_count",
        "reason",
    )


def find_violating_rows(
    tables: Tables, keys: Sequence[TableKey], violations: DataFrame
) -> DataFrame:
    """Return the rows that violate ``keys``, each serialized as JSON.

    ``violations`` is the materialized output of ``find_violating_values``. It is usually small, in
    which case no table needs to be shuffled.
    """
    join_keys = ["key_name", "key_values"]

    def build_key_struct(key: TableKey) -> Column:
        string_values = [F.col(name).cast("string") for name in key.columns]
        return F.struct(F.lit(key.name), F.array(*string_values))

    schema = "key_name string, table_name string, reason string, record string"
    results = [create_literal_table(violations.sparkSession, [], schema)]
    for table in dict.fromkeys(key.table for key in keys):
        key_structs = F.array(
            *(build_key_struct(key) for key in keys if key.table == table)
        )
        exploded = tables[table].select("*", F.inline(key_structs).alias(*join_keys))
        invalid = lookup_join(
            exploded, violations.select(*join_keys, "reason"), join_keys
        ).drop("key_values")
        results.append(to_quarantine_rows(table, invalid, beside=["key_name"]))
    return union_all(results)


def find_orphans(
    df: DataFrame,
    tables: Tables,
    foreign_keys: Mapping[str, ForeignKey],
    *,
    hot: HotKeys,
) -> DataFrame:
    """Add a ``reason`` column naming the first violated entry in ``foreign_keys``, or null."""
    checked, conditions = df, {}
    for reason, key in foreign_keys.items():
        flag_col = f"_passes_{reason}"
        parent_keys = key.parent_values(tables).distinct()
        checked = lookup_by_key(checked, parent_keys, key.columns, flag_col, hot=hot)
        conditions[reason] = ~F.col(flag_col) & ~has_null(key.columns)
    return checked.select(*df.columns, first_matching_case(conditions).alias("reason"))


def validate_inserts(
    new_rows: DataFrame,
    tables: Tables,
    primary_key: PrimaryKey,
    foreign_keys: Mapping[str, ForeignKey],
    order_by: str,
) -> DataFrame:
    """Add the ``outcome`` each new row would have if the rows were inserted sequentially.

    In order of precedence, the outcome is ``null_key``, a name from ``foreign_keys``,
    ``duplicate_key`` or ``inserted``. ``order_by`` is a unique column defining the insertion order.
    """
    pk_columns = list(primary_key.columns)
    hot_keys = HotKeys.of(
        new_rows, pk_columns, *(fk.columns for fk in foreign_keys.values())
    )
    checked = find_orphans(new_rows, tables, foreign_keys, hot=hot_keys)
    first_valid = (
        checked.where(F.isnull("reason"))
        .groupBy(*pk_columns)
        .agg(F.min(order_by).alias("_winner"))
    )
    insertable = anti_join_grouped(first_valid, tables[primary_key.table], pk_columns)
    outcome = F.coalesce(
        F.when(has_null(pk_columns), "null_key"),
        F.col("reason"),
        F.when(F.col(order_by) == F.col("_winner"), "inserted").otherwise(
            "duplicate_key"
        ),
    )
    joined = lookup_join(
        checked, insertable, pk_columns, "left", spread_by=order_by, hot=hot_keys
    )
    return joined.select(*new_rows.columns, outcome.alias("outcome"))


def _aggregate_violations(occurrences: DataFrame) -> DataFrame:
    row_count, max_role = F.count("*"), F.max("_role")
    reason = first_matching_case(
        {
            "duplicate_key": (max_role == _KEYED) & (row_count > 1),
            "null_key": max_role == _UNKEYED,
            "missing_parent": max_role == _CHILD,
        }
    )
    grouped = occurrences.groupBy(*occurrences.drop("_role").columns)
    return grouped.agg(row_count.alias("row_count"), reason.alias("reason")).dropna(
        subset="reason"
    )
