"""Update, delete and upsert operations that return the resulting table.

Operations that track row changes record the change type in the ``_change`` column. The warehouse
returns that column to the writing job but excludes it from the table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.logic import column, first_matching_case, holds
from triloom.operators.rows import conform_to_schema, resolve_stored_fields
from triloom.operators.skew import HotKeys, Key, key_columns, lookup_join

CHANGE_COLUMN = "_change"


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to the rows matching ``condition`` and mark them ``updated``.

    The condition and all assignments are evaluated against the original row. New columns are null
    for unmatched rows. Existing columns keep their exact name and type, and values incompatible
    with that type are rejected.
    """
    update_schema = df.select(
        *(value.alias(name) for name, value in assignments.items())
    ).schema
    updated_cols = {
        field.name: F.when(condition, value.cast(field.dataType)).otherwise(
            column(field.name) if field.name in df.columns else None
        )
        for field, value in zip(
            resolve_stored_fields(update_schema, df.schema), assignments.values()
        )
    }
    return df.withColumns({**updated_cols, CHANGE_COLUMN: F.when(condition, "updated")})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows matching ``condition``. Rows where it evaluates to null are kept."""
    return df.where(~holds(condition))


def delete_entities(
    tables: Mapping[str, DataFrame], id_columns: Mapping[str, str], ids: DataFrame
) -> dict[str, DataFrame]:
    """Remove rows matching ``ids``, which must be distinct, from each table in ``id_columns``."""
    hot_keys = HotKeys((tables[name], key) for name, key in id_columns.items())
    return {
        name: lookup_join(
            tables[name], ids.toDF(key), key, "anti", hot=hot_keys
        ).select(*tables[name].columns)
        for name, key in id_columns.items()
    }


def upsert_by_key(
    target: DataFrame, source: DataFrame, key: Key, order_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``source`` into ``target`` by key, replacing entire rows, including null values.

    Both sides must have one row per key. A target row is kept if it is newer according to
    ``order_by``, with nulls sorting first. Rows are marked ``inserted``, ``updated``, ``unchanged``
    (matched and equal apart from ``order_by``) or ``kept`` (the source row is missing or older).
    """
    keys = key_columns(key)
    value_cols = [name for name in target.columns if name not in keys]
    payload = F.struct(*map(column, value_cols))
    joined = target.select(*keys, payload.alias("_old")).join(
        conform_to_schema(source, target.schema).select(*keys, payload.alias("_new")),
        keys,
        "full",
    )
    old, new = F.col("_old"), F.col("_new")
    content_cols = [name for name in value_cols if name not in order_by]
    old_version, new_version = (
        F.struct(F.lit(0), *(row[name] for name in order_by)) for row in (old, new)
    )
    old_content, new_content = (
        F.struct(*(row[name] for name in content_cols)) for row in (old, new)
    )
    change_type = first_matching_case(
        {
            "inserted": old.isNull(),
            "kept": new.isNull() | (old_version > new_version),
            "unchanged": old_content.eqNullSafe(new_content),
        },
        otherwise="updated",
    )
    merged_payload = F.when(change_type == "kept", old).otherwise(new)
    merged = joined.select(
        *keys, merged_payload.alias("_body"), change_type.alias(CHANGE_COLUMN)
    )
    return merged.select(*keys, "_body.*", CHANGE_COLUMN)


def count_changes(df: DataFrame, *change_types: str) -> dict[str, int]:
    """Count the rows for each of the given change types."""
    counts = [
        F.count_if(F.col(CHANGE_COLUMN) == change).alias(change)
        for change in change_types
    ]
    return df.agg(*counts).first().asDict()
