"""Filter, count and profile documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triloom.documents.conditions import MATCH_ALL, Condition, Field
from triloom.functions.json import json_members, json_type
from triloom.functions.logic import column
from triloom.operators.skew import lookup_join
from triloom.scratch import materialize


def find(
    documents: DataFrame,
    condition: Condition = MATCH_ALL,
    *,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Filter documents and select the requested fields. Unknown field names are ignored."""
    columns = documents.columns
    fields = [
        name for name in include or columns if name in columns and name not in exclude
    ]
    return documents.where(condition.on(documents)).select(*map(column, fields))


def count_matching(
    documents: DataFrame, conditions: Mapping[str, Condition]
) -> DataFrame:
    """Return one row with a match count per named condition, computed in a single pass."""
    counts = [
        F.count_if(cond.on(documents)).alias(name) for name, cond in conditions.items()
    ]
    return documents.agg(*counts)


def distinct_values(
    documents: DataFrame, name: str, scopes: Mapping[str, Condition]
) -> DataFrame:
    """Return a field's distinct values for each named ``scope``, computed in a single pass.

    Null counts as a distinct value. Array fields are exploded into their elements.
    """
    field = Field(name)
    scope_labels = [F.when(cond.on(documents), scope) for scope, cond in scopes.items()]
    value = field.of(documents)
    return documents.select(
        F.explode(F.array_compact(F.array(*scope_labels))).alias("scope"),
        (F.explode(value) if field.is_array_in(documents) else value).alias(name),
    ).distinct()


def profile_fields(documents: DataFrame, group_col: str) -> DataFrame:
    """Profile the top-level fields of the ``document`` variant column, grouped by ``group_col``.

    Return one row per group, ``field_name`` and ``json_type``. ``doc_count`` counts documents that
    have the field with that type, and ``absent_count`` counts those without the field. An explicit
    null counts as present.
    """
    exploded_fields = F.posexplode_outer(json_members(F.col("document")))
    counts_df = materialize(
        documents.select(
            group_col, exploded_fields.alias("index", "field_name", "value")
        )
        .groupBy(group_col, "field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("doc_count"),
            # Count each document at its first field to avoid parsing the files a second time.
            F.count_if(F.zeroifnull("index") == 0).alias("first_members"),
        )
    )
    totals_df = counts_df.groupBy(group_col).agg(
        F.sum("first_members").alias("documents")
    )
    fields_df = lookup_join(
        counts_df.dropna(subset="field_name"),
        totals_df,
        group_col,
        spread_by="field_name",
    )
    present_count = F.sum("doc_count").over(Window.partitionBy(group_col, "field_name"))
    absent_count = (F.col("documents") - present_count).alias("absent_count")
    return fields_df.select(
        group_col, "field_name", "json_type", "doc_count", absent_count
    )
