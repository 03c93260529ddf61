"""Helpers for combining, counting and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType

from triloom.functions.logic import column

# Lossless upcasts for each numeric type.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_count_table(
    label_col: str, sources_by_label: Mapping[str, Mapping[str, DataFrame | int]]
) -> DataFrame:
    """Build a table of row counts, computed in a single job.

    Each entry of ``sources_by_label`` becomes a row, with its key in ``label_col``. Each DataFrame
    in the entry becomes a column holding its row count; pass an integer for a precomputed count.
    Columns missing from an entry are null.
    """
    sources = [source for row in sources_by_label.values() for source in row.values()]
    dfs = list(
        dict.fromkeys(source for source in sources if isinstance(source, DataFrame))
    )
    tagged_df = union_all(
        df.selectExpr(f"{index} AS mark") for index, df in enumerate(dfs)
    )
    column_names = dict.fromkeys(
        name for row in sources_by_label.values() for name in row
    )

    def build_count_expr(source: DataFrame | int | None) -> Column:
        if isinstance(source, DataFrame):
            return F.expr(f"count_if(mark = {dfs.index(source)})")
        return F.lit(source).cast("bigint")

    row_structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(build_count_expr(row.get(name)).alias(name) for name in column_names),
        )
        for label, row in sources_by_label.items()
    ]
    return tagged_df.agg(F.array(*row_structs).alias("grid")).select(F.inline("grid"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    return build_count_table(
        "table_name", {name: {"row_count": df} for name, df in tables.items()}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name. Missing columns become null; unknown ones raise."""
    unknown_cols = [name for name in df.columns if name not in schema.names]
    if unknown_cols:
        raise ValueError(f"the table has no column {', '.join(unknown_cols)}")
    input_cols = {name: column(name) for name in df.columns}
    output_cols = [
        input_cols.get(field.name, F.lit(None)).cast(field.dataType) for field in schema
    ]
    return df.select(*output_cols).toDF(*schema.names)


def resolve_stored_fields(
    input_schema: StructType, stored_schema: StructType
) -> list[StructField]:
    """Resolve each input field to its matching stored field, or to itself if it is new.

    Spark matches names case-insensitively and would coerce a whole column to fit one value. This
    therefore rejects duplicate fields and types that cannot be safely upcast to the stored type.
    """
    stored_by_name = {field.name.lower(): field for field in stored_schema.toNullable()}
    fields = [
        stored_by_name.get(field.name.lower(), field)
        for field in input_schema.toNullable()
    ]
    if len({field.name.lower() for field in fields}) < len(fields):
        raise ValueError(f"some of {', '.join(input_schema.names)} differ only in case")
    for input_field, field in zip(input_schema, fields):
        if not _can_upcast(input_field.dataType, field.dataType):
            types = field.dataType.simpleString(), input_field.dataType.simpleString()
            raise TypeError(
                f"{field.name} holds {types[0]}, and cannot take {types[1]}"
            )
    return fields


def align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Apply the stored name casing and data type to each column found in ``stored_schema``."""
    fields = zip(df.columns, resolve_stored_fields(df.schema, stored_schema))
    return df.select(
        *(
            column(name).cast(target.dataType).alias(target.name)
            for name, target in fields
        )
    )


def _can_upcast(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return _can_upcast(source_type.elementType, target_type.elementType)
    name = source_type.simpleString()
    return source_type == NullType() or target_type.simpleString() in (
        name,
        *_WIDER_TYPES.get(name, ()),
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting predicate pushdown re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. Generator output is not inlined, so the expression is wrapped in ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect job metadata, such as feeds, to the driver. Raise if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
