"""Basic profiling of loaded tables: row counts, previews and column cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.json import to_json_record
from triloom.operators.keys import Tables
from triloom.operators.rows import row_counts, union_all
from triloom.operators.sketches import profile_columns
from triloom.plans.app_store.model import store_tables
from triloom.plans.college.model import read_imported_tables
from triloom.session import run_concurrently
from triloom.sources.literals import create_literal_table
from triloom.sources.tables import read_tables

PREVIEW_ROWS = 5


def preview_table_rows(
    spark: SparkSession, tables: Tables, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from each table as JSON records.

    Rows are collected to the driver so Spark can stop scanning files once it has enough. A limit
    inside a larger plan would launch a task for every file.
    """
    collect_fns = [
        df.select(to_json_record("*")).limit(num_rows).collect for df in tables.values()
    ]
    records = [
        (name, position, record)
        for name, rows in zip(tables, run_concurrently(spark, collect_fns))
        for position, (record,) in enumerate(rows, start=1)
    ]
    return create_literal_table(
        spark, records, "table_name string, position int, record string"
    )


@query
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each college, museum and app store table."""
    museum_tables = read_tables(spark, data_dir, "artists", "artworks")
    return row_counts(
        read_imported_tables(spark, data_dir)
        | museum_tables
        | store_tables(spark, data_dir)
    )


@query
def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five arbitrary rows from each college table."""
    return preview_table_rows(spark, read_imported_tables(spark, data_dir))


@query
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts per college column to identify candidate keys."""
    return union_all(
        profile_columns(df.drop("row_no")).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_imported_tables(spark, data_dir).items()
    )
