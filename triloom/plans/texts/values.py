"""Arithmetic on a collection of integers, with the results written as text."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.numbers import scaled
from triloom.scratch import generate_scratch_path
from triloom.sinks.text import write_lines
from triloom.sources.literals import to_single_column_table
from triloom.sources.tables import read_table


def scale(
    spark: SparkSession,
    values: DataFrame | Iterable[int],
    output_dir: str,
    *,
    column: str = "value",
    factor: int = 10,
) -> DataFrame:
    """Multiply ``column``, or a list of integers, by ``factor`` and write one product per line.

    Returns the input rows with the product in a ``scaled`` column, which is null on overflow.
    """
    df = to_single_column_table(spark, values, f"{column} bigint")
    scaled_df = df.withColumn("scaled", scaled(F.col(column), factor))
    write_lines(scaled_df, F.col("scaled"), output_dir)
    return scaled_df


@query
def scale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the credits of each class row by ten and write the results as text."""
    credits_df = read_table(spark, data_dir, "class_rows").select("row_no", "credits")
    return scale(
        spark,
        credits_df,
        generate_scratch_path(spark, "scale_values"),
        column="credits",
    )
