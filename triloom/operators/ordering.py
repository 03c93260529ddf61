"""Row numbering, global ranking, range clustering and top-N selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triloom.operators.sizing import estimate_size_bytes
from triloom.operators.skew import Key, key_columns
from triloom.scratch import materialize
from triloom.sources.literals import create_literal_table

_BYTES_PER_RANGE = 128 * 1024 * 1024
_MIN_RANGES = 16


def add_row_numbers(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers from ``start``, following the current row order.

    An unpartitioned window would run in a single task. Instead, rows are numbered within each
    partition and offset by the row count of the preceding partitions. The data is materialized in
    between, so both steps see the same partitions even if tasks are retried.
    """
    staged = materialize(
        df.withColumns(
            {"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}
        )
    )
    partition_stats = staged.groupBy("_part").agg(F.min("_seq"), F.count("*")).collect()
    offsets = []
    for partition_id, first_seq, row_count in sorted(partition_stats):
        offsets.append((partition_id, start - first_seq))
        start += row_count
    offsets_df = create_literal_table(
        df.sparkSession, offsets, "_part int, _shift bigint"
    )
    joined = staged.join(F.broadcast(offsets_df), "_part")
    row_number = (F.col("_seq") + F.col("_shift")).alias(name)
    return joined.select(row_number, "*").drop("_part", "_seq", "_shift")


def add_global_rank(
    df: DataFrame, *order_by: Column | str, name: str = "position"
) -> DataFrame:
    """Sort the DataFrame globally and number its rows from 1.

    End ``order_by`` with a unique column to break ties and let the sort split a hot key across
    range partitions.
    """
    return add_row_numbers(df.orderBy(*order_by), name)


def cluster_by_range(df: DataFrame, cluster_col: str, unique_col: str) -> DataFrame:
    """Range partition and sort a stored table by ``cluster_col``, for one file per partition.

    Filters on that column can then skip files and pages using min/max statistics. ``unique_col``
    lets a frequent value span multiple partitions.
    """
    num_partitions = max(_MIN_RANGES, estimate_size_bytes(df) // _BYTES_PER_RANGE)
    return df.repartitionByRange(
        num_partitions, cluster_col, unique_col
    ).sortWithinPartitions(cluster_col)


def get_top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a leading 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def get_top_per_group(
    df: DataFrame, group_by: Key, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, so skewed groups shuffle few rows.
    """
    position = F.row_number().over(
        Window.partitionBy(*key_columns(group_by)).orderBy(*order_by)
    )
    return df.withColumn("position", position).where(F.col("position") <= n)
