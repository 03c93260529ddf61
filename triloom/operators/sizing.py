"""Broadcast and partitioning decisions based on query plan statistics, without running a job."""

from pyspark.sql import DataFrame

from triloom.session import get_shuffle_partitions

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024
_TARGET_BYTES_PER_TASK = 16 * 1024 * 1024
_MAX_BYTES_PER_TASK = 64 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: exact for file scans, high for joins and aggregates."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain file scan, which is cheap and deterministic to re-read."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.children().isEmpty() and len(df._jdf.inputFiles()) > 0


def is_broadcast_sized(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def estimate_num_partitions(df: DataFrame, size_multiplier: int = 1) -> int:
    """Choose a partition count for ``size_multiplier`` times the estimated size of ``df``.

    Capped at the session's shuffle partitions, unless a single table of known size would spill.
    """
    spark = df.sparkSession
    size_bytes = size_multiplier * estimate_size_bytes(df)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // _TARGET_BYTES_PER_TASK
    )
    min_partitions = size_bytes // _MAX_BYTES_PER_TASK if _reads_one_table(df) else 0
    return max(min_partitions, min(get_shuffle_partitions(spark), target_partitions))


def _reads_one_table(df: DataFrame) -> bool:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return leaves.size() == 1 and len(df._jdf.inputFiles()) > 0


def repartition_small_scan(
    df: DataFrame, spread_by: str, size_bytes: int | None = None
) -> DataFrame:
    """Repartition a small scan by a unique column to parallelize expensive per-row work.

    A Parquet row group is read by a single task, so a table with fewer row groups than cores
    leaves cores idle. Larger tables are returned unchanged, without a shuffle. Streaming
    DataFrames have no size estimate and require ``size_bytes``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df) if size_bytes is None else size_bytes
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes > num_cores * _ROW_GROUP_BYTES // 8:
        return df
    return df.repartition(num_partitions, spread_by)
