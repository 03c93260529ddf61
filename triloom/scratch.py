"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from triloom.files import Location
from triloom.session import runs_on_one_machine


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="triloom-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/triloom/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a session-scoped temporary directory under the shared directory."""
    temp_dir = generate_scratch_path(spark, prefix)
    Location(spark, temp_dir).make_temporary_folder()
    return temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a session-scoped Parquet table in the shared directory and read it back.

    This truncates lineage like ``checkpoint()``. Unlike a checkpoint, the table supports column
    pruning and has accurate size statistics, which help the planner choose a join strategy.
    """
    return _materialize_to_parquet(df, create_temp_folder(df.sparkSession, "scratch"))


class IterationCheckpointer:
    """Checkpoints the state of each iteration, retaining only the latest on disk."""

    def __init__(self) -> None:
        self._remove_latest: Callable[[], object] = lambda: None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint, invalidating its DataFrame."""
        state_dir = generate_scratch_path(df.sparkSession, "state")
        cleanup = Location(df.sparkSession, state_dir).make_temporary_folder()
        materialized_df = _materialize_to_parquet(df, state_dir)
        self._remove_latest()
        self._remove_latest = cleanup
        return materialized_df


def _materialize_to_parquet(df: DataFrame, empty_dir: str) -> DataFrame:
    df.write.parquet(empty_dir, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(empty_dir)


def materialize_with_metric(
    df: DataFrame,
    metric: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` with ``materialize_fn``, computing an aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block.

    The cache is populated eagerly so that concurrent jobs do not each compute the DataFrame.
    """
    df.persist()
    try:
        df.select().write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()
