"""Helpers for running vectorized code in Spark tasks, with memory independent of partition size."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm.arrays import slice_by_budget

Made = TypeVar("Made")
Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 * 1024 * 1024


def slice_text_batches(batches: Batches, *text_cols: str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about ``SLICE_BYTES`` across the given columns."""
    for batch in batches:
        row_sizes = sum(
            np.asarray(pc.binary_length(batch[name]), np.int64) for name in text_cols
        )
        for row_slice in slice_by_budget(row_sizes, SLICE_BYTES):
            yield batch[row_slice]


def map_text_arrays(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the non-null ``text`` column."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([func(batch["text"]) for batch in slices])

    return F.arrow_udf(apply_to_slices, return_type)(text)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Made], *args: Any
) -> Callable[[], Made]:
    """Return a getter that lazily builds and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast_cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Made:
        cache = broadcast_cache.value
        if "made" not in cache:
            cache["made"] = factory(*cache["arguments"])
        return cache["made"]

    return get_or_create


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape array ``func(batch)`` over all batches, merging per-task sums in Spark."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, amount double")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result


def find_group_boundaries(batch: pa.RecordBatch, *key_cols: str) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with the same non-null key."""
    key_arrays = [np.asarray(batch[name]) for name in key_cols]
    change_indices = np.flatnonzero(
        np.any([values[1:] != values[:-1] for values in key_arrays], axis=0)
    )
    return np.concatenate([[0], change_indices + 1, [batch.num_rows]])


def rebatch_by_key(
    batches: Batches, *key_cols: str, longest: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same key are in one batch.

    If ``longest`` is given, a key's rows may also be split after any multiple of that many rows.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        split_index = int(find_group_boundaries(combined, *key_cols)[-2])
        if longest:
            split_index += (combined.num_rows - split_index) // longest * longest
        if split_index:
            yield combined[:split_index]
        pending = [combined[split_index:]] if split_index < combined.num_rows else []
    yield from pending
