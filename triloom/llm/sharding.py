"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Groups are processed in descending size order, and each goes to the shard with the least remaining
capacity that fits it. The algorithm is sequential, but it only needs the group count for each size.
So Spark computes a size histogram, the driver builds the plan from it, and Spark applies the plan
to the groups by their rank in the same order.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.balanced_tree import BalancedTree
from triloom.llm.corpus import row_as_struct
from triloom.operators.ordering import add_global_rank
from triloom.operators.skew import NO_HOT_KEYS, lookup_join
from triloom.scratch import materialize

# Sizes are rounded up to this many significant bits for planning: exact below 16,384, and within
# 0.013% above. This keeps the histogram under 420,000 rows regardless of the number of groups.
SIZE_BITS = 14

Histogram = Sequence[tuple[int, int]]


class ShardRun(NamedTuple):
    """Assigns the next ``groups`` groups, in descending size order, to ``shard``."""

    shard: int
    groups: int


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    order_by: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Rows with the same ``group_key`` stay together, sorted ascending by ``order_by``. Pass either
    the shard ``capacity``, to keep the shard count low, or the number of ``shards``, to use the
    minimum capacity that fits and so balance their sizes. An oversized group gets its own shard.

    Null keys form a regular group. Null or negative sizes count as 0, and the minimum group size is
    1. Ties between groups are broken by key, and duplicate rows each get a slot. Existing ``shard``
    or ``slot`` columns are overwritten, and all others are preserved. With fewer groups than shards,
    the trailing shards stay empty. Empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError("give either a capacity or a number of shards, of at least 1")
    row_size = F.greatest(size.cast("bigint"), F.lit(0))
    sized_rows = materialize(
        df.select(
            F.struct(group_key.alias("value")).alias("key"),
            row_size.alias("n"),
            row_as_struct(df),
        )
    )
    group_sizes = sized_rows.groupBy("key").agg(
        F.greatest(F.sum("n"), F.lit(1)).alias("n")
    )
    ranked_groups = add_global_rank(
        group_sizes.select("key", _round_up_size("n").alias("n")), F.desc("n"), "key"
    )
    histogram = sorted(
        map(tuple, ranked_groups.groupBy("n").count().collect()), reverse=True
    )
    plan = list(
        best_fit_decreasing(histogram, capacity or find_min_capacity(histogram, shards))
    )

    group_shards = ranked_groups.select(
        "key", _shard_of_position(ranked_groups, plan).alias("shard")
    )
    ranked_rows = add_global_rank(
        lookup_join(sized_rows, group_shards, "key"),
        "shard",
        "key",
        F.col("row")[order_by],
    )
    shard_offsets = materialize(
        ranked_rows.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = F.col("position") - F.col("first")
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    with_offsets = lookup_join(ranked_rows, shard_offsets, "shard", hot=NO_HOT_KEYS)
    return with_offsets.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new directory ``path/shard=N`` as Parquet files sorted by slot.

    A large shard is written by several tasks; reading its files in name order preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Iterator[ShardRun]:
    """Bin-pack groups given as (size, count) pairs in descending size order.

    Ties go to the lowest shard id. The best-fit shard for a size remains the best fit until it is
    full, so assigning all the groups that fit in one step equals assigning them one at a time.
    """
    open_shards, num_shards = BalancedTree(), 0
    for size, count in histogram:
        while count:
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                capacity,
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            num_assigned = min(count, max(1, free_space // size))
            yield ShardRun(shard, num_assigned)
            count -= num_assigned
            if free_space - num_assigned * size >= histogram[-1][0]:
                open_shards.add((free_space - num_assigned * size, shard))


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Find a capacity that fits all groups into ``shards`` shards, where one less would not.

    The search starts from the mean load per shard, excluding groups that fill a shard on their own.
    """
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count

    def is_feasible(capacity: int) -> bool:
        return all(
            run.shard < shards for run in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = max(0, remaining_size - 1) // remaining_shards
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


def _round_up_size(size_col: str) -> Column:
    dropped_bits = f"greatest(length(bin({size_col})) - {SIZE_BITS}, 0)"
    return F.expr(
        f"shiftleft(shiftright({size_col} - 1, {dropped_bits}) + 1, {dropped_bits})"
    )


def _shard_of_position(ranked_groups: DataFrame, plan: list[ShardRun]) -> Column:
    """Map each group's ``position`` to its shard id.

    The plan has at most a few runs per size and shard, so it is small enough to broadcast.
    """
    shard_ids = np.array([run.shard for run in plan], np.int32)
    run_ends = np.cumsum([run.groups for run in plan], dtype=np.int64)
    broadcast_plan = ranked_groups.sparkSession.sparkContext.broadcast(
        (shard_ids, run_ends)
    )

    def lookup_shards(positions: pa.Array) -> pa.Array:
        shard_ids, run_ends = broadcast_plan.value
        return pa.array(shard_ids[np.searchsorted(run_ends, np.asarray(positions))])

    return F.arrow_udf(lookup_shards, "int")("position")
