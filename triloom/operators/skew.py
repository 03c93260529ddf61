"""Salted joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join partition only when both inputs come directly from a
shuffle. That excludes the usual case here, where one side was just grouped by the join key. It also
misses small inputs that produce a huge output. These joins therefore detect hot keys up front.
A hot key's rows are distributed across salts, and the matching rows are replicated to each salt.
All other rows join as usual, and without hot keys the plan is a plain join.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from triloom.functions.logic import column
from triloom.operators.rows import union_all
from triloom.operators.sizing import is_broadcast_sized
from triloom.session import run_concurrently, get_shuffle_partitions

Key = str | Sequence[str]
Weights = Mapping[int, int]

SALT_COLUMN = "_salt"
HOT_KEY_ROWS = 1_000
# A key outside the top n holds less than 1/n of the rows. Tracking this many keys per task ensures
# that any unsalted key is only a small part of an average task.
HOT_KEYS_PER_TASK = 4
PROBED_SHARE = 0.02
_MIN_SALT_LIMIT = 64
_PLAIN_TYPES = (StringType, NumericType)


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


class HotKeys:
    """Lazily detected high-frequency key values of one or more DataFrames.

    Hot keys affect only partitioning, never the join result. An estimate from a small sample of
    the key columns is therefore enough, and it can come from any table with similar keys.
    """

    def __init__(self, sources: Iterable[tuple[DataFrame, Key]]):
        self._sources = list(sources)

    @classmethod
    def of(cls, df: DataFrame, *keys: Key) -> "HotKeys":
        """Create a ``HotKeys`` for the given keys of a single DataFrame."""
        return cls((df, key) for key in keys)

    @cached_property
    def weights(self) -> Weights:
        """Estimated row count of each hot key, indexed by the key's 64-bit hash."""
        if not self._sources:
            return {}
        fingerprints_df = union_all(
            df.select(_hash_key(key).alias("fingerprint")) for df, key in self._sources
        )
        weight = F.ceil(F.count("*") / PROBED_SHARE).alias("weight")
        weights_df = (
            fingerprints_df.sample(PROBED_SHARE, seed=0)
            .groupBy("fingerprint")
            .agg(weight)
        )
        hot_keys_df = weights_df.where(F.col("weight") >= HOT_KEY_ROWS)
        max_keys = HOT_KEYS_PER_TASK * _get_salt_limit(hot_keys_df)
        return dict(hot_keys_df.orderBy(F.desc("weight"), "fingerprint").take(max_keys))


# Skips hot key detection for data that is known not to be skewed.
NO_HOT_KEYS = HotKeys([])


def with_salt(
    df: DataFrame,
    key: Key,
    *,
    dealt: Weights | None = None,
    copied: Weights | None = None,
    spread_by: Key | None = None,
) -> DataFrame:
    """Add a salt column: one salt per row for ``dealt`` keys, every salt for ``copied``, else 0.

    A key's weight determines its salt count, so both sides of a join must use the same weights.
    Salts are assigned by hashing ``spread_by``. If no column distinguishes a key's rows, omit it to
    hash all string and numeric columns and the partition ID. Retried tasks assign the same salts.
    """
    max_salts = _get_salt_limit(df)
    primitive_cols = (
        field.name for field in df.schema if isinstance(field.dataType, _PLAIN_TYPES)
    )
    hash_cols = key_columns(
        spread_by or [*map(column, primitive_cols), F.spark_partition_id()]
    )
    salt = (
        F.pmod(F.hash(*hash_cols), _salt_count(key, dealt, max_salts))
        if dealt
        else F.lit(0)
    )
    if copied:
        salt = F.explode(
            F.sequence(salt, salt + _salt_count(key, copied, max_salts) - 1)
        )
    return df.withColumn(SALT_COLUMN, salt)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "inner",
    *,
    spread_by: Key | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has at most a few rows per key.

    A lookup table within the broadcast threshold is broadcast to avoid a shuffle; otherwise hot
    keys are salted. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Pass ``hot`` to reuse
    detected hot keys, or to detect them from a table that is cheaper to read than ``df``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    keys = _validate_join_key(df, lookup_df, on)
    if is_broadcast_sized(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    weights = (hot or HotKeys.of(df, keys)).weights
    if not weights:
        return df.join(lookup_df, keys, how)
    salted_df = with_salt(df, keys, dealt=weights, spread_by=spread_by)
    return salted_df.join(
        with_salt(lookup_df, keys, copied=weights), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    *,
    spread_by: tuple[Key, Key],
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Inner join two possibly skewed DataFrames, splitting each hot key on its larger side.

    ``spread_by`` and ``hot`` are (left, right) pairs.
    """
    keys = _validate_join_key(left, right, on)
    left_hot_keys, right_hot_keys = hot or (
        HotKeys.of(left, keys),
        HotKeys.of(right, keys),
    )
    sampling_jobs = [lambda: left_hot_keys.weights, lambda: right_hot_keys.weights]
    left_weights, right_weights = run_concurrently(left.sparkSession, sampling_jobs)
    if not left_weights and not right_weights:
        return left.join(right, keys)
    left_skewed = {
        key: weight
        for key, weight in left_weights.items()
        if weight > right_weights.get(key, 0)
    }
    right_skewed = {
        key: weight for key, weight in right_weights.items() if key not in left_skewed
    }
    left = with_salt(
        left, keys, dealt=left_skewed, copied=right_skewed, spread_by=spread_by[0]
    )
    right = with_salt(
        right, keys, dealt=right_skewed, copied=left_skewed, spread_by=spread_by[1]
    )
    if left_weights.keys() & right_weights.keys():
        # The output is far larger than the input, so don't derive the partition count from input size.
        num_partitions = get_shuffle_partitions(left.sparkSession)
        left = left.repartition(num_partitions, *keys, SALT_COLUMN)
        right = right.repartition(num_partitions, *keys, SALT_COLUMN)
    return left.join(right, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def reduce_per_key(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    hot: HotKeys,
    num_partitions: int,
) -> DataFrame:
    """Run ``aggregate``, a chain of groupings that all include ``key``, with a single shuffle.

    Each partition then holds only the groups of its own keys. Rows with hot keys are not
    pre-partitioned: for them, each grouping does its own shuffle after a partial aggregation.
    """
    if not hot.weights:
        return aggregate(df.repartition(num_partitions, key))
    is_hot = _hash_key(key).isin(sorted(hot.weights))
    non_skewed_df = aggregate(df.where(~is_hot).repartition(num_partitions, key))
    return non_skewed_df.unionByName(aggregate(df.where(is_hot)))


def _get_salt_limit(df: DataFrame) -> int:
    return max(_MIN_SALT_LIMIT, get_shuffle_partitions(df.sparkSession))


def _hash_key(key: Key) -> Column:
    return F.xxhash64(*key_columns(key))


def _salt_count(key: Key, weights: Weights, max_salts: int) -> Column:
    """Scale each key's salt count to its weight, since every salt replicates the matching rows.

    Counts are rounded to powers of four, so each row needs only a few set lookups.
    """
    keys_by_count = defaultdict(list)
    for fingerprint, weight in sorted(weights.items()):
        count = 4 ** (1 + math.ceil(math.log(weight / HOT_KEY_ROWS, 4)))
        keys_by_count[min(max_salts, count)].append(fingerprint)
    count_exprs = [
        F.when(_hash_key(key).isin(keys), count)
        for count, keys in keys_by_count.items()
    ]
    return F.coalesce(*count_exprs, F.lit(1))


def _validate_join_key(left: DataFrame, right: DataFrame, on: Key) -> list[str]:
    """Return the join keys, rejecting mismatched types, which hash differently and lose matches."""
    keys = key_columns(on)
    for name in keys:
        types = {df.schema[name].dataType.simpleString() for df in (left, right)}
        if len(types) > 1:
            raise TypeError(
                f"the join key {name} has the types {' and '.join(sorted(types))}"
            )
    return keys
