"""Shuffle-efficient HyperLogLog sketches that give the same estimates as Spark's native ones.

Spark serializes a sketch as a half-empty hash table or with a full byte per register. A packed
sketch is a binary value holding either four-byte coupons (sparse) or unary-encoded registers of
about two bits each (dense). Only the dense encoding has an odd length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^10 registers give a standard error of 3.3%.
PRECISION = 10

_NUM_REGISTERS = 2**PRECISION
_MAX_COUPONS = 3 * _NUM_REGISTERS // 32
# A coupon stores a value's rank above this many hash bits, the lowest of which index a register.
_HASH_BITS = 26
# Header that precedes the one-byte registers in the DataSketches format used by Spark.
_PREAMBLE = bytes([10, 1, 7, PRECISION, 0, 16, 0, 10]).ljust(40, b"\0")
_FIRST_COUPON_OFFSET = 9

Batches = Iterable[pa.RecordBatch]


def singleton_sketch_agg(value: Column) -> Column:
    """Aggregate a group whose rows all have the same ``value`` into a packed sketch."""
    return F.substring(F.hll_sketch_agg(value, PRECISION), _FIRST_COUPON_OFFSET, 4)


def is_singleton_sketch(sketch_col: str) -> Column:
    return F.length(sketch_col) == 4


def merge_sketches(df: DataFrame, key: str) -> DataFrame:
    """Union the packed ``sketch`` values for each ``key``, which must be non-null.

    Batches are also merged map-side, so a hot key sends few rows through the shuffle.
    """

    def merge_each_batch(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (_merge_batch(batch.sort_by(key)) for batch in batches)

    df = df.select(key, "sketch")
    partial_df = df.mapInArrow(merge_each_batch, df.schema)
    return (
        partial_df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(_merge_sorted_batches, df.schema)
    )


def estimate_cardinality(sketch_col: str) -> Column:
    """Estimate the distinct count of a packed sketch, independent of insertion order."""
    registers = F.arrow_udf(_decode_registers, "binary")(sketch_col)
    unpacked = F.concat(F.lit(_PREAMBLE), registers)
    # Merging a sketch with itself recomputes the preamble's sums from the registers.
    dense_estimate = F.hll_sketch_estimate(F.hll_union(unpacked, unpacked))
    size = F.length(sketch_col)
    return F.when(size % 2 == 1, dense_estimate).otherwise(F.floor(size / 4))


def _merge_sorted_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge sorted batches into one row per key, handling keys that span batch boundaries."""
    pending = []
    for batch in batches:
        merged = _merge_batch(pa.concat_batches([*pending, batch]))
        if merged.num_rows > 1:
            yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending


def _merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge a sorted batch of keys and sketches into one row per key."""
    keys, sketches = batch.columns
    key_values = np.asarray(keys)
    is_first = np.append(True, key_values[1:] != key_values[:-1])
    is_unique = is_first & np.append(is_first[1:], True)
    if is_unique.all():
        return batch
    unions = _union_by_group(
        sketches.filter(~is_unique), np.cumsum(is_first[~is_unique]) - 1
    )
    merged = pc.replace_with_mask(
        sketches.filter(is_first),
        pa.array(~is_unique[is_first]),
        unions.cast(sketches.type),
    )
    return pa.record_batch([keys.filter(is_first), merged], schema=batch.schema)


def _union_by_group(sketches: pa.Array, group_ids: np.ndarray) -> pa.Array:
    """Union the sketches of each group. ``group_ids`` must be sorted and numbered from 0."""
    num_groups = group_ids[-1] + 1
    is_dense = _is_register_encoded(sketches)
    data, sizes = _flatten_binary_array(sketches.filter(~is_dense))
    pairs = np.sort(
        np.repeat(group_ids[~is_dense] << 32, sizes // 4) | data.view("<u4")
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    coupon_groups = pairs >> 32
    coupons = pairs.astype("<u4")

    coupon_counts = np.bincount(coupon_groups, minlength=num_groups)
    needs_registers = coupon_counts > _MAX_COUPONS
    needs_registers[group_ids[is_dense]] = True
    register_rows = np.cumsum(needs_registers) - 1
    is_promoted = needs_registers[coupon_groups]
    registers = np.zeros((needs_registers.sum(), _NUM_REGISTERS), np.uint8)
    dense_groups, dense_counts = np.unique(group_ids[is_dense], return_counts=True)
    registers[register_rows[dense_groups]] = _max_by_group(
        _decoded(sketches.filter(is_dense)), dense_counts
    )
    flat_indices = (
        register_rows[coupon_groups[is_promoted]] * _NUM_REGISTERS
        + coupons[is_promoted] % _NUM_REGISTERS
    )
    np.maximum.at(
        registers.reshape(-1),
        flat_indices,
        (coupons[is_promoted] >> _HASH_BITS).astype(np.uint8),
    )

    sparse_sketches = _build_binary_array(
        coupons[~is_promoted], 4 * coupon_counts * ~needs_registers
    )
    return pc.replace_with_mask(
        sparse_sketches, pa.array(needs_registers), _encode_registers(registers)
    )


def _max_by_group(rows: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the element-wise maximum of each contiguous group, reducing rows pairwise in place."""
    group_starts = np.cumsum(group_sizes) - group_sizes
    offsets = np.arange(len(rows)) - np.repeat(group_starts, group_sizes)
    step = 1
    while len(right_idx := np.flatnonzero(offsets % (2 * step) == step)):
        rows[right_idx - step] = np.maximum(rows[right_idx - step], rows[right_idx])
        step *= 2
    return rows[group_starts]


def _encode_registers(registers: np.ndarray) -> pa.Array:
    """Encode each row as its minimum and each register's delta from it, padded to an odd length.

    Values are unary-encoded: n is written as n zero bits followed by a one.
    """
    minimums = registers.min(axis=1, keepdims=True)
    stop_bits = np.cumsum(
        np.hstack([minimums, registers - minimums]) + 1, axis=1, dtype=np.int64
    )
    sizes = (stop_bits[:, -1] + 7) // 8 | 1
    stop_bits += 8 * (np.cumsum(sizes) - sizes)[:, None] - 1
    bits = np.zeros(8 * sizes.sum(), bool)
    bits[stop_bits] = True
    return _build_binary_array(np.packbits(bits), sizes)


def _decoded(sketches: pa.Array) -> np.ndarray:
    data, sizes = _flatten_binary_array(sketches)
    # Registers stay well below 256, so the low byte of each bit position is enough to get the gaps.
    stop_bits = np.flatnonzero(np.unpackbits(data).view(bool)).astype(np.uint8)
    base_offsets = (8 * (np.cumsum(sizes) - sizes) - 1).astype(np.uint8)
    values = (
        np.diff(
            stop_bits.reshape(-1, 1 + _NUM_REGISTERS), prepend=base_offsets[:, None]
        )
        - 1
    )
    return values[:, :1] + values[:, 1:]


def _decode_registers(sketches: pa.Array) -> pa.Array:
    """Decode dense sketches to one byte per register. Sparse sketches become empty values."""
    is_dense = _is_register_encoded(sketches)
    return _build_binary_array(
        _decoded(sketches.filter(is_dense)), _NUM_REGISTERS * is_dense
    )


def _is_register_encoded(sketches: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(sketches)) % 2 == 1


def _flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value sizes of a freshly filtered (zero-offset) array."""
    sizes = np.asarray(pc.binary_length(array), np.int64)
    return np.frombuffer(array.buffers()[2] or b"", np.uint8, sizes.sum()), sizes


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
