"""Link 64-bit fingerprints within a Hamming distance, using an inverted index of their bytes.

Two fingerprints that differ in at most ``d`` bits have the same byte in at least ``8 - d`` of their
eight positions. Each fingerprint is therefore indexed by (position, byte). Pairs that share at
least that many posting lists become candidates, and only candidates are compared bit by bit.

One posting list would hold 1/256 of the corpus, so the index is partitioned into *cells*: buckets
of fingerprints that agree on the bits of a mask. A near-duplicate pair's first two matching bytes
lie within the first ``d + 2`` positions, so with one mask per pair of those positions it shares at
least one cell. An oversized cell is split again: its unmasked bits are assigned round-robin to
``d + 1`` groups, and a near-duplicate pair matches exactly on at least one group. Hence no cell
exceeds ``CELL_LIMIT``, and no pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.arrays import slice_by_budget, expand_indices
from triloom.llm.tasks import Batches, find_group_boundaries, rebatch_by_key
from triloom.operators.rows import union_all
from triloom.operators.skew import HotKeys, lookup_join
from triloom.scratch import materialize, materialize_with_metric

CELL_LIMIT = 4_096
_POSITIONS = 8
_TALLY_BATCH_SIZE = 1_000_000
_CELL_KEY = ["mask", "cell"]


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, cell_limit: int = CELL_LIMIT
) -> DataFrame:
    """Return ``src``/``dst`` links with the same connected components as the near-duplicate pairs.

    ``fingerprints`` has one column of distinct values. Within a cell, each fingerprint is linked
    only to the smallest one in its component, so the links never outnumber the index entries.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(f"the distance must be from 0 to {_POSITIONS - 1} bits")
    num_routing_bytes = _routing_bytes(max_distance)
    masks = [
        int(
            np.uint64(sum(0xFF << 8 * position for position in positions)).view(
                np.int64
            )
        )
        for positions in combinations(
            range(max_distance + num_routing_bytes), num_routing_bytes
        )
    ]
    entries = _build_index_entries(fingerprints, F.lit(masks).cast("array<bigint>"))
    cells = union_all(
        _split_oversized_cells(entries, max_distance, max(cell_limit, 2**max_distance))
    )
    sorted_cells = cells.repartition(*_CELL_KEY).sortWithinPartitions(
        *_CELL_KEY, "fingerprint"
    )
    return sorted_cells.mapInArrow(
        partial(_link_cells, max_distance), "src bigint, dst bigint"
    )


def _routing_bytes(max_distance: int) -> int:
    """Return the cell key's byte count, leaving at least one guaranteed match for the index."""
    return min(2, _POSITIONS - 1 - max_distance)


def _build_index_entries(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("cell", F.expr("fingerprint & mask"))


def _split_oversized_cells(
    entries: DataFrame, max_distance: int, limit: int
) -> Iterator[DataFrame]:
    """Yield the index entries, repeatedly splitting cells larger than ``limit``.

    This terminates because a cell with ``n`` unmasked bits holds at most 2^n values.
    """
    while True:
        sizes = entries.groupBy(*_CELL_KEY).count().where(F.col("count") > limit)
        oversized, num_oversized = materialize_with_metric(
            sizes.select(*_CELL_KEY, _refine_masks(max_distance + 1).alias("finer")),
            F.count("*"),
        )
        if not num_oversized:
            yield entries
            return
        join = partial(
            lookup_join, spread_by="fingerprint", hot=HotKeys.of(entries, _CELL_KEY)
        )
        yield join(entries, oversized, _CELL_KEY, "anti")
        entries = materialize(
            _build_index_entries(
                join(entries, oversized, _CELL_KEY), F.col("finer")
            ).distinct()
        )


def _refine_masks(num_groups: int) -> Column:
    """Assign the unmasked bits to groups round-robin, and return one extended mask per group."""
    unmasked_bits = "filter(sequence(0, 63), bit -> bit_get(mask, bit) = 0)"
    group_bits = f"filter({unmasked_bits}, (bit, turn) -> turn % {num_groups} = share)"
    refined_mask = (
        f"aggregate({group_bits}, mask, (wider, bit) -> wider | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {num_groups - 1}), share -> {refined_mask})")


def _link_cells(max_distance: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, *_CELL_KEY):
        for start, stop in pairwise(find_group_boundaries(batch, "mask")):
            entries = batch[start:stop]
            fingerprints = np.asarray(entries["fingerprint"])
            roots = np.arange(len(fingerprints))
            for left, right in _find_candidate_pairs(entries, max_distance):
                distances = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                _union_sets(
                    roots,
                    left[distances <= max_distance],
                    right[distances <= max_distance],
                )
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"src": fingerprints[non_roots], "dst": fingerprints[roots[non_roots]]}
            )


def _find_candidate_pairs(
    entries: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a cell and have enough matching bytes.

    All entries must have the same mask. A pair is found in the cell of its first matching bytes, so
    only later positions are counted.
    """
    mask, fingerprints = (
        np.asarray(entries[name]).astype("<i8") for name in ("mask", "fingerprint")
    )
    routing_positions = np.flatnonzero(mask[:1].view(np.uint8) == 0xFF)[
        : _routing_bytes(max_distance)
    ]
    positions = np.arange(1 + routing_positions.max(initial=-1), _POSITIONS)
    width = len(positions)
    min_matches = _POSITIONS - max_distance - len(routing_positions)

    cell_ids, _ = expand_indices(np.diff(find_group_boundaries(entries, "cell")))
    fingerprint_bytes = fingerprints.view(np.uint8).reshape(-1, _POSITIONS)[
        :, positions
    ]
    keys = (
        (cell_ids[:, None] * _POSITIONS + positions) * 256 + fingerprint_bytes
    ).ravel()
    postings = np.argsort(keys, kind="stable")
    ranks = np.empty_like(postings)
    ranks[postings] = np.arange(len(keys))
    successor_counts = (
        np.searchsorted(keys[postings], keys[postings], "right")[ranks] - ranks - 1
    )

    for probe_rows in slice_by_budget(
        successor_counts.reshape(-1, width).sum(axis=1), _TALLY_BATCH_SIZE
    ):
        probes, offsets = expand_indices(
            successor_counts[probe_rows.start * width : probe_rows.stop * width]
        )
        probes += probe_rows.start * width
        matches = postings[ranks[probes] + 1 + offsets]
        pairs, match_counts = np.unique(
            (probes // width) << 32 | matches // width, return_counts=True
        )
        candidates = pairs[match_counts >= min_matches]
        yield candidates >> 32, candidates & 0xFFFFFFFF


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each row to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
