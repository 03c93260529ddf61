"""Pack examples into training sequences under multiple capacity limits (vector bin packing).

Each example has a demand vector: its tokens, one segment, and its loss tokens. A sequence is filled
greedily by adding the example that still fits and whose demand has the largest dot product with the
remaining capacity. This favors long prompts when little loss-token capacity remains, and long
completions when plenty does.

Examples are hash-partitioned into pools of a few thousand, which are packed in parallel. Each pool
is a representative sample of the corpus, and packing it separately wastes at most its last sequence.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    expand_indices,
    flatten_bytes,
)
from triloom.llm.corpus import sanitize_text
from triloom.llm.tasks import (
    Batches,
    find_group_boundaries,
    slice_text_batches,
    rebatch_by_key,
)
from triloom.llm.token_files import concat_token_ids
from triloom.llm.tokens import ID_TYPE, Encoder, count_token_ids, broadcast_encoder
from triloom.operators.sizing import repartition_small_scan
from triloom.operators.skew import SALT_COLUMN, HotKeys, with_salt

POOL_PIECES = 2_048
_USUAL_BYTES_PER_TOKEN = 4
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"


@dataclass(frozen=True)
class Limits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2_048
    segments: int = 128
    loss_tokens: int = 2_048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: Limits = Limits(),
    prompt: str | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize examples, pack them into sequences, and return one row per piece.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``,
    then ``eos_id``. Prompt tokens are excluded from the loss. An example is split into multiple
    pieces only if it exceeds a limit on its own.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the example's
    ``doc_tokens``, binary ``ids`` whose last ``loss_tokens`` count toward the loss, and its
    ``sequence_id`` and ``offset`` in that sequence. Sequence ids may not be contiguous.

    Null texts and prompts are treated as empty. Rows with null or duplicate ids are all packed,
    extra columns are ignored, and empty input returns no rows. Ties are broken by lowest id.
    """
    texts = examples.select(
        F.col("doc_id").cast("bigint"),
        (sanitize_text(prompt) if prompt else F.lit("")).alias("prompt"),
        sanitize_text().alias("text"),
    )
    num_pools = _estimate_pool_count(texts, limits, pool_pieces)
    tokenize = partial(
        _tokenize_into_pieces,
        broadcast_encoder(examples.sparkSession, tokenizer_path),
        eos_id,
        limits,
    )
    pieces = repartition_small_scan(texts, "doc_id").mapInArrow(tokenize, _PIECE_SCHEMA)
    salted = with_salt(pieces, "doc_id", dealt=HotKeys.of(texts, "doc_id").weights)
    pool_id = F.pmod(F.xxhash64("doc_id", "start", SALT_COLUMN), F.lit(num_pools))
    partitioned = (
        salted.withColumn("pool", pool_id).drop(SALT_COLUMN).repartition("pool")
    )
    sorted_pieces = partitioned.sortWithinPartitions("pool", *pieces.columns)
    pack_partition = partial(_pack_pools, limits, num_pools, 2 * pool_pieces)
    return sorted_pieces.mapInArrow(
        pack_partition, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``segments`` and ``ids`` padded to ``length``."""
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "doc_id"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        concat_token_ids("offset"), segments.alias("segments")
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", F.rpad("ids", length * ID_TYPE.itemsize, padding)
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Greedily fill one bin at a time, yielding the row indices of ``demands`` in each bin.

    Each dimension is normalized by its capacity and weighted by its mean demand, so limits that
    are rarely reached have little effect on the score.
    """
    if (demands > capacity).any():
        raise ValueError("an item is larger than a bin")
    normalized = demands / capacity
    weighted_demands = normalized * normalized.mean(axis=0) / capacity
    demands_by_dim = demands.T.copy()
    is_unassigned = np.ones(len(demands), bool)
    while is_unassigned.any():
        remaining = capacity.copy()
        fits = is_unassigned.copy()
        bin_items = []
        while fits.any():
            best_idx = int(np.where(fits, weighted_demands @ remaining, -1.0).argmax())
            bin_items.append(best_idx)
            remaining -= demands[best_idx]
            is_unassigned[best_idx] = False
            fits = is_unassigned & (demands_by_dim <= remaining[:, None]).all(axis=0)
        yield bin_items


def _estimate_pool_count(texts: DataFrame, limits: Limits, pool_pieces: int) -> int:
    """Estimate the pool count from data size alone, so packing is identical on any cluster."""
    bytes_per_piece = _USUAL_BYTES_PER_TOKEN * min(limits.tokens, limits.loss_tokens)
    row_bytes = F.octet_length("prompt").cast("bigint") + F.octet_length("text")
    (num_pieces,) = texts.agg(F.sum(1 + F.floor(row_bytes / bytes_per_piece))).first()
    return math.ceil((num_pieces or 1) / pool_pieces)


def _tokenize_into_pieces(
    get_encoder: Callable[[], Encoder], eos_id: int, limits: Limits, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "prompt", "text"):
        prompt_ids = get_encoder().ids(batch["prompt"])
        completion_ids = get_encoder().ids(batch["text"], eos_id)
        prompt_lengths = count_token_ids(prompt_ids)
        completion_lengths = count_token_ids(completion_ids)
        doc_lengths = prompt_lengths + completion_lengths
        min_limit = min(limits.tokens, limits.loss_tokens)
        strides = np.where(
            completion_lengths > limits.loss_tokens, min_limit, limits.tokens
        )
        row_idx, piece_idx = expand_indices(-(-doc_lengths // strides))
        start = piece_idx * strides[row_idx]
        length = np.minimum(strides[row_idx], doc_lengths[row_idx] - start)
        token_bytes, _ = flatten_bytes(
            pc.binary_join_element_wise(prompt_ids, completion_ids, b"")
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": start,
                "length": length,
                "loss_tokens": np.clip(
                    start + length - prompt_lengths[row_idx], 0, length
                ),
                "doc_tokens": doc_lengths[row_idx],
                "ids": to_binary_array(
                    token_bytes, sizes_to_offsets(length) * ID_TYPE.itemsize
                ),
            }
        )


def _pack_pools(
    limits: Limits, num_pools: int, most: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Pack each pool, splitting oversized pools into chunks of up to ``most`` pieces."""
    sequence_counts: dict[int, int] = {}
    for batch in rebatch_by_key(batches, "pool", longest=most):
        for pool_start, pool_end in pairwise(find_group_boundaries(batch, "pool")):
            pool_id = batch["pool"][pool_start].as_py()
            for start in range(pool_start, pool_end, most):
                pieces = batch[start : min(start + most, pool_end)].drop_columns("pool")
                local_ids, offsets = _assign_sequences(pieces, limits)
                local_ids += sequence_counts.get(pool_id, 0)
                sequence_counts[pool_id] = local_ids.max() + 1
                packed = pieces.append_column(
                    "sequence_id", pa.array(local_ids * num_pools + pool_id)
                )
                yield packed.append_column("offset", pa.array(offsets))


def _assign_sequences(
    pieces: pa.RecordBatch, limits: Limits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset within that sequence."""
    lengths = np.asarray(pieces["length"])
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), np.asarray(pieces["loss_tokens"])]
    )
    local_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for bin_idx, bin_items in enumerate(
        pack_bins_by_dot_product(demands, np.array(astuple(limits)))
    ):
        local_ids[bin_items], offsets[bin_items] = (
            bin_idx,
            sizes_to_offsets(lengths[bin_items])[:-1],
        )
    return local_ids, offsets
