"""Exact token counting that distributes long documents across tasks as overlapping chunks.

A tokenizer scans left to right, pre-tokenizes with a pattern that has no lookbehind, and merges only
within a pre-token. A chunk starting at an arbitrary offset may therefore tokenize incorrectly at
first, but once it shares a pre-token boundary with the previous chunk, its tokens match those of the
full text. A shared boundary is stable if it is far enough from the end of the previous chunk that
truncation cannot have moved it. Chunks are merged at the first stable boundary in their overlap.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.llm.corpus import text_key, sanitize_text
from triloom.llm.tasks import Batches, map_text_arrays, slice_text_batches
from triloom.llm.tokens import Encoder, count_token_ids, broadcast_encoder
from triloom.operators.rows import union_all
from triloom.operators.sizing import repartition_small_scan
from triloom.operators.skew import lookup_join
from triloom.scratch import materialize, materialize_with_metric

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128
_OVERLAP_GROWTH_FACTOR = 8
# Maximum lookahead of the pre-tokenizer pattern past a boundary, to distinguish 're from 'r.
_PATTERN_LOOKAHEAD = 3
_OVERLAP_SIDES_SCHEMA = "text_key binary, seam bigint, side string, places array<int>, before array<int>, n bigint"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``overlap`` for each document.

    Texts longer than ``chunk_chars`` are counted in chunks, once per distinct text. If any overlap
    has no stable boundary, the text is re-chunked with a larger overlap until it aligns or fits in
    one chunk. ``overlap`` is the overlap size that succeeded, or null for unchunked texts.

    Null or empty texts have zero bytes and zero tokens. Rows with null or duplicate ids are counted
    normally, extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    texts = repartition_small_scan(
        documents.select("doc_id", sanitize_text().alias("text")), "doc_id"
    )
    needs_chunking = F.length("text") > chunk_chars
    short_text = F.when(needs_chunking, "").otherwise(F.col("text"))
    scanned, num_long_docs = materialize_with_metric(
        texts.select(
            "doc_id",
            F.octet_length("text").cast("bigint").alias("n_bytes"),
            map_text_arrays(
                partial(_count_unchunked_tokens, get_encoder), "bigint", short_text
            ).alias("n"),
            F.when(needs_chunking, text_key()).alias("text_key"),
            F.when(needs_chunking, F.col("text")).alias("text"),
        ),
        F.count("text_key"),
    )
    short_docs = scanned.where(F.col("text_key").isNull())
    short_counts = short_docs.selectExpr(
        "doc_id", "n_bytes", "n AS n_tokens", "bigint(NULL) AS overlap"
    )
    if not num_long_docs:
        return short_counts
    long_docs = scanned.where(F.col("text_key").isNotNull())
    totals = _count_chunked_tokens(
        long_docs.select("text_key", "text"), get_encoder, chunk_chars, overlap_chars
    )
    long_counts = lookup_join(
        long_docs.select("doc_id", "n_bytes", "text_key"), totals, "text_key"
    )
    return short_counts.unionByName(long_counts.drop("text_key"))


def _count_unchunked_tokens(
    get_encoder: Callable[[], Encoder], texts: pa.Array
) -> pa.Array:
    return pa.array(count_token_ids(get_encoder().ids(texts)))


def _count_chunked_tokens(
    texts: DataFrame, get_encoder: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` and the ``overlap`` at which the chunks aligned, per ``text_key``."""
    results = []
    while True:
        chunk_options = {"stride": max(stride, overlap), "overlap": overlap}
        chunks = texts.mapInArrow(
            partial(_chunks, **chunk_options),
            "text_key binary, chunk bigint, is_last boolean, text string",
        )
        sides = chunks.distinct().mapInArrow(
            partial(_compute_overlap_sides, get_encoder, **chunk_options),
            _OVERLAP_SIDES_SCHEMA,
        )
        totals, num_unaligned = materialize_with_metric(
            _merge_chunk_counts(sides), F.count_if(~F.col("aligned"))
        )
        results.append(
            totals.where("aligned").selectExpr(
                "text_key", "n_tokens", f"{overlap}L AS overlap"
            )
        )
        if not num_unaligned:
            return union_all(results)
        texts = materialize(
            lookup_join(texts, totals.where("NOT aligned"), "text_key", "semi")
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _chunks(batches: Batches, stride: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text"):
        chunks = []
        for row in batch.to_pylist():
            starts = range(0, max(1, len(row["text"]) - overlap), stride)
            chunks += (
                {
                    "text_key": row["text_key"],
                    "chunk": chunk_index,
                    "is_last": start == starts[-1],
                    "text": row["text"][start : start + stride + overlap],
                }
                for chunk_index, start in enumerate(starts)
            )
        yield pa.RecordBatch.from_pylist(chunks)


def _compute_overlap_sides(
    get_encoder: Callable[[], Encoder], batches: Batches, stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize chunks and emit one row for each side of each overlap (``seam``).

    Chunk i is the right side of overlap i and, unless it is last, the left side of overlap i + 1.
    Each row holds the offsets of the stable boundaries in the overlap (``places``), the number of
    the chunk's tokens ``before`` each boundary, and the chunk's total token count ``n``.
    """
    int_list_type = pa.list_(pa.int32())
    column_types = [
        pa.binary(),
        pa.int64(),
        pa.string(),
        int_list_type,
        int_list_type,
        pa.int64(),
    ]
    for batch in slice_text_batches(batches, "text"):
        sides = []
        for key, chunk_index, is_last, text in zip(*batch.to_pydict().values()):
            boundaries, tokens_before, num_tokens = _find_stable_boundaries(
                get_encoder(), text
            )
            head_mask = boundaries < overlap
            tail_mask = boundaries >= stride
            sides.append(
                (
                    key,
                    chunk_index,
                    "right",
                    boundaries[head_mask],
                    tokens_before[head_mask],
                    num_tokens,
                )
            )
            if not is_last:
                sides.append(
                    (
                        key,
                        chunk_index + 1,
                        "left",
                        boundaries[tail_mask] - stride,
                        tokens_before[tail_mask],
                        num_tokens,
                    )
                )
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*sides), column_types)
        ]
        yield pa.record_batch(
            columns, ["text_key", "seam", "side", "places", "before", "n"]
        )


def _find_stable_boundaries(
    encoder: Encoder, text: str
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return stable boundary offsets, the token count before each, and the total token count.

    A stable boundary is the start of a pre-token that cannot move if more text is appended.
    """
    encoding = encoder.with_offsets(text)
    tokens_before = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).astype(
        np.int32
    )
    offsets = encoding.offsets
    boundaries = np.array(
        [offsets[token_index][0] for token_index in tokens_before], np.int32
    )
    is_stable = boundaries < len(text) - encoder.longest_marker - _PATTERN_LOOKAHEAD
    if encoder.normalises:
        # Combining marks can compose and reorder over any distance, but never across whitespace.
        is_stable &= np.array(
            [text[boundary - 1 : boundary] in (" ", "\n") for boundary in boundaries],
            bool,
        )
    return boundaries[is_stable], tokens_before[is_stable], len(encoding)


def _merge_chunk_counts(sides: DataFrame) -> DataFrame:
    """Merge chunk counts into ``n_tokens`` per text, valid only if all overlaps are ``aligned``.

    To avoid double counting, each merge drops the left chunk's tokens from the shared boundary
    onward and the right chunk's tokens before it.
    """
    side_struct = F.struct("places", "before", "n")
    overlaps = sides.groupBy("text_key", "seam").agg(
        *(
            F.max(F.when(F.col("side") == side, side_struct)).alias(side)
            for side in ("left", "right")
        )
    )
    boundary = F.array_min(F.array_intersect("left.places", "right.places"))
    left_before, right_before = (
        F.get(
            f"{side}.before",
            (F.array_position(f"{side}.places", boundary) - 1).cast("int"),
        )
        for side in ("left", "right")
    )
    double_counted = F.when(F.col("seam") == 0, 0).otherwise(
        F.col("left.n") - left_before + right_before
    )
    return overlaps.groupBy("text_key").agg(
        F.sum(F.col("right.n") - double_counted).alias("n_tokens"),
        F.every(double_counted.isNotNull()).alias("aligned"),
    )
