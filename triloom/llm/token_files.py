"""Store a corpus's token ids on disk as compressed bit or byte planes with an index.

The ids of all documents form one stream in ascending ``doc_id`` order. Each task writes one *part*
of it, split into *chunks* of a fixed number of ids. A chunk is transposed into planes, where plane
``k`` holds byte or bit ``k`` of every id, and each plane is one zstandard frame. Unused high-order
planes are omitted, so one format supports vocabularies of any size.

======================  =========================================================================
``chunks/``             the planes, checksum and document segments (``stretches``) of each chunk
``index/``              for each chunk, its ``start`` in the stream, ``n_ids`` and ``n_bytes``
``format.json``         the chunk layout; written last to mark the directory as complete
======================  =========================================================================

Both tables are Parquet, so that Spark commits them safely on any supported file system.
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from triloom.files import Location
from triloom.llm.corpus import sanitize_text
from triloom.llm.tasks import Batches, slice_text_batches
from triloom.llm.tokens import ID_TYPE, Encoder, broadcast_encoder
from triloom.operators.skew import NO_HOT_KEYS, lookup_join
from triloom.sources.literals import create_literal_table

# ``doc_start`` is relative to the part; ``length`` counts the document's ids in this chunk.
_SEGMENT_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "doc_start", "n_tokens", "length")}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "part_offset": pa.int64(),
        "n_ids": pa.int64(),
        "n_bytes": pa.int64(),
        "crc32": pa.int64(),
        "stretches": pa.list_(_SEGMENT_TYPE),
        "planes": pa.list_(pa.binary()),
    }
)
_DECODED_SCHEMA = pa.schema(
    [*list(_CHUNK_SCHEMA)[:2], *_SEGMENT_TYPE, pa.field("ids", pa.binary())]
)
# Keep row groups small: Spark reads thousands of their rows at once, and each chunk is a large row.
_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class ChunkLayout:
    """Chunk encoding settings: ids per chunk, bits per plane (1 or 8) and zstandard level."""

    chunk_ids: int = 262_144
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "a chunk needs at least one id, and a plane has 1 or 8 bits"
            )

    def to_planes(self, ids: bytes) -> list[bytes]:
        """Compress ids into planes, least significant first, omitting unused high-order bytes."""
        byte_width = (int(np.frombuffer(ids, ID_TYPE).max()).bit_length() + 7) // 8
        planes = (
            np.frombuffer(ids, np.uint8).reshape(-1, ID_TYPE.itemsize).T[:byte_width]
        )
        if self.plane_bits == 1:
            planes = [
                np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
            ]
        return [zstandard.compress(plane.tobytes(), self.level) for plane in planes]

    def from_planes(self, planes: list[bytes], n_ids: int) -> bytes:
        ids = np.zeros(n_ids, ID_TYPE)
        for plane_index, frame in enumerate(planes):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=n_ids)
            ids |= plane.astype(ID_TYPE) << (plane_index * self.plane_bits)
        return ids.tobytes()


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: ChunkLayout = ChunkLayout(),
) -> "TokenFiles":
    """Tokenize each text, append ``end_id``, and write the token ids under ``path``.

    ``path`` must not already contain token files. A null or empty text yields only the end id, and
    a long one spans multiple chunks. Every row is written: rows with the same ``doc_id`` are
    ordered by text hash, and null ids sort last. Extra columns are ignored. An empty input produces
    a complete dataset with no chunks.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    # Including the source partition id lets even identical rows be split across range partitions.
    sort_cols = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
    partitioned = texts.withColumn("origin", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    encode = partial(
        _encode_part, broadcast_encoder(spark, tokenizer_path), end_id, layout
    )
    parts = partitioned.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    chunks = parts.mapInArrow(encode, from_arrow_schema(_CHUNK_SCHEMA))
    chunks.write.options(**_WRITE_OPTIONS).parquet(f"{path}/chunks")
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(f"{path}/index")
    Location(spark, f"{path}/format.json").write_text(json.dumps(asdict(layout)))
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for the output of ``write_token_files``. A chunk checksum mismatch fails the job."""

    def __init__(self, spark: SparkSession, path: str):
        self.layout = ChunkLayout(
            **json.loads(Location(spark, f"{path}/format.json").read_text())
        )
        self.index = spark.read.parquet(f"{path}/index")
        self._chunks = _read_chunks(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and binary ``ids``.

        Only documents that span multiple chunks are shuffled.
        """
        segments = self._decoded(self._chunks).withColumn(
            "start", F.expr("base + doc_start")
        )
        is_complete = F.col("length") == F.col("n_tokens")
        doc_cols = ["doc_id", "start", "n_tokens"]
        reassembled = (
            segments.where(~is_complete)
            .groupBy(*doc_cols)
            .agg(concat_token_ids("part_offset"))
        )
        return (
            segments.where(is_complete)
            .select(*doc_cols, "ids")
            .unionByName(reassembled)
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as rows of ``doc_id``, ``start`` and ``ids``.

        Chunks are pruned using the index, so only those overlapping the range are decompressed.
        """
        overlapping = self.index.where(f"start < {stop} AND start + n_ids > {start}")
        chunk_key = ["part", "part_offset"]
        first, last = overlapping.agg(
            F.min(F.struct(*chunk_key)), F.max(F.struct(*chunk_key))
        ).first()
        part = F.col("part")
        offset = F.col("part_offset")
        in_range = F.lit(False)
        if first:
            in_range = (
                part.between(first.part, last.part)
                & ((part > first.part) | (offset >= first.part_offset))
                & ((part < last.part) | (offset <= last.part_offset))
            )
        position = F.col("base") + offset
        begin = F.greatest(position, F.lit(start))
        end = F.least(position + F.col("length"), F.lit(stop))
        byte_offset, n_bytes = (
            (n * ID_TYPE.itemsize).cast("int") for n in (begin - position, end - begin)
        )
        ids = F.substring("ids", byte_offset + 1, n_bytes)
        segments = self._decoded(self._chunks.where(in_range)).where(begin < end)
        return segments.select("doc_id", begin.alias("start"), ids.alias("ids"))

    def _decoded(self, chunks: DataFrame) -> DataFrame:
        """Decode chunks into segments, each with its ``ids`` and its part's ``base`` offset."""
        segments = chunks.mapInArrow(
            partial(_decode_chunks, self.layout), from_arrow_schema(_DECODED_SCHEMA)
        )
        base_offsets = self.index.where("part_offset = 0").selectExpr(
            "part", "start AS base"
        )
        return segments.join(F.broadcast(base_offsets), "part")


def concat_token_ids(order_by: str) -> Column:
    """Build an aggregate that concatenates binary ``ids`` in ascending ``order_by`` order."""
    return F.expr(f"listagg(ids) WITHIN GROUP (ORDER BY {order_by})").alias("ids")


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(f"{path}/chunks")


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Compute global chunk offsets from cumulative part sizes, collecting one row per part."""
    base_offsets, base = [], 0
    for part, size in sorted(chunks.groupBy("part").sum("n_ids").collect()):
        base_offsets.append((part, base))
        base += size
    offsets_df = create_literal_table(
        chunks.sparkSession, base_offsets, "part int, base bigint"
    )
    joined = lookup_join(chunks, offsets_df, "part", hot=NO_HOT_KEYS)
    start = F.expr("base + part_offset AS start")
    return joined.select("part", "part_offset", start, "n_ids", "n_bytes")


def _encode_part(
    get_encoder: Callable[[], Encoder],
    end_id: int,
    layout: ChunkLayout,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches, "text")
    first_batch = next(slices, None)
    if first_batch is None:
        return
    documents = chain.from_iterable(
        zip(
            batch["doc_id"].to_pylist(),
            get_encoder().ids(batch["text"], end_id).to_pylist(),
        )
        for batch in chain([first_batch], slices)
    )
    for chunk_index, (segments, ids) in enumerate(
        _iter_fixed_size_chunks(documents, layout.chunk_ids)
    ):
        planes = layout.to_planes(ids)
        chunk = {
            "part": first_batch["part"][0].as_py(),
            "part_offset": chunk_index * layout.chunk_ids,
            "n_ids": len(ids) // ID_TYPE.itemsize,
            "n_bytes": sum(map(len, planes)),
            "crc32": zlib.crc32(ids),
            "stretches": segments,
            "planes": planes,
        }
        yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)


def _iter_fixed_size_chunks(
    documents: Iterable[tuple[int | None, bytes]], chunk_size: int
) -> Iterator[tuple[list[tuple], bytes]]:
    """Yield ``(segments, ids)`` for each chunk of ``chunk_size`` ids. The last may be shorter."""
    segments, buffer, offset = [], [], 0
    for doc_id, packed_ids in documents:
        ids = remaining = np.frombuffer(packed_ids, ID_TYPE)
        doc_start = offset
        while len(remaining):
            capacity = chunk_size - offset % chunk_size
            segment_ids = remaining[:capacity]
            remaining = remaining[capacity:]
            segments.append((doc_id, doc_start, len(ids), len(segment_ids)))
            buffer.append(segment_ids)
            offset += len(segment_ids)
            if offset % chunk_size == 0:
                yield segments, b"".join(buffer)
                segments, buffer = [], []
    if buffer:
        yield segments, b"".join(buffer)


def _decode_chunks(layout: ChunkLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (chunk,) = batch[row_index : row_index + 1].to_pylist()
            ids = layout.from_planes(chunk["planes"], chunk["n_ids"])
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"part {chunk['part']} is damaged at id {chunk['part_offset']}"
                )
            start = 0
            for segment in chunk["stretches"]:
                stop = start + segment["length"]
                segment["ids"] = ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
                segment.update(
                    part=chunk["part"], part_offset=chunk["part_offset"] + start
                )
                start = stop
            yield pa.RecordBatch.from_pylist(chunk["stretches"], _DECODED_SCHEMA)
