"""Tests that token IDs round-trip losslessly through token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS
from triloom.llm.corpus import read_corpus_table
from triloom.llm.queries import WORD_TOKENIZER, token_file_contents
from triloom.llm.token_files import ChunkLayout, TokenFiles, write_token_files
from triloom.llm.tokens import ID_TYPE, resolve_tokenizer_path


def write(documents, output_dir, **layout_options) -> TokenFiles:
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    return write_token_files(
        documents, str(output_dir), path, 2, ChunkLayout(**layout_options)
    )


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, plane_bits):
    layout = ChunkLayout(plane_bits=plane_bits)
    packed = np.array(ids, ID_TYPE).tobytes()
    assert layout.from_planes(layout.to_planes(packed), len(ids)) == packed


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_in_order(
    odd_corpus, encode, tmp_path, at_scale, plane_bits
):
    files = write(odd_corpus, tmp_path, chunk_ids=999, plane_bits=plane_bits)
    rows = files.documents().orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, unpack_ids(row.ids)) for row in rows],
        [
            (doc_id, [*encode(WORD_TOKENIZER, text), 2])
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    doc_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [*doc_ids, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]

    chunks = files.index.orderBy("start").collect()
    assert all(a.n_ids == 999 or a.part != b.part for a, b in zip(chunks, chunks[1:]))
    assert [chunk.start for chunk in chunks] == [
        0,
        *accumulate(c.n_ids for c in chunks),
    ][:-1]


def test_read_range_matches_token_stream_slice(odd_corpus, tmp_path):
    files = write(odd_corpus, tmp_path, chunk_ids=100)
    stream = unpack_ids(
        b"".join(row.ids for row in files.documents().orderBy("start").collect())
    )
    for start, stop in [
        (0, 1),
        (90, 3456),
        (len(stream) - 5, len(stream) + 5),
        (10**9, 10**9 + 1),
    ]:
        segments = sorted(
            files.read_range(start, stop).collect(), key=lambda row: row.start
        )
        assert unpack_ids(b"".join(row.ids for row in segments)) == stream[start:stop]


def test_empty_corpus_output_is_readable_and_cannot_be_overwritten(corpus, tmp_path):
    assert write(corpus(), tmp_path).documents().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write(corpus((1, "again")), tmp_path)


def test_detects_corrupt_chunk(spark, corpus, tmp_path):
    write(corpus((1, "some words")), tmp_path)
    for file in Path(tmp_path, "chunks").glob("part-*"):
        chunks = pq.read_table(file)
        # Simulate corruption with an invalid checksum.
        crc_index = chunks.column_names.index("crc32")
        bad_crc = pc.add(chunks["crc32"], 1)
        pq.write_table(
            chunks.set_column(crc_index, "crc32", bad_crc),
            file.with_name("bad.parquet"),
        )
    with pytest.raises(Exception, match="damaged"):
        TokenFiles(spark, str(tmp_path)).documents().collect()


def test_token_file_contents_on_sample_corpus(spark, small_data, encode):
    expected, start = [], 0
    for row in sorted(read_corpus_table(spark, small_data).collect()):
        ids = np.array([*encode(WORD_TOKENIZER, row.text), 2], ID_TYPE)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(token_file_contents(spark, small_data), expected)
