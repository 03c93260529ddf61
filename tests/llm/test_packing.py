"""Test that sequence packing preserves every token, respects all limits and needs little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS, generate_text
from triloom.llm.corpus import read_corpus_table
from triloom.llm.packing import (
    Limits,
    assemble_sequences,
    pack_bins_by_dot_product,
    pack,
)
from triloom.llm.queries import WORD_TOKENIZER, packing_layout
from triloom.llm.tokens import ID_TYPE, resolve_tokenizer_path


def run_pack(examples, *args, **kwargs):
    return pack(examples, resolve_tokenizer_path(WORD_TOKENIZER), 1, *args, **kwargs)


def validate_sequences(chunks, limits: Limits) -> list[list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, total_tokens = [0, *accumulate(chunk.length for chunk in sequence)]
        assert [chunk.offset for chunk in sequence] == offsets
        assert total_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert (
            sum(chunk.asDict().get("loss_tokens", 0) for chunk in sequence)
            <= limits.loss_tokens
        )
    return list(sequences.values())


def test_dot_product_packing_pairs_complementary_demands():
    demands = np.array([[6, 1], [6, 1], [4, 9], [4, 9], [4, 1]])
    assert list(pack_bins_by_dot_product(demands, np.array([10, 10]))) == [
        [2, 0],
        [3, 1],
        [4],
    ]


def test_packs_each_token_of_edge_case_documents_exactly_once(
    odd_corpus, encode, at_scale
):
    limits = Limits(tokens=256, segments=3, loss_tokens=256)
    chunks = run_pack(odd_corpus, limits, pool_pieces=20).collect()
    validate_sequences(chunks, limits)
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, ID_TYPE).tolist(), chunk.start
        )
    )
    encoded = [
        (doc_id, [*encode(WORD_TOKENIZER, text), 1]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (i, len(ids), *token) for i, ids in encoded for token in enumerate(ids)
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(table, encode):
    # Synthetic prompts and answers.
    rng = random.Random(1)
    limits = Limits(tokens=512, segments=6, loss_tokens=200)
    sizes = [(rng.randrange(40), rng.randrange(25)) for _ in range(300)] + [(5, 150)]
    rows = [
        (n, generate_text(n, prompt_len), generate_text(-n, answer_len))
        for n, (prompt_len, answer_len) in enumerate(sizes)
    ]
    examples = table(
        "doc_id int, question string, text string", *rows, (999, None, None)
    )
    chunks = run_pack(examples, limits, prompt="question").collect()
    sequences = validate_sequences(chunks, limits)
    loss_tokens = (
        sum(len(encode(WORD_TOKENIZER, answer)) + 1 for *_, answer in rows) + 1
    )
    assert sum(chunk.loss_tokens for chunk in chunks) == loss_tokens
    assert {chunk.doc_id for chunk in chunks if chunk.start} == {300}
    lower_bound = max(
        loss_tokens / limits.loss_tokens,
        sum(chunk.length for chunk in chunks) / limits.tokens,
    )
    assert len(sequences) <= 1.15 * lower_bound


def test_heavily_duplicated_row_is_packed_in_bounded_pools(corpus):
    limits = Limits(tokens=8, segments=8, loss_tokens=8)
    chunks = run_pack(corpus(*[(7, "again")] * 400), limits, pool_pieces=10).collect()
    assert len(validate_sequences(chunks, limits)) == 100


def test_sequences_are_assembled_and_padded(corpus, encode):
    chunks = run_pack(corpus((1, "a"), (2, "red fish")), Limits(8, 8, 8))
    (sequence,) = assemble_sequences(chunks, 8, pad_id=9).collect()
    ids = [
        *encode(WORD_TOKENIZER, "red fish"),
        1,
        *encode(WORD_TOKENIZER, "a"),
        1,
        9,
        9,
        9,
    ]
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == ids
    assert_same_rows(sequence.segments, [(0, 3, 3, 2), (3, 2, 2, 1)])


def test_empty_input_produces_no_chunks(corpus):
    assert run_pack(corpus()).isEmpty()


def test_sample_corpus_packing_is_efficient_and_deterministic(
    spark, medium_data, encode, request
):
    chunks = packing_layout(spark, medium_data).collect()
    texts = {
        row.doc_id: row.text for row in read_corpus_table(spark, medium_data).collect()
    }
    ids = {
        i: np.array([*encode(WORD_TOKENIZER, text), 1], ID_TYPE)
        for i, text in texts.items()
    }
    assert all(
        c.ids_crc32 == zlib.crc32(ids[c.doc_id][c.start :][: c.length]) for c in chunks
    )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens >= 0.99 * 2048 * len(validate_sequences(chunks, Limits()))
    request.getfixturevalue("at_scale")
    assert_same_rows(packing_layout(spark, medium_data), chunks)
