"""Tests that token IDs and counts match the tokenizer library's output on unsplit texts."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_text
from triloom.llm import tokens
from triloom.llm.corpus import read_corpus_table
from triloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_counts
from triloom.llm.token_counts import count_tokens
from triloom.llm.tokens import (
    ID_TYPE,
    Encoder,
    broadcast_encoder,
    resolve_tokenizer_path,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
FRAGMENTS = [*" \n\t\r\x1c\x85  　́'.,!7sAÉßÿΣ日", "  ", "re", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    packed = text_encoder.ids(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in packed]


@parametrize_tokenizers
@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encode, name, texts):
    assert encode_texts(encoder(name), texts) == [encode(name, text) for text in texts]


@parametrize_tokenizers
def test_full_word_cache_does_not_change_token_ids(encode, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    fresh_encoder = encoder.__wrapped__(name)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_texts(fresh_encoder, texts) == [encode(name, text) for text in texts]
    assert len(fresh_encoder._remembered) <= 50


def test_rejects_tokenizer_that_may_merge_across_whitespace(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        broadcast_encoder(spark, str(tmp_path / "other.json"))


@parametrize_tokenizers
def test_chunked_token_counts_are_exact(corpus, encode, at_scale, name):
    rng = np.random.default_rng(3)
    random_texts = ["".join(rng.choice(FRAGMENTS, 500)) for _ in range(40)]
    long_word_text = f"{generate_text(7, 40)} {'z' * 150} {generate_text(8, 200)}"
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(random_texts, 100),
        (98, " " * 700),
        (99, long_word_text),
    ]
    counts = count_tokens(corpus(*rows), resolve_tokenizer_path(name), 64, 32).collect()
    assert_same_rows(
        [row[:3] for row in counts],
        [(i, len((text or "").encode()), len(encode(name, text))) for i, text in rows],
    )
    overlaps = {row.doc_id: row.overlap for row in counts}
    assert (overlaps[3], overlaps[13], overlaps[99]) == (None, 32, 256)


def test_count_tokens_handles_empty_corpus(corpus):
    assert count_tokens(corpus(), resolve_tokenizer_path(BYTE_TOKENIZER)).isEmpty()


def test_token_counts_on_sample_corpus(spark, medium_data, encode):
    expected = [
        (row.doc_id, len(row.text.encode()), n_tokens, n_tokens > 512)
        for row in read_corpus_table(spark, medium_data).collect()
        for n_tokens in [len(encode(BYTE_TOKENIZER, row.text))]
    ]
    assert_same_rows(token_counts(spark, medium_data), expected)
