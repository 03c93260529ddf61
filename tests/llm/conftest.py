"""Fixtures for small corpora and reference encodings from the ``tokenizers`` library."""

from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.odd_texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS
from triloom.llm.tokens import resolve_tokenizer_path


@pytest.fixture
def corpus(table) -> Callable[..., DataFrame]:
    """``corpus(*rows)`` builds (ID, text) documents with extra columns to test name collisions."""

    def make_corpus(*rows) -> DataFrame:
        extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        extra_columns["lang"] = F.lit(None).cast("string")
        return table("doc_id bigint, text string", *rows).withColumns(extra_columns)

    return make_corpus


@pytest.fixture
def odd_corpus(corpus) -> DataFrame:
    return corpus(*EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def encode() -> Callable[[str, str | None], list[int]]:
    """``encode(tokenizer_file, text)`` returns the reference token IDs for the full text."""
    load = cache(lambda name: Tokenizer.from_file(resolve_tokenizer_path(name)))
    return cache(
        lambda name, text: load(name).encode(text or "", add_special_tokens=False).ids
    )
