"""Test the lattice against brute-force segmentation and the model on held-out documents."""

import math
import zlib
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from triloom.llm.corpus import (
    read_corpus_table,
    count_by_stratum,
    sample_training_texts,
)
from triloom.llm.language_id import LanguageModel
from triloom.llm.lattice import Lattice, Vocabulary
from triloom.llm.queries import LANGUAGE_VOCABULARY, language_predictions
from triloom.llm.tokens import resolve_tokenizer_path

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbbb", "é".encode()])
WORDS = [b"a", b"abababa", b"bbbbbb", "abéba".encode(), b"xyz", b"x" * 28 + b"ababab"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (n, piece)
        for n, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(word.removeprefix(piece))
    ]


@pytest.fixture
def probabilities() -> np.ndarray:
    return np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    likelihoods = [
        sum(probabilities[path].prod(axis=0) for path in enumerate_segmentations(w))
        for w in WORDS
    ]
    actual = Lattice(VOCABULARY, pa.array(WORDS)).log_likelihoods(np.log(probabilities))
    assert actual == pytest.approx(np.log(likelihoods))


def test_expected_counts_match_brute_force(probabilities):
    piece_probs = probabilities[:, 0]
    weights = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(piece_probs))
    for word, weight in zip(WORDS, weights):
        paths = enumerate_segmentations(word)
        likelihood = sum(math.prod(piece_probs[path]) for path in paths)
        for path in paths:
            np.add.at(
                expected, path, weight * math.prod(piece_probs[path]) / likelihood
            )
    actual = Lattice(VOCABULARY, pa.array(WORDS)).expected_counts(
        np.log(piece_probs), weights
    )
    assert actual == pytest.approx(expected)


def test_long_word_does_not_lose_segmentations_to_underflow(probabilities):
    piece_probs, length = probabilities[:, 0], 30_000
    prob_b, prob_bbbb = (
        Decimal(piece_probs[VOCABULARY.pieces.index(piece)])
        for piece in (b"b", b"bbbb")
    )
    forward_probs = [0, 0, 0, 1]
    for _ in range(length):
        forward_probs.append(forward_probs[-1] * prob_b + forward_probs[-4] * prob_bbbb)
    lattice = Lattice(VOCABULARY, pa.array([b"b" * length]))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        [float(forward_probs[-1].ln())]
    )
    counts = lattice.expected_counts(np.log(piece_probs), np.ones(1))
    assert counts @ list(map(len, VOCABULARY.pieces)) == pytest.approx(length)


def test_training_sample_is_bounded_and_deduplicated(table):
    rows = (
        [("big", f"text {n}") for n in range(500)]
        + [("small", "copy")] * 9
        + [(None, "none")]
    )
    documents = table("lang string, text string", *rows)
    language = F.col("lang")
    sample = sample_training_texts(
        documents, language, count_by_stratum(documents, language), 40
    ).collect()
    sizes = Counter(row.stratum for row in sample)
    assert (
        sizes.keys() == {"big", "small"}
        and 25 <= sizes["big"] <= 40
        and sizes["small"] == 1
    )


def test_predict_handles_edge_case_documents(table, corpus, odd_corpus, at_scale):
    # Synthetic training sentences.
    english = "the weather is nice and the house is old"
    german = "das Wetter ist schön und alt"
    rows = [("en", english), ("de", german), ("de", None), (None, "nothing to learn")]
    training_data = table("lang string, text string", *rows)
    model = LanguageModel.fit(
        training_data, resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    english_then_german = f"{english} " * 100 + f"{german} " * 900
    documents = odd_corpus.union(corpus((50, "THE HOUSE!"), (51, english_then_german)))
    predicted = model.predict(documents)
    assert_same_rows(
        predicted.drop("lang_pred", "score"), documents.drop("lang_pred", "score")
    )
    results_by_id = {
        row.doc_id: (row.lang_pred, row.score) for row in predicted.collect()
    }
    assert [results_by_id.pop(doc_id) for doc_id in (0, 1, 2, 11)] == [("und", 0.0)] * 4
    assert all(
        lang in ("de", "en") and 0.5 <= score <= 1
        for lang, score in results_by_id.values()
    )
    assert (results_by_id[50][0], results_by_id[51][0]) == ("en", "de")
    assert model.predict(corpus()).isEmpty()


def test_predicts_undetermined_without_training_labels(corpus):
    model = LanguageModel.fit(
        corpus(), resolve_tokenizer_path(LANGUAGE_VOCABULARY), iterations=1
    )
    predicted = model.predict(corpus((1, "word")))
    assert_same_rows(predicted.select("lang_pred", "score"), [("und", 0.0)])


def test_held_out_accuracy_with_masked_labels(spark, medium_data, tmp_path):
    documents = read_corpus_table(spark, medium_data)
    true_labels = {i: lang for i, lang in documents.select("doc_id", "lang").collect()}
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "hidden").otherwise(
        F.col("lang")
    )
    documents.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = language_predictions(spark, str(tmp_path)).where("held_out").collect()
    assert sorted(row.doc_id for row in rows) == sorted(held_out_ids)
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) >= 0.98


def test_duplicates_and_empty_texts_do_not_reduce_sample_size(table):
    def collect_sample(*texts: str | None) -> list[str]:
        documents = table("lang string, text string", *(("en", text) for text in texts))
        sizes = count_by_stratum(documents, F.col("lang"))
        sample = sample_training_texts(documents, F.col("lang"), sizes, 40)
        return sorted(row.text for row in sample.collect())

    texts = [f"text {n}" for n in range(100)]
    sample_from_duplicates = collect_sample(*texts, *[texts[0], None, ""] * 1_000)
    assert len(sample_from_duplicates) == 40
    assert sample_from_duplicates == collect_sample(*texts)
