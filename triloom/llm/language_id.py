"""Identify languages using unigram models over a fixed, shared vocabulary of subword pieces.

Each language has its own piece probabilities, learned by expectation maximisation. A text's
likelihood is summed over all segmentations of its words, so no language is scored on a segmentation
that favours another. The forward algorithm computes this sum in linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.llm.arrays import Parts, slice_by_budget, strip_punctuation, split_words
from triloom.llm.corpus import (
    count_by_stratum,
    sample_training_texts,
    row_as_struct,
    sanitize_text,
)
from triloom.llm.lattice import Lattice, Vocabulary, read_pieces
from triloom.llm.tasks import map_text_arrays, cache_per_worker, sum_over_batches
from triloom.operators.sizing import repartition_small_scan
from triloom.scratch import materialize

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1_000
ITERATIONS = 3
SMOOTHING = 0.01
# Size budget per lattice: total word bytes times the number of languages.
_LATTICE_CELLS = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier. ``probabilities`` has shape (pieces, languages)."""

    languages: list[str]
    priors: np.ndarray
    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        vocabulary_path: str,
        texts_per_language: int = TEXTS_PER_LANGUAGE,
        iterations: int = ITERATIONS,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

        Priors use all labelled rows. Piece probabilities use at most ``texts_per_language``
        distinct, untruncated texts per language. ``vocabulary_path`` is a byte-level rank file.
        """
        spark = labelled.sparkSession
        language = F.col("lang").cast("string")
        doc_counts = count_by_stratum(labelled, language)
        sample = sample_training_texts(
            labelled, language, doc_counts, texts_per_language
        )
        repartitioned = sample.repartition(
            spark.sparkContext.defaultParallelism, "text"
        )
        word = F.explode(
            map_text_arrays(_word_lists, "array<string>", F.col("text"))
        ).alias("word")
        words = materialize(
            repartitioned.select("stratum", word).groupBy("stratum", "word").count()
        )

        pieces = Vocabulary(read_pieces(vocabulary_path)).pieces
        get_vocabulary = cache_per_worker(spark, Vocabulary, pieces)
        probabilities = np.full((len(pieces), len(doc_counts)), 1 / len(pieces))
        for _ in range(iterations):
            get_log_probs = cache_per_worker(
                spark, np.asfortranarray, np.log(probabilities)
            )
            e_step = partial(
                _expected_counts, get_vocabulary, list(doc_counts), get_log_probs
            )
            piece_counts = (
                sum_over_batches(words, e_step, probabilities.shape) + SMOOTHING
            )
            probabilities = piece_counts / piece_counts.sum(axis=0)
        priors = np.array(
            [count / sum(doc_counts.values()) for count in doc_counts.values()]
        )
        return cls(list(doc_counts), priors, pieces, probabilities)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its posterior ``score``, based on ``text``.

        Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the
        model has no languages. Long texts and words are not truncated, and ties are broken
        alphabetically. Rows with null or duplicate ids are scored independently, existing
        ``lang_pred`` and ``score`` columns are overwritten, and empty input returns no rows.
        """
        spark = documents.sparkSession
        get_vocabulary = cache_per_worker(spark, Vocabulary, self.pieces)
        get_log_probs = cache_per_worker(spark, np.log, self.probabilities)
        classify = partial(
            _classify, get_vocabulary, self.languages, self.priors, get_log_probs
        )
        prediction = map_text_arrays(
            classify, "lang_pred string, score double", sanitize_text()
        )
        scored = repartition_small_scan(documents, "doc_id").select(
            row_as_struct(documents), prediction.alias("is")
        )
        row = F.col("row").withField("lang_pred", F.col("is.lang_pred"))
        return scored.select(
            row.withField("score", F.col("is.score")).alias("row")
        ).select("row.*")


def _extract_words(texts: pa.Array) -> Parts:
    """Extract lowercased runs of letters. Digits and punctuation carry little language signal."""
    return split_words(strip_punctuation(texts, keep_digits=False))


def _word_lists(texts: pa.Array) -> pa.Array:
    words = _extract_words(texts)
    return pa.ListArray.from_arrays(words.bounds.astype(np.int32), words.values)


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield size-bounded lattices, prefixing each word with a space as the word-start marker."""
    prefixed = pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
    for chunk in slice_by_budget(
        np.asarray(pc.binary_length(prefixed)), _LATTICE_CELLS // n_models
    ):
        yield chunk, Lattice(vocabulary, prefixed[chunk])


def _expected_counts(
    get_vocabulary: Callable[[], Vocabulary],
    languages: list[str],
    get_log_probs: Callable[[], np.ndarray],
    words: pa.RecordBatch,
) -> np.ndarray:
    counts = np.zeros(get_log_probs().shape)
    for language in words["stratum"].unique().to_pylist():
        lang_words = words.filter(pc.equal(words["stratum"], language))
        lang_index = languages.index(language)
        for chunk, lattice in _build_lattices(get_vocabulary(), lang_words["word"], 1):
            weights = np.asarray(lang_words["count"])[chunk]
            counts[:, lang_index] += lattice.expected_counts(
                get_log_probs()[:, lang_index], weights
            )
    return counts


def _classify(
    get_vocabulary: Callable[[], Vocabulary],
    languages: list[str],
    priors: np.ndarray,
    get_log_probs: Callable[[], np.ndarray],
    texts: pa.Array,
) -> pa.StructArray:
    words = _extract_words(texts)
    lang_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages and len(words.values):
        lattices = _build_lattices(get_vocabulary(), words.distinct, len(languages))
        word_log_probs = np.concatenate(
            [lattice.log_likelihoods(get_log_probs()) for _, lattice in lattices]
        )
        text_log_probs = [
            np.bincount(words.owner, log_probs[words.codes], len(texts))
            for log_probs in word_log_probs.T
        ]
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        log_joint = np.column_stack(text_log_probs)[has_letter] + np.log(priors)
        lang_indices[has_letter] = log_joint.argmax(axis=1)
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays([labels, scores.round(9)], ["lang_pred", "score"])
