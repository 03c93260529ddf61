"""PII detection for a corpus: train the span model, tag documents, and redact detected spans."""

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.arrays import slice_by_budget
from triloom.llm.corpus import count_by_stratum, sample_training_texts, sanitize_text
from triloom.llm.pii.examples import (
    MAX_EXAMPLE_CHARS,
    Example,
    generate_synthetic_examples,
    extract_pattern_examples,
)
from triloom.llm.pii.patterns import (
    PREFILTER_PATTERN,
    PATTERN_KINDS,
    Span,
    find_pattern_spans,
)
from triloom.llm.pii.semi_crf import Candidates, Segment, SemiCrf
from triloom.llm.pii.spans import Passage, candidates, may_hold_entity, split_passages
from triloom.llm.tasks import map_text_arrays, cache_per_worker
from triloom.operators.sizing import repartition_small_scan
from triloom.scratch import materialize_with_metric
from triloom.sources.literals import create_literal_table

MAX_EXAMPLES = 4_000
CARRIER_TEXTS = 500
EPOCHS = 2
_EXAMPLES_PER_STEP = 40
_TOKENS_PER_BATCH = 8_192
_TOKENS_PER_SCREENING_BATCH = 2**18
_SPANS_SPARK_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Tagger = Callable[[pa.Array], list[list[Span]]]


def bootstrap_examples(
    documents: DataFrame,
    count: int = MAX_EXAMPLES,
    max_source_texts: int = CARRIER_TEXTS,
) -> DataFrame:
    """Generate about ``count`` rows of ``text`` and ``spans`` from up to ``max_source_texts`` texts.

    Falls back to a built-in sentence as context if the corpus has no usable text.
    """
    spark = documents.sparkSession
    stratum = F.lit("all")
    stratum_counts = count_by_stratum(documents, stratum)
    sample = sample_training_texts(
        documents, stratum, stratum_counts, max_source_texts
    ).select("text")
    source_texts, num_texts = materialize_with_metric(
        sample.union(create_literal_table(spark, [[""]], "text string")), F.count("*")
    )
    generate = partial(_generate_examples, -(-count // num_texts))
    examples = map_text_arrays(
        generate,
        f"array<struct<text: string, spans: {_SPANS_SPARK_TYPE}>>",
        F.col("text"),
    )
    return source_texts.select(F.inline(examples))


@dataclass(frozen=True)
class PiiDetector:
    """Detect PII with regex patterns and a model whose label ``n`` maps to ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    model: SemiCrf

    @classmethod
    def fit(
        cls, annotated: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "PiiDetector":
        """Train on up to ``max_examples`` rows, each with a short ``text`` and all its ``spans``.

        Rows are sampled by hash. Rows with a null in either column are skipped, and a text longer
        than ``MAX_EXAMPLE_CHARS`` characters raises an error. Annotated spans that are not valid
        candidates are labeled ``OUTSIDE``.
        """
        length_error = F.raise_error(
            F.lit(f"cut examples to {MAX_EXAMPLE_CHARS} characters")
        )
        text = F.when(F.length("text") > MAX_EXAMPLE_CHARS, length_error).otherwise(
            F.col("text")
        )
        valid_df = annotated.dropna(subset=["text", "spans"]).select(
            text.alias("text"), "spans"
        )
        sampled_rows = valid_df.orderBy(F.xxhash64("text", "spans")).take(max_examples)
        examples = [
            (row.text, [Span(*span) for span in row.spans]) for row in sampled_rows
        ]
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        batches = EPOCHS * [
            _build_training_batch(examples[start : start + _EXAMPLES_PER_STEP], kinds)
            for start in range(0, len(examples), _EXAMPLES_PER_STEP)
        ]
        random.Random(0).shuffle(batches)
        return cls(kinds, SemiCrf.fit(batches, 1 + len(kinds)))

    def find(self, documents: DataFrame) -> DataFrame:
        """Add a ``spans`` column: an array of ``kind``, ``start`` and ``end`` (in code points).

        Pattern matches come first, ordered by kind as in ``PATTERN_KINDS`` and then by start. Model
        predictions follow, ordered by kind and start, excluding any fully covered by pattern matches.

        Null or empty texts have no spans, and long texts are not truncated. Rows with null or
        duplicate ids are all processed, an existing ``spans`` column is replaced, and empty input
        returns no rows. Segmentation ties are broken in favor of the ``OUTSIDE`` label.
        """
        spans = self._tagged(documents, _detect_spans_batch, _SPANS_SPARK_TYPE)
        return repartition_small_scan(documents, "doc_id").withColumn("spans", spans)

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged. Texts without spans, including nulls, are unchanged.
        """
        redacted = self._tagged(documents, _redact_batch, "string")
        return repartition_small_scan(documents, "doc_id").withColumn(
            "text", F.coalesce(redacted, "text")
        )

    def _tagged(
        self,
        documents: DataFrame,
        batch_fn: Callable[[Tagger, pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        model_params = self.model.weights, self.model.transitions
        get_model = cache_per_worker(documents.sparkSession, SemiCrf, *model_params)
        return map_text_arrays(
            partial(batch_fn, partial(_tag, get_model, self.kinds)),
            return_type,
            sanitize_text(),
        )


def is_proven(span: Column) -> Column:
    return span["kind"].isin(*PATTERN_KINDS)


def _generate_examples(count_per_text: int, texts: pa.Array) -> pa.Array:
    examples = [
        [
            *islice(extract_pattern_examples(text), count_per_text),
            *islice(generate_synthetic_examples(text), count_per_text),
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(
        examples, pa.list_(pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE}))
    )


def _build_training_batch(
    examples: list[Example], kinds: tuple[str, ...]
) -> tuple[Candidates, list[Segment]]:
    batch = [Passage.whole(text) for text, _ in examples]
    spans, entities = candidates(batch), []
    for passage_idx, (passage, (_, gold_spans)) in enumerate(zip(batch, examples)):
        for kind, start, end in gold_spans:
            token_indices = [
                i for i, (a, b) in enumerate(passage.tokens) if a < end and b > start
            ]
            length = len(token_indices)
            if (
                0 < length <= len(spans.allowed)
                and spans.allowed[length - 1, token_indices[0], passage_idx]
            ):
                entities.append(
                    Segment(
                        passage_idx, token_indices[0], length, 1 + kinds.index(kind)
                    )
                )
    return spans, entities


def _tag(
    model: Callable[[], SemiCrf], kinds: tuple[str, ...], texts: pa.Array
) -> list[list[Span]]:
    """Return the PII spans of each text, decoding only windows that pass score-based screening."""
    text_list = texts.to_pylist()
    candidate_windows = []
    windows = [
        (row, passage)
        for row, text in enumerate(text_list)
        for passage in split_passages(text)
    ]
    token_counts = np.array([len(passage.pieces) for _, passage in windows], np.int64)
    for block in slice_by_budget(token_counts, _TOKENS_PER_SCREENING_BATCH):
        batch = windows[block]
        candidate_windows += compress(
            batch, may_hold_entity([passage for _, passage in batch], model())
        )

    model_spans: list[list[Span]] = [[] for _ in text_list]
    for batch in _batch_by_length(candidate_windows):
        for passage_idx, start, length, label in model().decode(
            candidates([passage for _, passage in batch])
        ):
            row, passage = batch[passage_idx]
            if start in passage.core:
                (char_start, _), (_, char_end) = (
                    passage.tokens[start],
                    passage.tokens[start + length - 1],
                )
                model_spans[row].append(Span(kinds[label - 1], char_start, char_end))

    all_spans: list[list[Span]] = [[] for _ in text_list]
    may_match = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    for row, text in enumerate(text_list):
        is_covered = np.zeros(len(text), bool)
        for span in find_pattern_spans(text) if may_match[row] else ():
            all_spans[row].append(span)
            is_covered[span.start : span.end] = True
        all_spans[row] += sorted(
            s for s in model_spans[row] if not is_covered[s.start : s.end].all()
        )
    return all_spans


def _batch_by_length(
    windows: list[tuple[int, Passage]],
) -> Iterator[list[tuple[int, Passage]]]:
    """Batch passages of similar length to minimize padding, within a token budget per batch."""
    windows = sorted(windows, key=lambda window: len(window[1].pieces))
    while windows:
        batch_size = max(1, _TOKENS_PER_BATCH // len(windows[-1][1].pieces))
        yield windows[-batch_size:]
        del windows[-batch_size:]


def _detect_spans_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
    return pa.array(tagger(texts), _SPANS_ARROW_TYPE)


def _redact_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
    """Redact a batch, returning null for unchanged texts to avoid sending them back to the JVM."""
    redacted = [
        _redact_spans(texts[row].as_py(), spans) if spans else None
        for row, spans in enumerate(tagger(texts))
    ]
    return pa.array(redacted, pa.string())


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
