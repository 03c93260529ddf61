"""Tests for PII patterns, the semi-CRF and redaction. All PII and credentials are synthetic."""

import hashlib
import re
import string
import time
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS, generate_text
from triloom.llm.corpus import read_corpus_table
from triloom.llm.pii import spans as span_features
from triloom.llm.pii.detector import PiiDetector, bootstrap_examples
from triloom.llm.pii.patterns import PATTERN_KINDS, find_pattern_spans
from triloom.llm.pii.semi_crf import FEATURE_BITS, Segment, SemiCrf
from triloom.llm.pii.spans import Passage, candidates, may_hold_entity, split_passages
from triloom.llm.queries import personal_data_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (_1é٣",
    "0.",
    "1.2.",
    "256",
    "0007",
    "@b.c",
    "4" + "1" * 15,
    "+49 30 123456",
]
# Synthetic edge cases: unusual letters, digits and whitespace, cue words, and a very long word.
EDGE_CASE_FRAGMENTS = [*FRAGMENTS, *"\n\t\0\x1f\u00a0İßǅ²½中"]
EDGE_CASE_FRAGMENTS += [" is", " ON", " Ann", " eBay", " so", "y" * 300]
# (sentence, entity kind) pairs, with the entity marked by angle brackets.
UNSEEN_PII_CASES = [
    ("Reach us on <(212) 555-0188> after noon.", "telephone"),
    ("The card <4000 1234 5678 9011> was refused.", "account"),
    ("Her number is <078-05-1120>, it seems.", "ssn"),
    ("He was born on <12/04/1988> in the north.", "birthdate"),
    ("They moved to <48 Willow Road> last spring.", "address"),
    ("We spoke with Mrs. <Edda Marsh> about it.", "name"),
    ("Write to <edda [at] example [dot] org> today.", "mailbox"),
    ("The host <2001:0db8:85a3:0000:0000:8a2e:0370:7334> is down.", "host"),
    ('Set token = "<9f86d081884c7d659a2feaa0c55ad015a3bf4f1b>" first.', "secret"),
]
# Synthetic cases in the same format, containing no digits or at signs.
DIGIT_FREE_PII_CASES = [
    ("Log in with password: <kQzTrbWnXpLa> today.", "secret"),
    ("Write to <edda [AT] example [DOT] org> today.", "mailbox"),
    ("We spoke with MRS. <Edda Marsh> about it.", "name"),
    ("We spoke with mrs. <Edda Marsh> about it.", "name"),
]
NON_PII_TEXTS = [
    "In 1999 some 12,500 people paid $19.99 for version 3.1 of it.",
    "The meeting on 2021-10-04 ran from 10:30 to 11:45, see page 17 of 240.",
    "Licensed under CC BY-SA 4.0.",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
            return (
                16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
            )
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def reference_candidates(text: str):
    """Yield (length, start, features) for each candidate span, computed without vectorization."""

    def mix(first: int, *rest: int) -> int:
        mixed = first * 0x9E3779B97F4A7C15 % 2**64
        return mix((mixed ^ mixed >> 29) + rest[0] + 1, *rest[1:]) if rest else mixed

    def get_kind_and_shape(token: str) -> tuple[str, str]:
        if not token.isalnum():
            return token, token
        if token.isdigit():
            return "number", f"{min(len(token), 24)} digits"
        if any(map(str.isdigit, token)):
            return "mixed", f"mixed {min(len(token).bit_length(), 6)}"
        return (
            "small" if token.islower() else "title" if token.istitle() else "capitals",
        ) * 2

    spaces, tokens = zip(
        *re.findall(r"(\s*)([^\W_]+|\S)", " " + text.lstrip()), ("", "")
    )
    gaps = [2 if "\n" in space else len(space[:1]) for space in spaces]
    kinds, shapes = zip(
        *([crc32(x.encode()) for x in get_kind_and_shape(token)] for token in tokens)
    )
    for start, first_token in enumerate(tokens[:-1]):
        words = [
            "",
            "",
            *(token.lower() for token in tokens[:start] if token.isalnum()),
        ]
        cue = crc32(
            " ".join(words[-2:] if words[-1] in ("is", "on") else words[-1:]).encode()
        )
        shape_hash = kind_hash = 0
        for last in range(
            start, min(start + span_features.MAX_ENTITY_TOKENS, len(tokens) - 1)
        ):
            span_tokens, inner_gaps = tokens[start : last + 1], [
                0,
                *gaps[start + 1 : last + 1],
            ]
            shape_hash = mix(shape_hash, inner_gaps[-1], shapes[last])
            kind_hash = mix(kind_hash, inner_gaps[-1], kinds[last])
            chars = "".join(span_tokens)
            n_gaps = min(sum(inner_gaps), 6)
            n_digits = sum(map(str.isdigit, chars))
            digit_ratio_bin = 4 * n_digits // len(chars) + (n_digits > 0)
            punct_mask = sum(
                {
                    1 << 1 + string.punctuation.find(x)
                    for x in span_tokens
                    if not x.isalnum()
                }
            )
            feature_parts = {
                0: [shape_hash],
                1: [kind_hash],
                2: [min(n_digits, 24), digit_ratio_bin],
                3: [min(len(chars) // 4, 12), n_gaps, digit_ratio_bin],
                4: [punct_mask, n_gaps],
                6: [cue, digit_ratio_bin],
                10: [shapes[start], digit_ratio_bin],
                11: [crc32(tokens[last].lower().encode()), digit_ratio_bin],
                5: [cue],
                7: [kinds[start - 1], gaps[start]],
                8: [kinds[start - 1], gaps[start], kinds[start]],
                9: [kinds[last], gaps[last + 1], kinds[last + 1]],
            }
            if (first_token.isalnum() or first_token in "+(") and span_tokens[
                -1
            ].isalnum():
                if 2 not in inner_gaps:
                    features = [
                        mix(*parts, n) >> 64 - FEATURE_BITS
                        for n, parts in feature_parts.items()
                    ]
                    yield len(span_tokens), start, features


def enumerate_segmentations(
    scores: np.ndarray, transitions: np.ndarray, start=0, prev_label=0
):
    """Yield (score, entities) for every possible segmentation of a single passage."""
    if start == scores.shape[1]:
        yield 0.0, []
        return
    for length, label in np.argwhere(scores[:, start, 0] > -1e6).tolist():
        segment_score = scores[length, start, 0, label] + transitions[prev_label, label]
        entities = [Segment(0, start, length + 1, label)] if label else []
        for score, rest in enumerate_segmentations(
            scores, transitions, start + length + 1, label
        ):
            yield segment_score + score, entities + rest


@pytest.fixture(scope="module")
def detector(spark, small_data) -> PiiDetector:
    return PiiDetector.fit(bootstrap_examples(read_corpus_table(spark, small_data)))


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert list(find_pattern_spans(text)) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_long_runs():
    text = " x ".join(
        ["a" * 300_000 + "@", "7" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    )
    start = time.process_time()
    assert list(find_pattern_spans(text)) == []
    assert time.process_time() - start < 20


@pytest.mark.parametrize("seed", range(3))
def test_decode_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = SemiCrf(rng.normal(0, 0.3, (2**FEATURE_BITS, 3)), rng.normal(0, 1, (3, 3)))
    spans = candidates([Passage.whole("call 555-0188 now\nor never")])
    segmentations = list(
        enumerate_segmentations(model.scores(spans), model.transitions)
    )
    assert list(model.decode(spans)) == max(segmentations)[1]

    actual, _ = model.marginals(spans)
    expected = np.zeros_like(actual)
    normalizer = sum(np.exp(score) for score, _ in segmentations)
    for score, entities in segmentations:
        for _, start, length, label in entities:
            expected[length - 1, start, 0, label] += np.exp(score) / normalizer
    assert actual[..., 1:] == pytest.approx(expected[..., 1:], abs=1e-9)


def test_detects_boundaries_and_kinds_of_unseen_entities(detector, corpus):
    texts = [re.sub("[<>]", "", text) for text, _ in UNSEEN_PII_CASES] + NON_PII_TEXTS
    expected = [
        [(kind, text.index("<"), text.index(">") - 1)]
        for text, kind in UNSEEN_PII_CASES
    ]
    actual_df = detector.find(corpus(*enumerate(texts))).select("doc_id", "spans")
    assert_same_rows(actual_df, enumerate(expected + [[]] * len(NON_PII_TEXTS)))


def test_detects_entities_without_nearby_digits(detector, corpus):
    padded_cases = [
        (f"{'and ' * n_prefix_words}{text}{' and' * 300}", kind)
        for text, kind in DIGIT_FREE_PII_CASES
        for n_prefix_words in (0, *range(248, 257), 700)
    ]
    texts = [re.sub("[<>]", "", text) for text, _ in padded_cases]
    expected = [
        [(kind, text.index("<"), text.index(">") - 1)] for text, kind in padded_cases
    ]
    actual_df = detector.find(corpus(*enumerate(texts))).select("doc_id", "spans")
    assert_same_rows(actual_df, enumerate(expected))


def test_passage_cores_cover_each_token_exactly_once():
    text = f" \n{generate_text(3, 900)} é👩\u00a0a_b\x1f(c)\t\n"
    cores = [
        passage.tokens[passage.core.start : passage.core.stop]
        for passage in split_passages(text)
    ]
    assert sum(cores, []) == [
        match.span() for match in re.finditer(r"[^\W_]+|\S", text)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_prefilter_has_no_false_negatives(seed):
    rng = np.random.default_rng(seed)
    model = SemiCrf(
        rng.normal(-0.4, 0.7, (2**FEATURE_BITS, 3)), rng.normal(0, 1, (3, 3))
    )
    words = [*FRAGMENTS, *generate_text(seed, 40).split(), "\n", "is"]
    batch = [
        Passage.whole(" ".join(rng.choice(words, 1 + n % 4))) for n in range(2_000)
    ]
    with_entity = {entity.passage for entity in model.decode(candidates(batch))}
    retained = set(np.flatnonzero(may_hold_entity(batch, model)))
    assert set() < with_entity <= retained < set(range(len(batch)))


def test_prefilter_skips_full_feature_extraction_for_low_scoring_spans(monkeypatch):
    model = SemiCrf(np.full((2**FEATURE_BITS, 3), -1.0), np.zeros((3, 3)))
    passage = Passage.whole("so it goes, " * 500)
    original_feature = span_features._feature
    hash_counts = []

    def feature_spy(feature_id: int, *parts: np.ndarray) -> np.ndarray:
        hash_counts.append(parts[0].size)
        return original_feature(feature_id, *parts)

    monkeypatch.setattr(span_features, "_feature", feature_spy)
    assert not may_hold_entity([passage], model).any()
    assert sum(hash_counts) < 4 * span_features.MAX_ENTITY_TOKENS * len(passage.pieces)


def test_prefilter_bounds_hashes_per_word_and_span_on_prose(monkeypatch):
    model = SemiCrf(np.full((2**FEATURE_BITS, 3), -1.0), np.zeros((3, 3)))
    words = ["qz" + "".join(letters) for letters in product("abcdéfgH", repeat=4)]
    mix = span_features._mix
    mix_sizes = []
    crc_calls = []
    monkeypatch.setattr(
        span_features, "_mix", lambda *a: mix_sizes.append(a[0].size) or mix(*a)
    )
    monkeypatch.setattr(
        span_features, "crc32", lambda data: crc_calls.append(data) or crc32(data)
    )
    assert not may_hold_entity([Passage.whole(" ".join(words))], model).any()
    assert len(crc_calls) < 1.1 * len(words)
    assert sum(mix_sizes) < 4 * span_features.MAX_ENTITY_TOKENS * len(words)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=22).map("".join),
        min_size=1,
    )
)
def test_candidates_match_reference(texts):
    spans = candidates([Passage.whole(text) for text in texts])
    actual = dict(
        zip(map(tuple, np.argwhere(spans.allowed).tolist()), spans.features.tolist())
    )
    assert actual == {
        (length - 1, start, passage_index): features
        for passage_index, text in enumerate(texts)
        for length, start, features in reference_candidates(text)
    }


def test_blockwise_prefilter_matches_exhaustive_scoring(monkeypatch):
    monkeypatch.setattr(span_features, "_TOKENS_PER_BLOCK", 20)
    monkeypatch.setattr(span_features, "_STARTS_SCORED_AT_ONCE", 3)
    rng = np.random.default_rng(7)
    model = SemiCrf(rng.normal(-0.4, 0.7, (2**FEATURE_BITS, 3)), np.zeros((3, 3)))
    batch = [
        Passage.whole("".join(rng.choice(EDGE_CASE_FRAGMENTS, n % 40)))
        for n in range(400)
    ]
    spans = candidates(batch)
    length_indices, _, passage_indices = np.nonzero(spans.allowed)
    expected = set(
        passage_indices[model.may_win(length_indices + 1, list(spans.features.T))]
    )
    assert set(np.flatnonzero(may_hold_entity(batch, model))) == expected
    assert 50 < len(expected) < 350


def test_find_handles_blank_and_duplicate_rows(detector, corpus):
    blank_rows = [(1, None), (2, ""), (None, " \n ")]
    assert_same_rows(detector.find(corpus(*blank_rows)).select("spans"), [[[]]] * 3)
    actual_df = detector.find(
        corpus(*blank_rows, *[(1, "We spoke with Mrs. Edda Marsh about it.")] * 2)
    )
    expected = [(doc_id, []) for doc_id, _ in blank_rows] + [
        (1, [("name", 19, 29)])
    ] * 2
    assert_same_rows(actual_df.select("doc_id", "spans"), expected)


def test_redacts_entire_documents_and_preserves_rows_without_pii(
    detector, corpus, at_scale
):
    filler = generate_text(5, 20_000)
    entry = "item 7 call (212) 555-0188 or "
    rows = [
        (50, f"é👩 {filler} ann@example.org", f"é👩 {filler} [EMAIL]"),
        (51, "from ann@10.0.0.1 today", "from [EMAIL] today"),
        (None, entry * 200, "item 7 call [TELEPHONE] or " * 200),
    ]
    documents = corpus(*EDGE_CASE_ROWS, *(row[:2] for row in rows))
    assert_same_rows(
        detector.redact(documents), corpus(*EDGE_CASE_ROWS, *(row[::2] for row in rows))
    )


def test_bootstraps_examples_from_edge_case_and_empty_corpora(corpus, odd_corpus):
    for documents in (odd_corpus, corpus()):
        fitted_detector = PiiDetector.fit(bootstrap_examples(documents, count=40))
        assert (
            fitted_detector.kinds
            and fitted_detector.find(documents).count() == documents.count()
        )


def test_patterns_apply_without_training_examples(corpus):
    untrained_detector = PiiDetector.fit(bootstrap_examples(corpus(), count=1).limit(0))
    actual_df = untrained_detector.find(corpus((1, "at 10.0.0.1 or 10.0.0.256")))
    assert_same_rows(actual_df.select("spans"), [[[("ip", 3, 11)]]])


def test_personal_data_spans_on_sample_corpus(spark, medium_data):
    texts = {
        row.doc_id: row.text for row in read_corpus_table(spark, medium_data).collect()
    }
    rows = personal_data_spans(spark, medium_data).collect()
    expected = set()
    predicted = set()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text, base_spans = texts[row.doc_id], reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in PATTERN_KINDS
        ]
        assert row.spans.startswith(serialized)
        model_spans = re.findall(r":(\d+):(\d+)", row.spans.removeprefix(serialized))
        predicted |= {(row.doc_id, int(start), int(end)) for start, end in model_spans}
        matches = re.finditer(r"\b(\d{16}|[0-9a-fA-F]{40})\b", text)
        expected |= {
            (row.doc_id, *m.span())
            for m in matches
            if ("card", *m.span()) not in base_spans
        }
    assert len(predicted & expected) >= 0.9 * len(predicted | expected) > 0
