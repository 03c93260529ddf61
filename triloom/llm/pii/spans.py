"""Generate candidate entity spans and extract their span-level features."""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate
from operator import add, and_, or_
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from triloom.llm.arrays import slice_by_budget, sizes_to_offsets
from triloom.llm.pii.semi_crf import FEATURE_BITS, Candidates, SemiCrf

MAX_ENTITY_TOKENS = 16
_PIECE = re.compile(r"\s*+(?:[^\W_]+|\S)")
_WINDOW_TOKENS = 256
_MARGIN_TOKENS = 2 * MAX_ENTITY_TOKENS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GLUED, _SPACED, _NEW_LINE = range(3)
_ZERO = np.zeros(1, np.uint64)
_MAX_GAPS = 6
_MAX_WIDTH_BUCKET = 12
_TOKENS_PER_BLOCK = 32_768
_STARTS_SCORED_AT_ONCE = 1_024


@dataclass(frozen=True)
class Passage:
    """A token window starting at character ``offset``. It owns the spans that start in ``core``.

    Each item in ``pieces`` is a token with its leading whitespace.
    """

    offset: int
    pieces: list[str]
    core: range

    @classmethod
    def whole(cls, text: str) -> "Passage":
        pieces = _PIECE.findall(text.rstrip())
        return cls(0, pieces, range(len(pieces)))

    @cached_property
    def tokens(self) -> list[tuple[int, int]]:
        """The (start, end) character offsets of each token in the source text."""
        _, *ends = accumulate(map(len, self.pieces), initial=self.offset)
        return [
            (end - len(piece.lstrip()), end) for piece, end in zip(self.pieces, ends)
        ]


def split_passages(text: str) -> Iterator[Passage]:
    """Tokenize a text into passages, using overlapping windows to bound memory on long texts."""
    pieces, offset = Passage.whole(text).pieces, 0
    for core_start in range(0, len(pieces), _WINDOW_TOKENS):
        left_margin = min(core_start, _MARGIN_TOKENS)
        window = pieces[
            core_start - left_margin : core_start + _WINDOW_TOKENS + _MARGIN_TOKENS
        ]
        yield Passage(offset, window, range(left_margin, left_margin + _WINDOW_TOKENS))
        offset += sum(map(len, window[: left_margin + _WINDOW_TOKENS - _MARGIN_TOKENS]))


def candidates(batch: Sequence[Passage]) -> Candidates:
    """Return all single-line candidate spans of up to ``MAX_ENTITY_TOKENS`` tokens, with features.

    A candidate starts with a letter, digit, ``+`` or ``(``, and ends with a letter or digit.
    """
    attributes = _TokenAttributes(batch)
    tokens = attributes.tokens(slice(0, len(batch)))
    sizes = attributes.sizes
    # Pad short passages by repeating their empty sentinel token, which cannot start a span.
    starts = attributes.bounds[:-1] + np.minimum(
        np.arange(sizes.max())[:, None], sizes - 1
    )
    allowed = _candidate_mask(tokens).take(starts, axis=1)
    return Candidates(
        allowed, np.column_stack(_extract_features(tokens, starts, allowed))
    )


def may_hold_entity(batch: Sequence[Passage], model: SemiCrf) -> np.ndarray:
    """Return a per-passage mask that is False where decoding is guaranteed to find no entities.

    Only spans that pass a cheap upper-bound prefilter get full feature extraction and per-label
    scoring. Large batches benefit more from token deduplication, and are processed in small blocks.
    """
    attributes = _TokenAttributes(batch)
    needs_decoding = np.zeros(len(batch), bool)
    for block in slice_by_budget(attributes.sizes, _TOKENS_PER_BLOCK):
        tokens = attributes.tokens(block)
        ends = attributes.sizes[block].cumsum()
        needs_scoring = _prefilter_spans(tokens, model)
        candidate_starts = np.flatnonzero(needs_scoring.any(axis=0))
        for offset in range(0, len(candidate_starts), _STARTS_SCORED_AT_ONCE):
            starts = candidate_starts[offset : offset + _STARTS_SCORED_AT_ONCE]
            span_mask = needs_scoring.take(starts, axis=1)
            row, column = np.nonzero(span_mask)
            above_threshold = model.may_win(
                row + 1, _extract_features(tokens, starts, span_mask)
            )
            needs_decoding[
                block.start
                + np.searchsorted(ends, starts[column[above_threshold]], "right")
            ] = True
    return needs_decoding


def _prefilter_spans(tokens: np.ndarray, model: SemiCrf) -> np.ndarray:
    """Return a [length - 1, start] mask of candidates that have a digit or may pass the threshold.

    Most spans have no digits and miss the score threshold even with each feature's maximum weight.
    Eight of their twelve features depend on a single endpoint and are scored once for all lengths.
    Their token kinds equal their shapes, and the punctuation feature is scored only where the
    maximum weight could push the span over the threshold.
    """
    cue, gap, word, chars, kind, shape, digits, punct, _, _ = tokens
    allowed = _candidate_mask(tokens)
    size = len(gap) - 1 - MAX_ENTITY_TOKENS
    first = slice(1, size + 1)
    start_features = _start_features(kind[:size], gap[first], kind[first], cue[first])
    digit_free_features = [
        _feature(2, _ZERO, _ZERO),
        _feature(6, cue, _ZERO),
        _feature(10, shape, _ZERO),
    ]
    start_bound = (
        model.ceiling(start_features) + model.ceiling(digit_free_features)[first]
    )
    end_bound = model.ceiling(
        [_feature(11, word[:-1], _ZERO), _end_feature(kind[:-1], gap[1:], kind[1:])]
    )
    extent_bound = model.ceiling([_digit_free_extent_features()])

    # Widths and gap counts are capped, so they fit in small integer dtypes.
    n_chars = _accumulate_rows(
        add,
        _last_token_values(np.minimum(chars, 4 * _MAX_WIDTH_BUCKET).astype(np.uint16)),
    )
    n_gaps = np.minimum(
        _accumulate_rows(add, _inner_gaps(_last_token_values(gap.astype(np.uint8)))),
        _MAX_GAPS,
    )
    extents = _width_bucket(n_chars) * (_MAX_GAPS + 1) + n_gaps

    needs_scoring = allowed & _accumulate_rows(or_, _last_token_values(digits > 0))
    shape_hashes = span_punct = np.zeros(size, np.uint64)
    for row, length in enumerate(range(1, MAX_ENTITY_TOKENS + 1)):
        last = slice(length, length + size)
        threshold = model.bars(length).min()
        shape_hashes = _mix(
            shape_hashes, gap[last] if length > 1 else _ZERO, shape[last]
        )
        span_punct = span_punct | punct[last]
        starts = np.flatnonzero(allowed[row])
        candidate_shapes = shape_hashes[starts]
        upper_bound = (start_bound + end_bound[last] + extent_bound.take(extents[row]))[
            starts
        ]
        upper_bound += model.ceiling(
            [_feature(0, candidate_shapes), _feature(1, candidate_shapes)]
        )
        viable_idx = np.flatnonzero(upper_bound + model.greatest_weight > threshold)
        starts = starts[viable_idx]
        upper_bound = upper_bound[viable_idx]
        upper_bound += model.ceiling(
            [_feature(4, span_punct[starts], n_gaps[row][starts])]
        )
        needs_scoring[row, starts[upper_bound > threshold]] = True
    return needs_scoring


def _candidate_mask(tokens: np.ndarray) -> np.ndarray:
    """Return the mask of candidate spans, indexed by [length - 1, start]."""
    _, gap, _, chars, *_, can_start, can_end = tokens
    is_valid = _last_token_values((gap != _NEW_LINE) & (chars > 0)).copy()
    is_valid[0] = _last_token_values(can_start)[0]
    return _accumulate_rows(and_, is_valid) & _last_token_values(can_end == 1)


def _extract_features(
    tokens: np.ndarray, starts: np.ndarray, span_mask: np.ndarray
) -> list[np.ndarray]:
    """Return hashed features for the candidates at ``starts`` selected by ``span_mask[length - 1]``."""
    cue, gap, word, chars, kind, shape, digits, punct, _, _ = tokens
    positions = np.add.outer(np.arange(1, MAX_ENTITY_TOKENS + 1), starts)
    span_idx = np.flatnonzero(span_mask)
    inner_gaps = _inner_gaps(gap[positions])
    first = positions.take(span_idx % starts.size)
    last = positions.take(span_idx)

    def hash_sequence(attribute: np.ndarray) -> np.ndarray:
        hashes = [np.zeros(starts.shape, np.uint64)]
        for inner_gap, values in zip(inner_gaps, attribute[positions]):
            hashes.append(_mix(hashes[-1], inner_gap, values))
        return np.take(hashes[1:], span_idx)

    n_digits, n_chars = (
        _accumulate_rows(add, counts[positions]).take(span_idx)
        for counts in (digits, chars)
    )
    n_gaps = np.minimum(_accumulate_rows(add, inner_gaps).take(span_idx), _MAX_GAPS)
    digit_ratio_bucket = 4 * n_digits // n_chars + (n_digits > 0)
    return [
        _feature(0, hash_sequence(shape)),
        _feature(1, hash_sequence(kind)),
        _feature(2, np.minimum(n_digits, 24), digit_ratio_bucket),
        _feature(3, _width_bucket(n_chars), n_gaps, digit_ratio_bucket),
        _feature(4, _accumulate_rows(or_, punct[positions]).take(span_idx), n_gaps),
        _feature(6, cue[first], digit_ratio_bucket),
        _feature(10, shape[first], digit_ratio_bucket),
        _feature(11, word[last], digit_ratio_bucket),
        *_start_features(kind[first - 1], gap[first], kind[first], cue[first]),
        _end_feature(kind[last], gap[last + 1], kind[last + 1]),
    ]


def _last_token_values(attribute: np.ndarray) -> np.ndarray:
    """Return the attribute value of each span's last token, indexed by [length - 1, start]."""
    return sliding_window_view(attribute[1:-1], MAX_ENTITY_TOKENS).T


def _inner_gaps(gaps: np.ndarray) -> np.ndarray:
    """Zero out the gap before each span's first token, since it lies outside the span."""
    return np.array([np.zeros_like(gaps[0]), *gaps[1:]])


def _accumulate_rows(op: Callable, rows: np.ndarray) -> np.ndarray:
    """Apply ``op`` cumulatively along axis 0. NumPy's ``accumulate`` is slow on short columns."""
    return np.array(list(accumulate(rows, op)))


def _start_features(
    prev_kind: np.ndarray, gap: np.ndarray, kind: np.ndarray, cue: np.ndarray
) -> list[np.ndarray]:
    return [
        _feature(5, cue),
        _feature(7, prev_kind, gap),
        _feature(8, prev_kind, gap, kind),
    ]


def _end_feature(
    kind: np.ndarray, next_gap: np.ndarray, next_kind: np.ndarray
) -> np.ndarray:
    return _feature(9, kind, next_gap, next_kind)


def _width_bucket(n_chars: np.ndarray) -> np.ndarray:
    return np.minimum(n_chars >> 2, _MAX_WIDTH_BUCKET)


@cache
def _digit_free_extent_features() -> np.ndarray:
    """Return the feature id of each (width bucket, gap count) pair for spans without digits."""
    extents = np.indices((_MAX_WIDTH_BUCKET + 1, _MAX_GAPS + 1), np.uint64)
    return _feature(3, *extents, _ZERO).ravel()


def _feature(number: int, *parts: np.ndarray) -> np.ndarray:
    return (_mix(*parts, np.uint64(number)) >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )


def _mix(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    hashes = first * _HASH_MULTIPLIER
    for other in others:
        hashes ^= hashes >> np.uint64(29)
        hashes += other + np.uint64(1)
        hashes *= _HASH_MULTIPLIER
    return hashes


class _TokenAttributes:
    """Token attributes for a batch of passages, computed once per distinct piece.

    Each passage is followed by an empty sentinel token.
    """

    def __init__(self, batch: Sequence[Passage]):
        pieces = []
        for passage in batch:
            pieces += passage.pieces
            pieces.append("")
        self.sizes = np.array([len(passage.pieces) + 1 for passage in batch])
        self.bounds = sizes_to_offsets(self.sizes)
        for first in self.bounds[:-1][self.sizes > 1]:
            pieces[first] = " " + pieces[first].lstrip()
        self._codes, self._distinct = _encoded(pieces)
        self._traits = _traits(self._distinct)

    def tokens(self, block: slice) -> np.ndarray:
        """Return a matrix with one column per token in ``block``: its cue, gap and other attributes.

        The matrix is zero-padded with one column on the left and ``MAX_ENTITY_TOKENS`` on the right.
        The cue is the nearest preceding word. "Is" and "on" form a bigram with the word before them,
        so that "name is" and "born on" are distinct cues.
        """
        codes = self._codes[self.bounds[block.start] : self.bounds[block.stop]]
        attributes = self._traits.take(codes, axis=0).T
        tokens = np.zeros(
            (1 + len(attributes), 1 + len(codes) + MAX_ENTITY_TOKENS), np.uint64
        )
        tokens[1:, 1:-MAX_ENTITY_TOKENS] = attributes
        cue, _, word, chars, *_, is_word = tokens[:, 1:-MAX_ENTITY_TOKENS]

        # Treat the sentinel as an empty word so cues do not leak into the next passage.
        is_cue = (is_word == 1) | (chars == 0)
        word_codes, cues = codes[is_cue], word[is_cue]
        bigram_idx = np.flatnonzero((cues == crc32(b"is")) | (cues == crc32(b"on")))
        bigrams = zip(
            self._lowered(word_codes[bigram_idx - 1]),
            self._lowered(word_codes[bigram_idx]),
        )
        cues[bigram_idx] = [
            crc32(f"{previous} {current}".encode()) for previous, current in bigrams
        ]
        cue[:] = cues[np.cumsum(is_cue) - is_cue - 1] * (chars > 0)
        return tokens

    def _lowered(self, codes: np.ndarray) -> list[str]:
        return [self._distinct[code].lstrip().lower() for code in codes.tolist()]


def _encoded(texts: list[str]) -> tuple[np.ndarray, list[str]]:
    """Dictionary-encode ``texts`` and return the indices and distinct values."""
    encoded = pa.array(texts, pa.large_string()).dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
    )


def _traits(pieces: list[str]) -> np.ndarray:
    """Return one row per piece with its leading gap and token attributes, or zeros if it is empty."""
    tokens = list(map(str.lstrip, pieces))
    chars = np.fromiter(map(len, tokens), np.uint64)
    word = np.fromiter(map(crc32, map(str.encode, map(str.lower, tokens))), np.uint64)
    gap = np.where(np.fromiter(map(len, pieces), np.uint64) > chars, _SPACED, _GLUED)
    gap[[i for i, piece in enumerate(pieces) if "\n" in piece]] = _NEW_LINE
    # An alphabetic token's shape depends only on its case, so normalize it to one of three forms.
    normalized = [
        (
            ("a" if token.islower() else "A" if token.istitle() else "AA")
            if token.isalpha()
            else token
        )
        for token in tokens
    ]
    codes, distinct_tokens = _encoded(normalized)
    shape_attributes = np.array(
        list(map(_describe_token, distinct_tokens)), np.uint64
    ).take(codes, axis=0)
    attributes = np.column_stack([gap.astype(np.uint64), word, chars, shape_attributes])
    attributes[chars == 0] = 0
    return attributes


def _describe_token(token: str) -> tuple[int, ...]:
    """Return a token's kind and shape hashes, digit count, punctuation bit and span start/end flags."""
    n_digits = sum(map(str.isdigit, token))
    punct_bit = 0
    is_word = token.isalnum()
    if not is_word:
        kind = shape = token
        punct_bit = 1 << (1 + string.punctuation.find(token))
    elif n_digits == len(token):
        kind = "number"
        shape = f"{min(n_digits, 24)} digits"
    elif n_digits:
        kind = "mixed"
        shape = f"mixed {min(len(token).bit_length(), 6)}"
    else:
        kind = shape = (
            "small" if token.islower() else "title" if token.istitle() else "capitals"
        )
    can_start = is_word or token in "+("
    return (
        crc32(kind.encode()),
        crc32(shape.encode()),
        n_digits,
        punct_bit,
        can_start,
        is_word,
    )
