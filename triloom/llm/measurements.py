"""Word, line and character statistics, computed in a single pass over each text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from triloom.llm.arrays import Parts, flatten_bytes, split_lines, split_words
from triloom.llm.tasks import map_text_arrays

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs more than once",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with a capital letter and no small one",
    "n_stutter_words": "words that equal the word before",
    "n_damaged_chars": "replacement characters, which a wrong encoding leaves behind",
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def measure_text(text: Column) -> Column:
    """Return a struct of all ``MEASUREMENTS`` for non-null text. Counts are exact at any length."""
    return map_text_arrays(
        _measure_batch, ", ".join(f"{name} bigint" for name in MEASUREMENTS), text
    )


def _measure_batch(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    data, offsets = flatten_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    has_lower, is_upper, has_letter = _classify_word_case(words.distinct)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owner, prepend=-1) == 0
    )
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(
            np.asarray(pc.utf8_length(words.distinct))[words.codes]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": lines.counts - _distinct_counts(lines),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": lines.counts,
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(lines.values, r"^\s*[-*•‣◦]")
        ),
        "n_ellipsis_lines": lines.total(
            pc.match_substring_regex(lines.values, r"(\.\.\.|…)\s*$")
        ),
        "n_letter_words": words.total(has_letter[words.codes]),
        "n_capital_words": words.total((is_upper & ~has_lower)[words.codes]),
        "n_stutter_words": words.total(repeats_previous),
        "n_damaged_chars": np.asarray(pc.count_substring_regex(texts, "�"), np.int64),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASUREMENTS], list(MEASUREMENTS)
    )


def _classify_word_case(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks for words with lowercase, with uppercase but no lowercase, and with letters."""
    has_lower = np.asarray(pc.match_substring_regex(words, r"\p{Ll}"))
    without_lower = words.filter(~has_lower)
    is_upper = np.zeros_like(has_lower)
    has_letter = has_lower.copy()
    is_upper[~has_lower] = np.asarray(
        pc.match_substring_regex(without_lower, r"\p{Lu}")
    )
    has_letter[~has_lower] = np.asarray(pc.match_substring_regex(without_lower, r"\pL"))
    return has_lower, is_upper, has_letter


def _distinct_counts(parts: Parts) -> np.ndarray:
    pairs = np.unique(parts.owner << 32 | parts.codes)
    return np.bincount(pairs >> 32, minlength=len(parts.counts))


def _in_repeated_window(words: Parts) -> np.ndarray:
    """Flag words in any n-gram of ``REPEAT_WINDOW`` words that repeats within the same text.

    Hashing filters out most n-grams. The rest are compared exactly to rule out hash collisions.
    """
    codes = words.codes.view(np.uint32)
    row_indices = words.owner
    n_windows = max(0, len(codes) - REPEAT_WINDOW + 1)
    hashes = row_indices[:n_windows].astype(np.uint64)
    for shift in range(REPEAT_WINDOW):
        hashes *= _HASH_MULTIPLIER
        hashes += codes[shift : shift + n_windows]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    in_bounds = row_indices[:n_windows] == row_indices[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(np.asarray(pc.is_in(hashes, duplicate_hashes)) & in_bounds)

    ngrams = np.empty((len(starts), 1 + REPEAT_WINDOW), np.uint32)
    ngrams[:, -1] = row_indices[starts]
    for shift in range(REPEAT_WINDOW):
        ngrams[:, shift] = codes[starts + shift]
    key_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
    ngram_keys = pa.Array.from_buffers(
        key_type, len(starts), [None, pa.py_buffer(ngrams)]
    )
    ngram_ids = np.asarray(ngram_keys.dictionary_encode().indices)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return is_repeated
