"""Flat array helpers for vectorised processing of batches of texts, words and token ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size fits ``budget``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Parts:
    """A ragged array of words or lines. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text each part belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each part in ``distinct``."""
        return np.asarray(self._encoded.indices)

    def total(self, part_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``part_values``, which has one value per part, for each text."""
        return np.diff(sizes_to_offsets(np.asarray(part_values))[self.bounds])

    def where(self, mask: pa.Array) -> "Parts":
        return Parts(
            self.values.filter(mask), sizes_to_offsets(np.asarray(mask))[self.bounds]
        )


def split_words(texts: pa.Array) -> Parts:
    """Split texts on ASCII whitespace, dropping empty strings."""
    words = _flatten_lists(pc.ascii_split_whitespace(texts))
    return words.where(pc.greater(pc.binary_length(words.values), 0))


def split_lines(texts: pa.Array) -> Parts:
    """Split texts on line feeds, dropping blank lines."""
    lines = _flatten_lists(pc.split_pattern(texts, "\n"))
    return lines.where(
        pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)), 0)
    )


def strip_punctuation(texts: pa.Array, keep_digits: bool) -> pa.Array:
    """Lowercase texts and replace all but letters, accents and optionally digits with spaces."""
    allowed_classes = r"\pL\pM\pN" if keep_digits else r"\pL\pM"
    is_allowed = bytes.isalnum if keep_digits else bytes.isalpha
    # ASCII punctuation is very common, and a translation table is much faster than a regex.
    table = bytes(
        byte if byte > 127 or is_allowed(bytes([byte])) else 32 for byte in range(256)
    )
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7f{allowed_classes}]+", " "
    )
    data, offsets = flatten_bytes(lowercased)
    return to_binary_array(data.tobytes().translate(table), offsets).view(pa.string())


def _flatten_lists(lists: pa.ListArray) -> Parts:
    return Parts(lists.flatten(), sizes_to_offsets(np.asarray(lists.value_lengths())))
