"""Tokenize full texts, producing exactly the same ids as the ``tokenizers`` library.

Byte-level BPE pre-tokenizes text with a regex and never merges across those splits. Both supported
patterns always split where whitespace follows non-whitespace, or punctuation follows a letter. A
text's ids are therefore the concatenation of its words' ids, which each worker can cache and reuse.
"""

import codecs
import json
import os
import re
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from triloom.llm.arrays import to_binary_array, flatten_bytes
from triloom.llm.tasks import cache_per_worker

# Ids are passed between Spark and Python as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 500_000
_RARE_WORD_BYTES = 32
_MAX_CHUNKS = 64
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# The two preprocessing pipelines for which splitting on whitespace is known to preserve the ids.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_KEEP_SPACES_PRETOKENIZER = {**_BYTE_LEVEL, "use_regex": True}
_DROP_SPACES_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_SUPPORTED_PIPELINES = [
    (None, _KEEP_SPACES_PRETOKENIZER),
    (_LOWERCASE_NORMALIZER, _DROP_SPACES_PRETOKENIZER),
]

# Byte-level vocabularies map printable Latin-1 bytes to themselves, the rest to code points 256+.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# Latin-1 letters are already normalized, and both patterns treat a run of them as one pre-token.
_LATIN1_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(128), *range(192, 256)]))
)
_LATIN1_WORD_PATTERN = f"^ ?[{_LATIN1_LETTERS}]+$"
_NON_ASCII_WHITESPACE = "".join(filter(str.isspace, map(chr, range(128, 0x3001))))
# Special tokens such as <|endoftext|> must stay intact, so never split on punctuation inside them.
_SPECIAL_TOKEN_PATTERN = r"<[|A-Za-z0-9_]+>"
_SPLIT_PUNCTUATION = "".join(char for char in string.punctuation if char not in "|_>")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer and return a getter for its encoder. Only the driver needs the file."""
    tokenizer_json = Path(path).read_text("utf-8")
    _check_supported(json.loads(tokenizer_json), path)
    return cache_per_worker(spark, Encoder, tokenizer_json)


def _check_supported(config: dict, path: str) -> None:
    pipeline = (config["normalizer"], config["pre_tokenizer"])
    tokens_supported = all(
        re.fullmatch(_SPECIAL_TOKEN_PATTERN, token["content"])
        and not any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in config["added_tokens"]
    )
    if (
        pipeline not in _SUPPORTED_PIPELINES
        or not tokens_supported
        or config["model"].get("dropout")
    ):
        raise ValueError(
            f"{path} is no byte-level tokenizer that is known to split at white space"
        )


class Encoder:
    """Encodes text without truncating, padding or adding special tokens.

    Special tokens already present in the text are mapped to their ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._model = self._tokenizer.model
        self._remembered = _WORD_IDS_SCHEMA.empty_table()
        self.normalises = self._tokenizer.normalizer is not None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_marker = max(
            (len(token.content) for token in added_tokens), default=0
        )

    def with_offsets(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def ids(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return the packed token ids of each text, appending ``end_id`` if given."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        id_bytes, id_offsets = flatten_bytes(
            self._word_ids(words.dictionary).take(words.indices)
        )
        ids = to_binary_array(
            id_bytes, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )
        return (
            ids
            if end_id is None
            else pc.binary_join_element_wise(ids, _pack_ids([end_id]), b"")
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        matches = pc.index_in(self._remembered["word"], words)
        cached_ids = self._remembered["ids"].filter(matches.is_valid())
        indices = np.full(len(words), -1)
        indices[np.asarray(matches.drop_null())] = np.arange(len(cached_ids))
        new_words = words.filter(indices < 0)
        indices[indices < 0] = np.arange(len(cached_ids), len(words))

        is_latin1_word = np.asarray(
            pc.match_substring_regex(new_words, _LATIN1_WORD_PATTERN)
        ).tolist()
        new_ids = pa.array(
            map(self._encode_word, np.asarray(new_words), is_latin1_word), pa.binary()
        )
        self._remember(pa.table([new_words, new_ids], schema=_WORD_IDS_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(indices)

    def _remember(self, new: pa.Table) -> None:
        """Cache short words. When full, evict the newest entries, as common words appear early."""
        short_words = new.filter(
            pc.less(pc.binary_length(new["word"]), _RARE_WORD_BYTES)
        )
        cache = pa.concat_tables([self._remembered, short_words])
        if len(cache) > REMEMBERED_WORDS:
            cache = cache[: REMEMBERED_WORDS * 3 // 4]
        self._remembered = (
            cache.combine_chunks() if cache[0].num_chunks > _MAX_CHUNKS else cache
        )

    def _encode_word(self, word: str, is_latin1_word: bool) -> bytes:
        """Encode one word as packed token ids.

        Words of Latin-1 letters go directly to the BPE model, which is several times faster.
        """
        if not is_latin1_word:
            return _pack_ids(self.with_offsets(word).ids)
        pretoken = word.lstrip().lower() if self.normalises else word
        byte_level_text, _ = codecs.charmap_decode(
            pretoken.encode(), "strict", _BYTE_TO_UNICODE
        )
        return _pack_ids([token.id for token in self._model.tokenize(byte_level_text)])


def count_token_ids(ids: pa.Array) -> np.ndarray:
    """Return the number of token ids in each binary value."""
    return np.asarray(pc.binary_length(ids), np.int64) // ID_TYPE.itemsize


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus byte offsets where both patterns split regardless of context."""
    is_letter = _build_byte_mask(string.ascii_letters)
    candidates = (
        np.flatnonzero(
            _build_byte_mask(string.whitespace + _SPLIT_PUNCTUATION).take(data[1:])
        )
        + 1
    )
    spaces = candidates[data[candidates] <= 32]
    punct = candidates[data[candidates] > 32]
    spaces = spaces[
        (data[spaces - 1] > 32) & ~_is_preceded_by(data, spaces, _NON_ASCII_WHITESPACE)
    ]
    punct = punct[
        is_letter[data[punct - 1]] | _is_preceded_by(data, punct, _LATIN1_LETTERS)
    ]
    # Unlike a space, a single line break is not attached to the following word.
    line_breaks = spaces[
        (data[spaces] != 32) & is_letter[data.take(spaces + 1, mode="clip")]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([text_offsets, spaces, punct, line_breaks + 1])] = True
    return np.flatnonzero(is_boundary)


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _is_preceded_by(
    data: np.ndarray, offsets: np.ndarray, characters: str
) -> np.ndarray:
    """Check whether the two bytes before each offset end one of the non-ASCII ``characters``."""
    suffix_mask = np.zeros((256, 256), bool)
    for character in characters:
        if not character.isascii():
            suffix_mask[tuple(character.encode()[-2:])] = True
    return suffix_mask[data[offsets - 2], data[offsets - 1]]
