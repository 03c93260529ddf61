"""Subword segmentation lattices for computing word likelihoods and expected piece counts."""

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from triloom.llm.arrays import sizes_to_offsets, expand_indices, flatten_bytes


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a rank file, where each line starts with a Base64-encoded piece."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


class Vocabulary:
    """A trie of byte strings. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        nodes, transitions, piece_ids = {b"": 0}, [], [-1]
        for piece_id, piece in enumerate(self.pieces):
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    transitions.append(
                        nodes[piece[: length - 1]] * 256 + piece[length - 1]
                    )
                    nodes[piece[:length]] = len(transitions)
                    piece_ids.append(-1)
            piece_ids[nodes[piece]] = piece_id
        self._steps = pd.Index(transitions)
        self.piece_at = np.array(piece_ids, np.int32)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (the root) where no transition exists."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """A segmentation lattice for non-empty words, with byte boundaries as nodes and pieces as arcs.

    Computation is vectorised across words, one byte position at a time. Sums are kept in log space
    so that words of any length can be summed over all segmentations without underflow.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten_bytes(words)
        word_indices, depth = expand_indices(np.diff(offsets))
        occurrences = _find_piece_occurrences(
            vocabulary,
            data,
            np.argsort(depth, kind="stable"),
            offsets[word_indices + 1],
        )
        first_pos, last_pos, piece_ids = map(np.concatenate, zip(*occurrences))
        order = np.argsort((depth * len(words) + word_indices)[last_pos], kind="stable")
        # A word of n bytes has n + 1 nodes.
        node_before = np.arange(len(data)) + word_indices
        self._source = node_before[first_pos[order]]
        self._target = node_before[last_pos[order]] + 1
        self._piece = piece_ids[order]
        self._exits = offsets[1:] + np.arange(len(words))
        self._gaps = len(data) + len(words)
        self._target_bounds = np.flatnonzero(
            np.diff(self._target, prepend=-1, append=-1)
        )
        self._depth_bounds = sizes_to_offsets(np.bincount(depth))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, with one column per model."""
        return self._forward(log_probs)[self._exits]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return expected piece counts under one model, given word frequencies in ``weights``.

        The backward pass propagates each word's weight from its final node, splitting it among
        each node's incoming arcs in proportion to their share of the forward probability.
        """
        log_alpha = self._forward(log_probs)
        arc_scores = log_alpha[self._source] + log_probs[self._piece]
        arc_counts = np.exp(arc_scores - log_alpha[self._target])
        node_weights = np.zeros(self._gaps)
        node_weights[self._exits] = weights
        for stop, start in pairwise(self._target_bounds[self._depth_bounds[::-1]]):
            arc_counts[start:stop] *= node_weights[self._target[start:stop]]
            node_weights[self._source[start:stop]] += arc_counts[start:stop]
        return np.bincount(self._piece, arc_counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each node's forward log probability over all segmentations that end there."""
        log_alpha = np.zeros((self._gaps, *log_probs.shape[1:]))
        for low, high in pairwise(self._depth_bounds):
            group_starts = self._target_bounds[low:high]
            arcs = slice(group_starts[0], self._target_bounds[high])
            arc_scores = log_alpha.take(self._source[arcs], axis=0)
            arc_scores += log_probs.take(self._piece[arcs], axis=0)
            log_alpha[self._target[group_starts]] = np.logaddexp.reduceat(
                arc_scores, group_starts - arcs.start
            )
        return log_alpha


def _find_piece_occurrences(
    vocabulary: Vocabulary,
    data: np.ndarray,
    first_pos: np.ndarray,
    word_ends: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the first and last byte positions and ids of matching pieces, by increasing length."""
    last_pos = first_pos
    nodes = np.zeros(len(first_pos), np.int64)
    while len(first_pos):
        nodes = vocabulary.step(nodes, data[last_pos])
        piece_ids = vocabulary.piece_at[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        yield first_pos[matched], last_pos[matched], piece_ids[matched]
        active = np.flatnonzero((nodes > 0) & (last_pos + 1 < word_ends[last_pos]))
        first_pos = first_pos[active]
        last_pos = last_pos[active] + 1
        nodes = nodes[active]
