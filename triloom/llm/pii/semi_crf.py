"""A semi-Markov conditional random field (semi-CRF), vectorized over batches of passages.

The model labels segments rather than individual tokens. A segmentation's score is the sum of its
segments' feature weights and label transition weights. Label 0 (``OUTSIDE``) marks a single
non-entity token and has an emission score of zero. Entity length is bounded, so the dynamic
programs are linear in the number of tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 17
OUTSIDE = 0
_LOG_ZERO = -1e9
_LEARNING_RATE = 0.5
_ADAGRAD_EPSILON = 0.1
# Pruning tolerance, well above the floating-point error in a sum of weights.
_SLACK = 1e-2


class Candidates(NamedTuple):
    """Candidate span mask ``allowed[length - 1, start, passage]``, with a ``features`` row per span.

    Passages are padded to the same length with tokens that can only be labeled ``OUTSIDE``.
    """

    allowed: np.ndarray
    features: np.ndarray


class Segment(NamedTuple):
    """An entity of ``length`` tokens in one passage of a batch."""

    passage: int
    start: int
    length: int
    label: int


@dataclass(frozen=True)
class SemiCrf:
    """Semi-CRF with parameters ``weights[feature, label]`` and ``transitions[prev_label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Iterable[tuple[Candidates, list[Segment]]], num_labels: int
    ) -> "SemiCrf":
        """Train by maximum likelihood on the labeled entities, with one AdaGrad step per batch."""
        model = cls(
            np.zeros((2**FEATURE_BITS, num_labels), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_accum, transition_accum = map(
            np.zeros_like, (model.weights, model.transitions)
        )
        for spans, entities in batches:
            feature_ids, weight_grad, transition_grad = model.gradient(spans, entities)
            weight_accum[feature_ids] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[feature_ids] += _adagrad_step(
                weight_grad, weight_accum[feature_ids]
            )
            model.transitions[:] += _adagrad_step(transition_grad, transition_accum)
        return model

    def scores(self, spans: Candidates) -> np.ndarray:
        """Return segment emission scores, indexed by [length - 1, start, passage, label]."""
        scores = np.full((*spans.allowed.shape, len(self.transitions)), _LOG_ZERO)
        scores[spans.allowed] = sum(
            self.weights.take(feature, axis=0) for feature in spans.features.T
        )
        scores[..., OUTSIDE] = _LOG_ZERO
        scores[0, ..., OUTSIDE] = 0
        return scores

    def decode(self, spans: Candidates) -> Iterator[Segment]:
        """Yield the entities in each passage's best segmentation, using Viterbi decoding."""
        scores = self.scores(spans)
        max_length, seq_len, batch_size, num_labels = scores.shape
        suffix_scores = np.zeros((seq_len + max_length, batch_size, num_labels))
        best_length, best_label = np.zeros(
            (2, seq_len, batch_size, num_labels), np.int8
        )
        for start in reversed(range(seq_len)):
            length_scores = (
                scores[:, start] + suffix_scores[start + 1 : start + 1 + max_length]
            )
            label_scores = self.transitions + length_scores.max(axis=0)[:, None]
            best_length[start] = 1 + length_scores.argmax(axis=0)
            best_label[start], suffix_scores[start] = label_scores.argmax(
                axis=2
            ), label_scores.max(axis=2)
        for passage_idx in range(batch_size):
            start, label = 0, OUTSIDE
            while start < seq_len:
                label = int(best_label[start, passage_idx, label])
                length = int(best_length[start, passage_idx, label])
                if label != OUTSIDE:
                    yield Segment(passage_idx, start, length, label)
                start += length

    def may_win(self, lengths: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
        """Return a mask of spans that could score higher as an entity than as ``OUTSIDE`` tokens.

        If no span in a passage qualifies, its best segmentation contains no entities.
        """
        scores = sum(self.weights.take(feature, axis=0) for feature in features)
        return (scores > self.bars(lengths[:, None])).any(axis=1)

    def bars(self, length: int | np.ndarray) -> np.ndarray:
        """Return the per-label score thresholds a span of this length must exceed to avoid pruning."""
        _, transition_bound = self._bounds
        return length * self.transitions[OUTSIDE, OUTSIDE] - _SLACK - transition_bound

    def ceiling(self, features: list[np.ndarray]) -> np.ndarray:
        """Return an upper bound, over all entity labels, on these features' score for each span."""
        max_weights, _ = self._bounds
        return sum(map(max_weights.take, features))

    @cached_property
    def greatest_weight(self) -> np.floating:
        """The maximum contribution of any single feature to a span's score."""
        max_weights, _ = self._bounds
        return max_weights.max()

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The maximum weight per feature, and a per-label upper bound on an entity's transition score.

        The bound covers the transitions from and back to ``OUTSIDE``, plus any gain from directly
        following another entity.
        """
        transitions = self.transitions
        self_loop = self.transitions[OUTSIDE, OUTSIDE]
        from_outside = transitions[OUTSIDE]
        to_outside = transitions[:, OUTSIDE]
        bound = (
            from_outside
            + to_outside
            - self_loop
            + (transitions - to_outside[:, None] - from_outside + self_loop).max(axis=0)
        )
        bound[OUTSIDE] = _LOG_ZERO
        return self.weights[:, OUTSIDE + 1 :].max(axis=1, initial=_LOG_ZERO), bound

    def marginals(self, spans: Candidates) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts using forward-backward."""
        scores = self.scores(spans)
        max_length, seq_len, batch_size, num_labels = scores.shape
        log_beta = np.zeros((seq_len + max_length, batch_size, num_labels))
        segment_probs = np.empty_like(scores)
        label_probs = np.empty((seq_len, batch_size, num_labels, num_labels))
        for start in reversed(range(seq_len)):
            length_scores = (
                scores[:, start] + log_beta[start + 1 : start + 1 + max_length]
            )
            log_totals, segment_probs[:, start] = _logsumexp_and_softmax(
                length_scores, axis=0
            )
            log_beta[start], label_probs[start] = _logsumexp_and_softmax(
                self.transitions + log_totals[:, None], 2
            )

        end_probs = np.zeros_like(log_beta)
        transition_counts = np.zeros((num_labels, num_labels))
        end_probs[0, :, OUTSIDE] = 1
        for start in range(seq_len):
            transition_probs = end_probs[start, :, :, None] * label_probs[start]
            transition_counts += transition_probs.sum(axis=0)
            segment_probs[:, start] *= transition_probs.sum(axis=1)
            end_probs[start + 1 : start + 1 + max_length] += segment_probs[:, start]
        return segment_probs, transition_counts

    def gradient(
        self, spans: Candidates, entities: list[Segment]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature ids and the log-likelihood's weight and transition gradients."""
        segment_probs, expected_transitions = self.marginals(spans)
        score_grad = -segment_probs
        transition_grad = -expected_transitions
        entities_by_start = {
            (entity.passage, entity.start): entity for entity in entities
        }
        _, seq_len, batch_size = spans.allowed.shape
        for passage_idx in range(batch_size):
            start, prev_label = 0, OUTSIDE
            while start < seq_len:
                *_, length, label = entities_by_start.get(
                    (passage_idx, start), (1, OUTSIDE)
                )
                score_grad[length - 1, start, passage_idx, label] += 1
                transition_grad[prev_label, label] += 1
                start, prev_label = start + length, label
        score_grad[..., OUTSIDE] = 0
        feature_ids, inverse_idx = np.unique(
            spans.features.ravel(), return_inverse=True
        )
        features_per_span = spans.features.shape[1]
        weight_grad = [
            np.bincount(
                inverse_idx, np.repeat(label_grad, features_per_span), len(feature_ids)
            )
            for label_grad in score_grad[spans.allowed].T
        ]
        return feature_ids, np.column_stack(weight_grad), transition_grad


def _adagrad_step(grad: np.ndarray, squared_grad_sum: np.ndarray) -> np.ndarray:
    return _LEARNING_RATE * grad / (_ADAGRAD_EPSILON + np.sqrt(squared_grad_sum))


def _logsumexp_and_softmax(
    logits: np.ndarray, axis: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of ``logits`` along ``axis``."""
    max_logit = logits.max(axis=axis, keepdims=True)
    exp_logits = np.exp(np.maximum(logits - max_logit, -60))
    total = exp_logits.sum(axis=axis, keepdims=True)
    return (max_logit + np.log(total)).squeeze(axis), exp_logits / total
