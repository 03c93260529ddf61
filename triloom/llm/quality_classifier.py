"""Positive-unlabelled (PU) quality classifier trained on trusted texts and an unlabelled corpus.

No negative labels are needed. If a fraction ``prior`` of the corpus is positive, the negative risk
is the corpus loss minus ``prior`` times the loss on the trusted texts, so the total risk is

    prior * loss(trusted, y=1) + max(0, loss(corpus, y=0) - prior * loss(trusted, y=0)).

The second term estimates a non-negative quantity, and clipping it at zero keeps the model from
overfitting the noise in the difference. The model is a logistic regression fitted by Newton's
method. Each iteration is one Spark aggregation over the materialized features of all rows, so each
text is read only once.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.corpus import sanitize_text
from triloom.llm.measurements import measure_text
from triloom.llm.tasks import sum_over_batches
from triloom.operators.sizing import repartition_small_scan
from triloom.scratch import materialize

MAX_STEPS = 15
RIDGE = 1e-4
_TOLERANCE = 5e-4
_SCORE_BINS = 200
# Scales the small-sample penalty when estimating the class prior. This is about twice the usual
# confidence bound, because the scores were fitted to the same texts.
_CAUTION = 3.0

# (numerator, denominator) pairs of text metrics. Each ratio is capped at 1.
_RATIOS = (
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_capital_words", "n_words"),
    ("n_stutter_words", "n_words"),
    ("n_words - n_letter_words", "n_words"),
    ("n_damaged_chars", "n_words"),
    ("word_chars / 20", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)


def extract_style_features(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id`` and the style ``features`` of each full text.

    The features use no vocabulary, so they transfer across languages. Null or empty texts get all
    zeros. Rows with null or duplicate ids are processed individually, and extra columns are ignored.
    """
    metrics = repartition_small_scan(documents, "doc_id").select(
        "doc_id", measure_text(sanitize_text()).alias("n")
    )
    ratios = [
        F.expr(f"least(({numerator}) / ({denominator} + 1), 1)")
        for numerator, denominator in _RATIOS
    ]
    features = F.array(F.log1p("n_words") / 10, *ratios).alias("features")
    return materialize(metrics.select("doc_id", "n.*").select("doc_id", features))


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression ``weights`` (intercept first) and the positive class ``prior``."""

    weights: tuple[float, ...]
    prior: float

    @classmethod
    def fit(
        cls, positives: DataFrame, unlabelled: DataFrame, prior: float | None = None
    ) -> "QualityModel":
        """Fit on all rows of both inputs. ``features`` are equal-length arrays roughly in [0, 1].

        ``unlabelled`` should be the unfiltered corpus, including positives. If ``prior`` is not
        given, it is re-estimated at each step. Rows with null features are skipped, and duplicate
        rows count once per occurrence. If either input is empty, the returned model scores every
        text 0.5.
        """
        tagged_dfs = [
            df.selectExpr(
                f"{source} AS side", "cast(features AS array<double>)"
            ).dropna()
            for source, df in enumerate((positives, unlabelled))
        ]
        training_df = materialize(
            tagged_dfs[0].unionByName(tagged_dfs[1]).hint("rebalance")
        )
        first_row = training_df.first()
        if first_row is None:
            return cls((0.0,), 0.5)
        weights = np.zeros(1 + len(first_row.features))
        best = _Fit.at(training_df, weights)
        if not (best.trusted.rows and best.corpus.rows):
            return cls((0.0,), 0.5)
        current_prior = 0.5 if prior is None else prior
        step = best.newton_step(current_prior)
        for _ in range(MAX_STEPS):
            candidate = _Fit.at(training_df, best.weights + step)
            improvement = best.risk(current_prior) - candidate.risk(current_prior)
            if improvement < -_TOLERANCE:
                step = step / 2
                continue
            best, previous_prior = candidate, current_prior
            current_prior = best.estimated_prior() if prior is None else prior
            if (
                improvement < _TOLERANCE
                and abs(current_prior - previous_prior) < 10 * _TOLERANCE
            ):
                break
            step = best.newton_step(current_prior)
        return cls(tuple(best.weights.round(9).tolist()), current_prior)

    def score(self, features_col: str = "features") -> Column:
        """Return the predicted probability that a text is high quality."""
        intercept, *coefficients = self.weights
        terms = (
            coefficient * F.col(features_col)[i]
            for i, coefficient in enumerate(coefficients)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


@dataclass(frozen=True)
class _Means:
    """Mean statistics of one dataset at fixed weights. ``loss`` and its derivatives assume y=0."""

    rows: int
    loss: float
    features: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    histogram: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, dim: int) -> "_Means":
        split_indices = np.cumsum([1, dim, dim, dim * dim])
        (loss,), features, gradient, flat_hessian, histogram = np.split(
            sums[1:] / max(sums[0], 1), split_indices
        )
        return cls(
            int(sums[0]),
            loss,
            features,
            gradient,
            flat_hessian.reshape(dim, dim),
            histogram,
        )


def _compute_batch_sums(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Compute the sums that ``_Means`` averages, separately for trusted and unlabelled rows."""
    features = np.asarray(batch["features"].flatten()).reshape(
        batch.num_rows, len(weights) - 1
    )
    design_matrix = np.column_stack([np.ones(batch.num_rows), features])
    sums = []
    for source in range(2):
        x = design_matrix[np.asarray(batch["side"]) == source]
        loss = np.logaddexp(0, x @ weights)
        score = -np.expm1(-loss)
        hessian = x.T @ (x * (score * (1 - score))[:, None])
        histogram, _ = np.histogram(score, _SCORE_BINS, (0, 1))
        stats = [
            [len(x), loss.sum()],
            x.sum(axis=0),
            score @ x,
            hessian.ravel(),
            histogram,
        ]
        sums.append(np.concatenate(stats))
    return np.array(sums)


@dataclass(frozen=True)
class _Fit:
    """Statistics from one pass over the data at fixed weights, reusable for any class prior.

    Relies on the logistic loss identity ``loss(y=1) = loss(y=0) - logit``.
    """

    weights: np.ndarray
    trusted: _Means
    corpus: _Means

    @classmethod
    def at(cls, training_df: DataFrame, weights: np.ndarray) -> "_Fit":
        dim = len(weights)
        shape = (2, 2 + 2 * dim + dim * dim + _SCORE_BINS)
        sums = sum_over_batches(
            training_df, partial(_compute_batch_sums, weights), shape
        )
        return cls(weights, *(_Means.of(source_sums, dim) for source_sums in sums))

    def _risk_on_bad(self, prior: float) -> float:
        return self.corpus.loss - prior * self.trusted.loss

    def risk(self, prior: float) -> float:
        positive_risk = prior * (
            self.trusted.loss - self.trusted.features @ self.weights
        )
        return (
            positive_risk
            + max(0, self._risk_on_bad(prior))
            + RIDGE / 2 * self.weights @ self.weights
        )

    def newton_step(self, prior: float) -> np.ndarray:
        """Return the step that minimizes a quadratic model of the risk, preserving the clip at zero.

        The negative-risk gradient is weighted by 1, by 0, or by the value in between that brings
        the negative risk to zero.
        """
        trusted, corpus = self.trusted, self.corpus
        pos_grad = prior * (trusted.gradient - trusted.features) + RIDGE * self.weights
        neg_grad = corpus.gradient - prior * trusted.gradient
        inv_hessian = np.linalg.inv(
            corpus.curvature + RIDGE * np.eye(len(self.weights))
        )
        residual_risk = self._risk_on_bad(prior) - neg_grad @ inv_hessian @ pos_grad
        neg_weight = np.clip(
            residual_risk / max(neg_grad @ inv_hessian @ neg_grad, 1e-12), 0, 1
        )
        return -inv_hessian @ (pos_grad + neg_weight * neg_grad)

    def estimated_prior(self) -> float:
        """Estimate the class prior from the upper tails of the score distributions.

        Above a threshold that only positives reach, the corpus tail fraction is ``prior`` times the
        trusted tail fraction. Lower thresholds overestimate the prior and higher ones are noisy, so
        the threshold with the lowest upper confidence bound is used.
        """
        trusted_tail, corpus_tail = (
            means.histogram[::-1].cumsum() for means in (self.trusted, self.corpus)
        )
        trusted_tail, corpus_tail = (
            trusted_tail[trusted_tail > 0],
            corpus_tail[trusted_tail > 0],
        )
        confidence_margin = _CAUTION * (
            self.trusted.rows**-0.5 + self.corpus.rows**-0.5
        )
        best_bin = np.argmin((corpus_tail + confidence_margin) / trusted_tail)
        return float(min(1, corpus_tail[best_bin] / trusted_tail[best_bin]))
