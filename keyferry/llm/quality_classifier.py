"""Positive-unlabelled (PU) quality classifier, trained without any negative examples.

A logistic regression on surface features minimises the non-negative risk of Kiryo et al. (2017),
"Positive-Unlabeled Learning with Non-Negative Risk Estimator". Trusted documents are the positive
examples, and the class prior comes from the best-bin estimator of Garg et al. (2021), "Mixture
Proportion Estimation and PU Learning". Texts are read once. Every Newton step then aggregates the
features of all documents, with no sampling.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keyferry.llm import text_statistics
from keyferry.llm.arrays import (
    binary_column,
    count_in_lists,
    flatten_bytes,
    sigmoid,
    is_run_start,
)
from keyferry.llm.corpus import select_texts
from keyferry.llm.tasks import (
    Columns,
    StepMaterializer,
    keep,
    map_partitions,
    map_texts,
    sum_vectors,
)
from keyferry.llm.words import split_words

_CHARACTER_CLASSES = (*string.punctuation, string.ascii_uppercase, string.digits, "\n")
_WORD_COUNT_STEPS = (2, 4, 8, 16, 32, 64, 128)
_WORD_LENGTH_STEPS = (1, 3, 5, 12, 30)
_SCORE_BINS = 200


@dataclass(frozen=True)
class PuTrainingConfig:
    """Hyperparameters for training the PU classifier.

    Attributes:
        prior: Fraction of positive (high-quality) documents in the corpus. Estimated if None.
        ridge: L2 penalty on the weights, relative to the loss of one trusted document.
        steadiness: Penalty on the margin variance among trusted documents, on the same scale.
            Prevents overfitting to chance differences between them and the other positives.
        most_steps: Maximum number of passes over the features, for each of the two models.
        tolerance: Training stops when a step's predicted decrease in mean loss is below this.
    """

    prior: float | None = None
    ridge: float = 0.01
    steadiness: float = 50.0
    most_steps: int = 15
    tolerance: float = 5e-4


def score_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    config: PuTrainingConfig = PuTrainingConfig(),
) -> DataFrame:
    """Score the text quality of every document, using `trusted_ids` as positive examples.

    Null text is treated as empty, and long texts are not truncated. Null, duplicate and unknown
    trusted ids are ignored. With no trusted documents the model cannot be trained, and every
    score is 0.5. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.

    Returns:
        One row per document: `doc_id`, `score` (probability of high quality) and `class_prior`.
    """
    features = map_texts(
        select_texts(documents), _extract_features, "doc_id long, features binary"
    )
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    with StepMaterializer(documents.sparkSession, "quality-features") as steps:
        table = steps.materialize(
            features.join(trusted_flags, "doc_id", "left").fillna(False, "trusted")
        )
        weights, prior = _fit(table, config)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                "score": sigmoid(_feature_matrix(batch) @ weights),
            }

        scores = map_partitions(
            table, partial(map, score_batch), "doc_id long, score double"
        )
        return keep(scores.withColumn("class_prior", lit(prior)), "quality-scores")


def surface_features(texts: pa.Array) -> np.ndarray:
    """Return one row of largely language-independent features in [0, 1] per text."""
    words = split_words(texts)
    histograms = text_statistics.byte_histograms(words)
    lengths = words.ends - words.starts
    feature_counts = [
        *(
            text_statistics.count_characters(histograms, chars)
            for chars in _CHARACTER_CLASSES
        ),
        *(
            count_in_lists(lengths > threshold, words.offsets)
            for threshold in _WORD_LENGTH_STEPS
        ),
        count_in_lists(~is_run_start(words.hashes, words.owners), words.offsets),
        text_statistics.count_repeated_words(words, window=5),
        text_statistics.count_duplicate_lines(texts, words),
    ]
    # Smooth the denominator so that very short texts do not get extreme rates.
    rates = np.minimum(
        np.stack(feature_counts, axis=1) / (words.counts[:, None] + 4), 1
    )
    length_features = 1 / (
        1 + (words.counts[:, None] / np.array(_WORD_COUNT_STEPS)) ** 4
    )
    return np.hstack([np.ones((len(texts), 1)), rates, length_features]).astype(
        np.float32
    )


N_FEATURES = surface_features(pa.array([""])).shape[1]


class Loss(NamedTuple):
    """A loss value with its gradient and Hessian, evaluated at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, other: Loss, factor: float = 1.0) -> Loss:
        """Return this loss plus `factor` times `other`."""
        return Loss(*(left + factor * right for left, right in zip(self, other)))

    def newton_step(self) -> tuple[float, np.ndarray]:
        """Return the minimum of the quadratic approximation and the update that reaches it."""
        update = -np.linalg.solve(self.hessian, self.gradient)
        return self.value + self.gradient @ update / 2, update


class MeanLosses(NamedTuple):
    """Mean logistic losses by document group and assumed label, plus the regularisation term."""

    trusted_as_good: Loss
    trusted_as_bad: Loss
    all_as_bad: Loss
    penalty: Loss


# A risk is the sum of two loss terms, the second of which is clamped to be non-negative.
Risk = Callable[[MeanLosses], tuple[Loss, Loss]]


def non_negative_risk(prior: float) -> Risk:
    """Build the nnPU risk, whose negative-class term is max(overall loss - positive share, 0)."""
    return lambda means: (
        means.penalty.plus(means.trusted_as_good, prior),
        means.all_as_bad.plus(means.trusted_as_bad, -prior),
    )


def _positive_vs_unlabeled_risk(means: MeanLosses) -> tuple[Loss, Loss]:
    return means.penalty.plus(means.trusted_as_good), means.all_as_bad


def _fit(table: DataFrame, config: PuTrainingConfig) -> tuple[np.ndarray, float]:
    trusted = table.filter("trusted")
    if trusted.isEmpty():
        return np.zeros(N_FEATURES), 0.5
    compute_losses = partial(_mean_losses, table, _penalty_matrix(trusted, config))
    prior = config.prior
    weights = np.zeros(N_FEATURES)
    if prior is None:
        weights = _minimise(
            compute_losses, _positive_vs_unlabeled_risk, weights, config
        )
        prior = _best_bin_estimate(table, weights)
    return _minimise(compute_losses, non_negative_risk(prior), weights, config), prior


def _penalty_matrix(trusted: DataFrame, config: PuTrainingConfig) -> np.ndarray:
    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        features = _feature_matrix(batch)
        return (features.T @ features).ravel()

    # The first feature is the constant 1, so row 0 holds the document count and the feature sums.
    gram = sum_vectors(trusted, compute_gram_matrix, N_FEATURES**2).reshape(
        N_FEATURES, N_FEATURES
    )
    count, mean = gram[0, 0], gram[0] / gram[0, 0]
    covariance = gram / count - np.outer(mean, mean)
    return (config.ridge * np.eye(N_FEATURES) + config.steadiness * covariance) / count


def _minimise(
    compute_losses: Callable[[np.ndarray], MeanLosses],
    risk: Risk,
    weights: np.ndarray,
    config: PuTrainingConfig,
) -> np.ndarray:
    """Run Newton's method with step halving. The risk is convex, as the max of two convex sums."""
    best_value, update = np.inf, np.zeros(N_FEATURES)
    for _ in range(config.most_steps):
        base_term, hinge_term = risk(compute_losses(weights + update))
        value = base_term.value + max(hinge_term.value, 0)
        if value >= best_value:
            update /= 2
            continue
        weights, best_value = weights + update, value
        # max(x, 0) is the max of alpha * x over [0, 1], so the worst-case alpha handles the hinge.
        steps = (
            base_term.plus(hinge_term, alpha).newton_step()
            for alpha in np.linspace(0, 1, 101)
        )
        predicted_value, update = max(steps, key=lambda step: step[0])
        if value - predicted_value < config.tolerance:
            break
    return weights


def _mean_losses(
    table: DataFrame, penalties: np.ndarray, weights: np.ndarray
) -> MeanLosses:
    def sum_loss_terms(features: np.ndarray) -> np.ndarray:
        margins = features @ weights
        probs = sigmoid(margins)
        hessian = (features.T * probs * (1 - probs)) @ features
        loss = np.logaddexp(0, margins).sum()
        return np.hstack(
            [features.sum(axis=0), loss, probs @ features, hessian.ravel()]
        )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        features = _feature_matrix(batch)
        return np.hstack(
            [
                sum_loss_terms(features[batch["trusted"].to_numpy(False)]),
                sum_loss_terms(features),
            ]
        )

    def compute_means(sums: np.ndarray) -> tuple[np.ndarray, Loss]:
        split_indices = np.cumsum([N_FEATURES, 1, N_FEATURES])
        feature_mean, value, gradient, hessian = np.split(sums / sums[0], split_indices)
        return feature_mean, Loss(
            value[0], gradient, hessian.reshape(N_FEATURES, N_FEATURES)
        )

    trusted_sums, all_sums = sum_vectors(
        table, aggregate_batch, 2 * (N_FEATURES + 1) ** 2
    ).reshape(2, -1)
    trusted_mean, trusted_as_bad = compute_means(trusted_sums)
    # The logistic losses for the positive and negative labels differ by exactly the margin.
    margin = Loss(trusted_mean @ weights, trusted_mean, np.zeros_like(penalties))
    penalty = Loss(weights @ penalties @ weights / 2, penalties @ weights, penalties)
    return MeanLosses(
        trusted_as_bad.plus(margin, -1),
        trusted_as_bad,
        compute_means(all_sums)[1],
        penalty,
    )


def _best_bin_estimate(table: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior from a score threshold that only positives reach.

    The prior is the fraction of all documents above it, divided by that of trusted documents.
    """

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        descending_bins = (
            sigmoid(-_feature_matrix(batch) @ weights) * (_SCORE_BINS - 1)
        ).astype(int)
        groups = descending_bins[batch["trusted"].to_numpy(False)], descending_bins
        return np.hstack(
            [np.bincount(group, minlength=_SCORE_BINS) for group in groups]
        )

    tail_counts = (
        sum_vectors(table, compute_histograms, 2 * _SCORE_BINS)
        .reshape(2, -1)
        .cumsum(axis=1)
    )
    trusted_fraction, overall_fraction = (
        tail_counts[:, tail_counts[0] > 0] / tail_counts[:, -1:]
    )
    # Upper bound on the estimation error of the fractions, at 90% confidence.
    error_bound = np.sqrt(np.log(4 / 0.1) / (2 * tail_counts[:, -1])).sum()
    best_bin = np.argmin((overall_fraction + error_bound) / trusted_fraction)
    return float(min(overall_fraction[best_bin] / trusted_fraction[best_bin], 1))


def _extract_features(batch: pa.RecordBatch) -> Columns:
    features = surface_features(batch["text"]).ravel()
    offsets = N_FEATURES * np.arange(len(batch) + 1)
    return {"doc_id": batch["doc_id"], "features": binary_column(features, offsets)}


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_bytes(batch["features"])[0]
        .view(np.float32)
        .reshape(-1, N_FEATURES)
        .astype(float)
    )
