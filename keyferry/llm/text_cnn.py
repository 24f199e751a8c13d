"""A small convolutional text classifier in numpy.

The architecture follows Kim (2014), "Convolutional Neural Networks for Sentence Classification":
word embeddings, filters of several widths, global max pooling, and a logistic output. A word's
vector is the sum of the hashed embeddings of the word and its prefixes, so that inflected forms
share parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from keyferry.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
    is_run_start,
)
from keyferry.llm.words import hash_spans, split_terms

_PREFIX_BYTES = (4, 5, 6)
_WINDOWS_PER_BATCH = 1 << 14
# Pseudo-count, in texts, for additive smoothing of each bucket's per-class counts.
_DOUBT = 10.0


@dataclass(frozen=True)
class CnnConfig:
    """Architecture and training hyperparameters."""

    buckets: int = 1 << 22
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 500
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0


def word_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of hash buckets for each word and its prefixes, and each text's word count."""
    words = split_terms(texts)
    hashes = [words.hashes] + [
        hash_spans(
            words.data, words.starts, np.minimum(words.ends, words.starts + size)
        )
        + salt
        for size, salt in zip(_PREFIX_BYTES, mix64(np.array(_PREFIX_BYTES)))
    ]
    return (np.stack(hashes, axis=1) % np.uint64(n_buckets)).astype(
        np.int32
    ), words.counts


@dataclass
class TextCnn:
    """The weights of a convolutional text classifier.

    Attributes:
        rows: Each bucket's row in `embeddings`. Out-of-vocabulary buckets map to the all-zero row 0.
        embeddings: The bucket embedding matrix.
        filters: One row per filter, spanning consecutive word vectors. Narrow ones are zero-padded.
        filter_bias: The bias added to each filter's max-pooled value before the ReLU.
        output: The output layer's weights, one per filter, followed by its bias.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        buckets, counts = word_buckets(texts, len(self.rows))
        padded, bounds = self._lay_out(self.rows[buckets], counts)
        n_windows = bounds[:, 1] - bounds[:, 0]
        positions = np.stack(
            [concat_ranges(bounds[:, 0], n_windows), parent_indices(n_windows)]
        )
        maxima = np.full((len(counts), len(self.filters)), -np.inf)
        for starts, text_indices in np.array_split(
            positions, 1 + len(padded) // _WINDOWS_PER_BATCH, axis=1
        ):
            windows = self._windows(padded[starts[0] : starts[-1] + self._width])
            responses = self.filters @ windows[starts - starts[0]].T
            text_starts = np.flatnonzero(is_run_start(text_indices))
            batch_maxima = np.maximum.reduceat(responses, text_starts, axis=1).T
            maxima[text_indices[text_starts]] = np.maximum(
                maxima[text_indices[text_starts]], batch_maxima
            )
        return sigmoid(self._pooled(maxima) @ self.output)

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean logistic loss for texts given as embedding row indices.

        Returns:
            The gradients of `filters`, `filter_bias` and `output`; the embedding rows in each
            filter's argmax window; and the gradient of each of those rows.
        """
        padded, bounds = self._lay_out(
            np.concatenate(texts), np.array(list(map(len, texts)))
        )
        windows = self._windows(padded)
        responses = self.filters @ windows.T
        argmax = np.stack(
            [start + responses[:, start:end].argmax(axis=1) for start, end in bounds]
        )
        pooled = self._pooled(responses[np.arange(len(self.filters)), argmax])

        logit_grads = (sigmoid(pooled @ self.output) - labels) / len(labels)
        pool_grads = logit_grads[:, None] * self.output[:-1] * (pooled[:, :-1] > 0)
        filter_grads = np.einsum("tf,tfw->fw", pool_grads, windows[argmax])
        dense_grads = [filter_grads, pool_grads.sum(axis=0), logit_grads @ pooled]
        active_rows = padded[argmax[:, :, None] + np.arange(self._width)]
        embedding_grads = (pool_grads[:, :, None] * self.filters).reshape(
            *active_rows.shape[:3], 1, -1
        )
        return dense_grads, active_rows, embedding_grads

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _lay_out(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `rows` with zero padding after each text, and each text's window range."""
        offsets = lengths_to_offsets(counts + self._width + 1)
        padded = np.zeros((offsets[-1], rows.shape[1]), np.int32)
        padded[concat_ranges(offsets[:-1], counts)] = rows
        return padded, np.stack(
            [offsets[:-1], offsets[:-1] + np.maximum(counts, 1)], axis=1
        )

    def _windows(self, padded: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(column, axis=0) for column in padded.T)
        windows = sliding_window_view(vectors.ravel(), self.filters.shape[1])
        return np.ascontiguousarray(windows[:: vectors.shape[1]])

    def _pooled(self, maxima: np.ndarray) -> np.ndarray:
        activations = np.maximum(maxima + self.filter_bias, 0)
        return np.pad(activations, ((0, 0), (0, 1)), constant_values=1)


def train_cnn(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    config: CnnConfig,
) -> TextCnn:
    """Train a classifier on texts encoded by `word_buckets`.

    Batches are class-balanced, and the output bias is then shifted by the log-odds of the true
    `positive_rate`. If either class is missing, the model predicts that rate for every text.
    """
    rng = np.random.default_rng(config.seed)
    model = _initial_network(texts, labels, config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, class_indices)):
        adam = _Adam([model.filters, model.filter_bias, model.output])
        filter_mask = model.filters != 0
        for step in range(config.steps):
            batch = np.hstack(
                [
                    rng.choice(indices, config.batch_texts // 2)
                    for indices in class_indices
                ]
            )
            rows = [model.rows[texts[i]] for i in batch]
            dense_grads, active_rows, embedding_grads = model.gradients(
                rows, labels[batch]
            )
            dense_grads[0] *= filter_mask
            lr_decay = 1 - step / config.steps
            adam.step(dense_grads, lr_decay * config.learning_rate)
            update = (lr_decay * config.embedding_rate * embedding_grads).astype(
                np.float32
            )
            np.subtract.at(model.embeddings, active_rows, update)
            model.embeddings[0] = 0
    model.output[-1] += np.log(positive_rate / (1 - positive_rate))
    return model


def _initial_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    config: CnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize random weights, with each bucket's association with label 1 in dimension 0.

    Only words selected by max pooling receive gradients. Without this initialization, the few
    informative words in a long text would rarely be selected (Li et al., "Initializing
    Convolutional Filters with Semantic Features for Text Classification", 2017).
    """
    doc_freq = np.zeros((2, config.buckets), np.int32)
    for buckets, label in zip(texts, labels):
        doc_freq[label, buckets.ravel()] += 1
    vocab = np.flatnonzero(doc_freq[0] + doc_freq[1] > 1)
    rows = np.zeros(config.buckets, np.int32)
    rows[vocab] = np.arange(1, len(vocab) + 1)

    doc_freq = doc_freq[:, vocab]
    pseudo_counts = (
        _DOUBT * (doc_freq.sum(axis=1, keepdims=True) + 1) / (doc_freq.sum() + 2)
    )
    negative, positive = np.log1p(doc_freq / pseudo_counts)
    embeddings = 0.02 * rng.standard_normal(
        (len(vocab) + 1, config.dimensions), np.float32
    )
    embeddings[1:, 0] = np.maximum(positive - negative, 0)
    embeddings[0] = 0

    widths = np.repeat(config.widths, config.filters_per_width)
    shape = len(widths), max(config.widths), config.dimensions
    filters = 0.1 * rng.standard_normal(shape, np.float32)
    filters[:, 0, 0] += 0.3
    filters[np.arange(shape[1]) >= widths[:, None]] = 0
    zeros = np.zeros(len(widths) + 1, np.float32)
    return TextCnn(
        rows, embeddings, filters.reshape(len(widths), -1), zeros[1:].copy(), zeros
    )


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, params: list[np.ndarray]) -> None:
        self._arrays, self._steps = params, 0
        self._moments = [np.zeros((2, *param.shape)) for param in params]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for param, (mean, mean_square), gradient in zip(
            self._arrays, self._moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
