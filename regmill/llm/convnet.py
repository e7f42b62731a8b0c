"""A small convolutional network over hashed words (Kim, 2014), implemented in NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from regmill.llm.boosting import sigmoid
from regmill.llm.words import sizes_to_offsets, concat_ranges

BUCKET_BITS = 22

# Feature maps are computed in chunks of this many positions to limit memory use on long texts.
STRIP_WORDS = 8_192

_EVIDENCE_PASSES = 12
_NEGATIVE_PSEUDO_COUNT = 6


def hash_to_buckets(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class ConvNet:
    """Text classifier with embeddings, convolution, ReLU, global max pooling and a sigmoid output.

    Row `i + 1` of `embeddings` corresponds to `known_buckets[i]`; row 0 is the zero vector used for
    all unknown buckets. Each row of `filters` spans the widest window and is zero-padded beyond
    that filter's own width.
    """

    known_buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @property
    def window(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        rows = np.zeros(1 << BUCKET_BITS, np.int32)
        rows[self.known_buckets] = np.arange(1, len(self.known_buckets) + 1)
        return rows

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_row_of_bucket"
        }

    def windows(
        self, buckets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of every sliding window, and each text's window offsets.

        Texts are padded on both sides, so no window spans two texts and empty texts have a window.
        """
        bounds = sizes_to_offsets(sizes + self.window)
        rows = np.zeros(bounds[-1] + self.window - 1, np.int32)
        rows[concat_ranges(bounds[:-1] + self.window - 1, sizes)] = self._row_of_bucket[
            buckets
        ]
        return sliding_window_view(rows, self.window), bounds

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the convolution, with one row per filter and one column per window."""
        return (
            self.filters
            @ self.embeddings.take(windows, axis=0).reshape(len(windows), -1).T
        )

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_biases, 0)

    def probabilities(self, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Score texts given their concatenated word buckets and per-text word counts."""
        windows, bounds = self.windows(buckets, sizes)
        pooled = np.full((len(sizes), len(self.filters)), -np.inf)
        for start in range(0, len(windows), STRIP_WORDS):
            chunk = windows[start : start + STRIP_WORDS]
            first_text = np.searchsorted(bounds, start, side="right") - 1
            text_slice = slice(first_text, np.searchsorted(bounds, start + len(chunk)))
            offsets = np.maximum(bounds[text_slice] - start, 0)
            chunk_max = np.maximum.reduceat(self.responses(chunk), offsets, axis=1)
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return sigmoid(
            self.activations(pooled) @ self.output_weights + self.output_bias
        )


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.1
    embedding_rate: float = 0.5
    word_dropout: float = 0.2
    seed: int = 0

    def fit(
        self, buckets: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> ConvNet:
        """Train with backpropagation on the logistic loss. Training is deterministic.

        Unless both classes are present, the network always predicts the smoothed positive rate.
        """
        rng = np.random.default_rng(self.seed)
        widths = np.repeat(self.widths, self.filters_per_width)
        filter_mask = (
            np.arange(max(self.widths) * self.dimensions)
            < widths[:, None] * self.dimensions
        )
        net = self._initial(buckets, sizes, labels, filter_mask, rng)
        if labels.all() or not labels.any():
            net.output_weights[:] = 0
            return net
        dense_params = (
            net.filters,
            net.filter_biases,
            net.output_weights,
            net.output_bias,
        )
        accumulators = [np.full_like(weights, 1e-2) for weights in dense_params]
        starts = sizes_to_offsets(sizes)[:-1]
        for batch in islice(self._batches(len(sizes), rng), self.steps):
            windows, bounds = net.windows(
                buckets[concat_ranges(starts[batch], sizes[batch])], sizes[batch]
            )
            keep_mask = rng.random(len(windows) + net.window - 1) >= self.word_dropout
            windows = windows * sliding_window_view(keep_mask, net.window)
            rows, embedding_grads, dense_grads = compute_gradients(
                net, windows, bounds, labels[batch]
            )
            # Dense weights use AdaGrad. Embeddings use plain SGD to keep rare-word updates small.
            for weights, grad, accumulator in zip(
                dense_params, dense_grads, accumulators
            ):
                accumulator += grad**2
                weights -= self.learning_rate * grad / np.sqrt(accumulator)
            net.filters *= filter_mask
            np.subtract.at(net.embeddings, rows, self.embedding_rate * embedding_grads)
            net.embeddings[0] = 0
        return net

    def _batches(self, count: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
        while True:
            yield from np.array_split(
                rng.permutation(count), math.ceil(count / self.batch_size)
            )

    def _initial(
        self,
        buckets: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        filter_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> ConvNet:
        """Initialize a network whose filters favor words associated with the positive class.

        Max pooling propagates the gradient only to the argmax window. With purely random
        initialization, the few predictive words in a long text would rarely be selected.
        """
        known_buckets, evidence = _fit_noisy_or(buckets, sizes, labels)
        scale = 1 + rng.normal(0, 0.5, (len(known_buckets), self.dimensions))
        noise = rng.normal(0, 0.01, scale.shape)
        embeddings = np.vstack(
            (np.zeros(self.dimensions), evidence[:, None] * scale + noise)
        )
        filters = rng.normal(1, 2, filter_mask.shape) * filter_mask / self.dimensions
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        n_filters = len(filters)
        weights = (
            embeddings,
            filters,
            np.zeros(n_filters),
            np.full(n_filters, 1 / n_filters),
            [prior],
        )
        return ConvNet(
            known_buckets, *(np.array(values, np.float32) for values in weights)
        )


def compute_gradients(
    net: ConvNet, windows: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Return the embedding indices, their gradients and the dense gradients for the mean loss."""
    responses = net.responses(windows)
    max_indices = np.stack(
        [a + responses[:, a:b].argmax(axis=1) for a, b in pairwise(bounds)]
    )
    activations = net.activations(responses[np.arange(len(responses)), max_indices])
    predictions = sigmoid(activations @ net.output_weights + net.output_bias)
    logit_grads = (predictions - labels) / len(labels)
    pooled_grads = logit_grads[:, None] * net.output_weights * (activations > 0)
    rows = windows[max_indices]
    inputs = net.embeddings[rows].reshape(*max_indices.shape, -1)
    embedding_grads = (pooled_grads[..., None] * net.filters).reshape(rows.size, -1)
    dense_grads = (
        np.einsum("tf,tfi->fi", pooled_grads, inputs),
        pooled_grads.sum(axis=0),
        logit_grads @ activations,
        logit_grads.sum(keepdims=True),
    )
    return rows.ravel(), embedding_grads, dense_grads


def _fit_noisy_or(
    buckets: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen more than once and their positive-class evidence, from 0 to 1.

    In a noisy-OR model, any single word can cause a positive label. Words share responsibility for
    each positive text, so those that merely co-occur with a predictive word are explained away.
    """
    occurrences = np.bincount(buckets)
    known_buckets = np.flatnonzero(occurrences > 1)
    positive_buckets = buckets[np.repeat(labels, sizes)]
    is_known = occurrences[positive_buckets] > 1
    word_ids = np.searchsorted(known_buckets, positive_buckets[is_known])
    text_ids = np.repeat(np.arange(labels.sum()), sizes[labels])[is_known]
    word_probs = np.full(len(known_buckets), 1e-3)
    for _ in range(_EVIDENCE_PASSES):
        text_probs = 1e-6 - np.expm1(
            np.bincount(text_ids, np.log1p(-word_probs)[word_ids])
        )
        expected_counts = np.bincount(
            word_ids, word_probs[word_ids] / text_probs[text_ids], len(known_buckets)
        )
        word_probs = expected_counts / (
            occurrences[known_buckets] + _NEGATIVE_PSEUDO_COUNT
        )
    return (
        known_buckets.astype(np.int32),
        (word_probs / word_probs.max(initial=1e-9)) ** 0.7,
    )
