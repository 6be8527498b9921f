"""A convolutional text classifier in NumPy, based on Kim (2014).

Each word is represented by the sum of the hashed embeddings of the word and its stem, plus static channels for how
strongly each is associated with the training labels. Filters of several widths are convolved over the words. Their
activations are max-pooled over short chunks and then over the whole text. The chunks are also mean-pooled, so that an
isolated word in a long text weighs less than sustained abuse. The pooled features feed a logistic output layer.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendmart.llm import arrays

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
# Each word is looked up by its surface form and by its stem.
NUM_WORD_FORMS = 2

_CHUNK_LENGTH = 16
# Mean pooling counts this many extra zero-activation chunks, which smooths the mean for short texts.
_INACTIVE_CHUNKS = 8
_MEAN_GAIN = 8
_NUM_CHANNELS = EMBEDDING_DIM + NUM_WORD_FORMS
# All kernel widths share one matrix; narrower filters are masked to zero beyond their width.
_KERNEL_MASK = np.repeat(np.arange(max(KERNEL_WIDTHS)), _NUM_CHANNELS)[
    :, None
] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)


class WordFeatures(NamedTuple):
    """Network input: an embedding index (0 if out of vocabulary) and a static feature for each word and form."""

    rows: np.ndarray
    marks: np.ndarray
    offsets: np.ndarray


@dataclass
class Network:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, vocabulary_size: int, log_odds: float, rng: np.random.Generator
    ) -> "Network":
        """Initialize a network that predicts ``log_odds`` for every text."""
        embeddings = rng.normal(0, 0.01, (vocabulary_size, EMBEDDING_DIM))
        embeddings[0] = 0
        filters = rng.normal(0, 0.3, _KERNEL_MASK.shape)
        is_static_channel = np.arange(len(filters)) % _NUM_CHANNELS >= EMBEDDING_DIM
        filters[is_static_channel] = np.abs(filters[is_static_channel])
        num_filters = filters.shape[1]
        params = (
            embeddings,
            filters * _KERNEL_MASK,
            np.zeros(num_filters),
            np.zeros(2 * num_filters),
            np.array([log_odds]),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, words: WordFeatures) -> np.ndarray:
        return self.forward(words)[0]

    def forward(
        self, words: WordFeatures
    ) -> tuple[np.ndarray, Callable[[np.ndarray], "Network"]]:
        """Return each text's logit, and a backward function that maps logit gradients to parameter gradients."""
        lengths = np.diff(words.offsets)
        max_width = max(KERNEL_WIDTHS)
        chunk_counts = (lengths + max_width - 1) // _CHUNK_LENGTH + 1
        starts = arrays.lengths_to_offsets(chunk_counts)
        positions = arrays.concat_ranges(starts[:-1] * _CHUNK_LENGTH, lengths)
        padded_length = starts[-1] * _CHUNK_LENGTH

        inputs = np.zeros(
            (padded_length + max_width, _NUM_CHANNELS), self.filters.dtype
        )
        embedded = sum(
            self.embeddings.take(indices, axis=0) for indices in words.rows.T
        )
        inputs[positions] = np.hstack([embedded, words.marks])
        windows = np.hstack(
            [inputs[shift : shift + padded_length] for shift in range(max_width)]
        )
        conv_outputs = (windows @ self.filters).reshape(starts[-1], _CHUNK_LENGTH, -1)
        chunk_max = np.maximum(conv_outputs.max(axis=1) + self.filter_biases, 0)
        text_max = np.maximum.reduceat(chunk_max, starts[:-1])
        mean_scale = (_MEAN_GAIN / (chunk_counts + _INACTIVE_CHUNKS))[:, None]
        features = np.hstack(
            [
                text_max,
                np.add.reduceat(chunk_max, starts[:-1], dtype=np.float64) * mean_scale,
            ]
        )

        def backward(grad_logits: np.ndarray) -> Network:
            grad_max, grad_mean = np.split(
                np.outer(grad_logits, self.weights), 2, axis=1
            )
            text_indices = arrays.offsets_to_row_indices(starts)
            is_max = chunk_max == text_max[text_indices]
            grad_max = grad_max / np.add.reduceat(is_max, starts[:-1], dtype=np.int64)
            grad_chunks = (
                grad_max[text_indices] * is_max + (grad_mean * mean_scale)[text_indices]
            ) * (chunk_max > 0)
            grad_conv = np.zeros_like(conv_outputs)
            np.put_along_axis(
                grad_conv,
                conv_outputs.argmax(axis=1)[:, None],
                grad_chunks[:, None],
                axis=1,
            )
            grad_conv = grad_conv.reshape(padded_length, -1)
            grad_windows = (grad_conv @ self.filters.T).reshape(
                padded_length, max_width, _NUM_CHANNELS
            )
            # No windows start before the first text, so append zeros for the negative indices to read.
            grad_windows = np.concatenate(
                [grad_windows, np.zeros_like(grad_windows[:max_width])]
            )
            grad_words = sum(
                grad_windows[positions - shift, shift, :EMBEDDING_DIM]
                for shift in range(max_width)
            )
            grad_embeddings = np.column_stack(
                [
                    np.bincount(
                        words.rows.ravel(),
                        np.repeat(grad, NUM_WORD_FORMS),
                        len(self.embeddings),
                    )
                    for grad in grad_words.T
                ]
            )
            grad_embeddings[0] = 0
            grad_filters = windows.T @ grad_conv * _KERNEL_MASK
            grad_weights = grad_logits @ features
            grad_bias = grad_logits.sum(keepdims=True)
            return Network(
                grad_embeddings,
                grad_filters,
                grad_chunks.sum(axis=0),
                grad_weights,
                grad_bias,
            )

        return (features * self.weights).sum(axis=1) + self.bias, backward


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def train(
    get_features: Callable[[np.ndarray], WordFeatures],
    labels: np.ndarray,
    train_indices: np.ndarray,
    vocabulary_size: int,
    steps: int = 300,
    batch_size: int = 32,
) -> Network:
    """Minimize log loss on random mini-batches of ``train_indices``. Training is deterministic.

    The filters and output layer use Adam. The embeddings use plain SGD with a decaying learning rate: adaptive steps
    would let a word seen once move as far as an informative one. ``get_features`` is called one batch at a time.
    """
    rng = np.random.default_rng(0)
    negatives, positives = np.bincount(labels[train_indices], minlength=2)
    network = Network.untrained(
        vocabulary_size, np.log((positives + 0.1) / (negatives + 1)), rng
    )
    dense_params = {
        name: param for name, param in vars(network).items() if name != "embeddings"
    }
    exp_avg = dict.fromkeys(dense_params, 0.0)
    exp_avg_sq = dict.fromkeys(dense_params, 0.0)
    for step in range(1, steps + 1 if positives else 0):
        batch = rng.choice(train_indices, batch_size)
        logits, backward = network.forward(get_features(batch))
        grads = backward((sigmoid(logits) - labels[batch]) / batch_size)
        lr_scale = 1 - (step - 1) / steps
        network.embeddings -= lr_scale * (
            0.1 * grads.embeddings + 0.01 * network.embeddings
        )
        for name, param in dense_params.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * getattr(grads, name)
            exp_avg_sq[name] = (
                0.99 * exp_avg_sq[name] + 0.01 * getattr(grads, name) ** 2
            )
            param -= (
                0.03
                * lr_scale
                * exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
            )
    return network
