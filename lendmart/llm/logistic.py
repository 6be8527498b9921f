"""Sparse multinomial logistic regression on a small matrix. Class 0 is the baseline, whose logit is always 0."""

from itertools import product

import numpy as np


def logits_to_probabilities(logits: np.ndarray) -> np.ndarray:
    """Return softmax probabilities for all classes, given the logits of the non-baseline classes."""
    all_logits = np.column_stack([np.zeros(len(logits), logits.dtype), logits])
    exp_logits = np.exp(all_logits - all_logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    l1_penalty: float = 2e-4,
    num_iterations: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and intercepts with L1 regularization, using accelerated proximal gradient descent.

    Weights are non-negative, so a feature can only raise a class's logit and unrelated text can never lower it.
    """
    inputs = np.column_stack([features, np.ones(len(features))]).astype(np.float32)
    targets = np.eye(num_classes, dtype=np.float32)[labels]
    # A curvature bound gives each feature its own safe step size, so rare features take larger steps.
    step_sizes = (2 * len(inputs) / np.maximum(inputs.T @ inputs.sum(axis=1), 1))[
        :, None
    ]
    weights = lookahead = np.zeros((inputs.shape[1], num_classes - 1), np.float32)
    for iteration in range(num_iterations):
        updated = lookahead - step_sizes * (
            inputs.T @ (logits_to_probabilities(inputs @ lookahead) - targets)[:, 1:]
        ) / len(inputs)
        updated[:-1] = np.maximum(updated[:-1] - step_sizes[:-1] * l1_penalty, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights[:-1], weights[-1]


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and shift (relative to the baseline class) that minimize held-out log loss."""

    def log_loss(params: tuple[float, float]) -> float:
        scale, shift = params
        return -np.log(
            logits_to_probabilities(logits * scale + shift)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    return min(product(np.geomspace(0.5, 2, 9), np.linspace(-4, 4, 33)), key=log_loss)
