"""Logistic regression on a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseModel:
    """A linear model over sparse binary features."""

    bias: float
    weights: np.ndarray

    def logits(self, features: pa.ListArray) -> np.ndarray:
        """Compute the logit for each row, given as a list of active feature indices."""
        row_indices = pc.list_parent_indices(features).to_numpy()
        feature_indices = features.flatten().to_numpy()
        return self.bias + np.bincount(
            row_indices, self.weights[feature_indices], len(features)
        )


def fit_sparse_model(
    features: pa.ListArray,
    labels: np.ndarray,
    n_features: int,
    lasso: float = 0.1,
    ridge: float = 0.3,
) -> SparseModel:
    """Fit elastic net logistic regression by coordinate descent until the loss converges.

    The lasso (L1) penalty zeroes out small weights on noise features, which would otherwise add up in a long text. The
    ridge (L2) penalty spreads weight across correlated words, so each remains predictive on its own.
    """
    row_indices = pc.list_parent_indices(features).to_numpy()
    feature_indices = features.flatten().to_numpy()
    rows_by_feature = np.split(
        row_indices[np.argsort(feature_indices, kind="stable")],
        np.bincount(feature_indices, minlength=n_features).cumsum(),
    )
    bias = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    weights = np.zeros(n_features)
    logits, loss = np.full(len(labels), bias), np.inf

    def update_coordinate(
        weight: float, active_rows: np.ndarray | slice, l1: float, l2: float
    ) -> float:
        probs = sigmoid(logits[active_rows])
        gradient = (probs - labels[active_rows]).sum() + l2 * weight
        hessian = probs @ (1 - probs) + l2 + 0.1
        target = weight - gradient / hessian
        target -= max(-l1 / hessian, min(l1 / hessian, target))
        delta = max(-1.0, min(1.0, target - weight))
        logits[active_rows] += delta
        return weight + delta

    while True:
        abs_gradients = np.abs(
            np.bincount(
                feature_indices, (sigmoid(logits) - labels)[row_indices], n_features
            )
        )
        update_order = np.argsort(-abs_gradients, kind="stable")
        for feature in update_order[
            ((abs_gradients > lasso) | (weights != 0))[update_order]
        ].tolist():
            weights[feature] = update_coordinate(
                weights[feature], rows_by_feature[feature], lasso, ridge
            )
        bias = update_coordinate(bias, slice(None), 0.0, 0.0)
        penalty = lasso * np.abs(weights).sum() + ridge * (weights @ weights) / 2
        previous_loss = loss
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalty
        if previous_loss - loss <= _TOLERANCE * (loss + 1):
            return SparseModel(bias, weights)


@dataclass(frozen=True)
class Calibration:
    """Combines the logits of one or more models into a single calibrated logit."""

    coefficients: np.ndarray

    def __call__(self, *logits: np.ndarray) -> np.ndarray:
        return self.coefficients[0] + self.coefficients[1:] @ np.array(logits)


def calibrate(labels: np.ndarray, *logits: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out rows using Newton's method.

    With few rows, regularization keeps the result near the mean of the logits.
    """
    inputs = np.array([np.ones(len(labels)), *logits])
    prior = coefficients = np.array([0.0, *[1 / len(logits)] * len(logits)])

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, candidate @ inputs) - labels * (candidate @ inputs)
        ).sum() + ((candidate - prior) ** 2).sum() / 2

    while True:
        probs = sigmoid(coefficients @ inputs)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + np.eye(len(prior))
        delta = np.linalg.solve(
            hessian, inputs @ (probs - labels) + coefficients - prior
        )
        while compute_loss(coefficients - delta) > compute_loss(coefficients):
            delta /= 2
        coefficients = coefficients - delta
        if np.abs(delta).max() <= _TOLERANCE:
            return Calibration(coefficients)
