"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 600
_BATCH_ROWS = 256
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with one ReLU hidden layer and a single output."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits for a feature vector or feature matrix."""
        hidden = np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
) -> MLPClassifier:
    """Train on all rows and fit the temperature on out-of-fold logits.

    If either class is missing, the model predicts a constant: the smoothed prior of label 1.
    """
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    if not num_pos or not num_neg:
        prior_logit = np.log((num_pos + 1) / (num_neg + 1))
        return MLPClassifier(
            np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), prior_logit
        )
    network = _train(features, labels, hidden, seed)
    if min(num_pos, num_neg) < _CALIBRATION_FOLDS:
        return network
    folds = np.empty(len(labels), int)
    oof_logits = np.empty(len(labels))
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % _CALIBRATION_FOLDS
    )
    for fold in range(_CALIBRATION_FOLDS):
        holdout = folds == fold
        oof_logits[holdout] = _train(
            features[~holdout], labels[~holdout], hidden, seed
        ).logits(features[holdout])
    return replace(network, temperature=fit_temperature(oof_logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017).

    Uses Platt's label smoothing; without it, separable classes would drive the temperature to zero.
    """
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    scaled_logits = (logits / temperature for temperature in _TEMPERATURES)
    losses = [np.mean(np.logaddexp(0, z) - targets * z) for z in scaled_logits]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
) -> MLPClassifier:
    """Minimise log loss with Adam on random mini-batches, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden))
    output_weights = rng.normal(0, hidden**-0.5, hidden)
    hidden_bias = np.zeros(hidden)
    output_bias = np.zeros(())
    parameters = [hidden_weights, hidden_bias, output_weights, output_bias]
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs = features[batch]
        activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(activations @ output_weights + output_bias) - labels[batch]
        ) / _BATCH_ROWS
        hidden_errors = np.outer(errors, output_weights) * (activations > 0)
        gradients = [
            inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            activations.T @ errors + _WEIGHT_DECAY * output_weights,
            errors.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
    return MLPClassifier(*parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
