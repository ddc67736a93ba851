"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

N_HIDDEN = 32
_STEPS = 1500
_BATCH_ROWS = 128
_RATE = 0.003
_DECAY = 0.002
_CALIBRATION_SHARE = 0.2
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and one logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train with Adam on 80% of the rows and calibrate the temperature on the rest.

    Each feature is scaled to the standard deviation given by `feature_weights`. Empty input
    returns a network that always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    input_weights = rng.normal(0, 0.5 / np.sqrt(n_features), (n_features, N_HIDDEN))
    weights = [input_weights, np.zeros(N_HIDDEN), np.zeros(N_HIDDEN), np.zeros(1)]
    if not n_rows:
        return Network(np.zeros(n_features), np.ones(n_features), weights)
    calibration_rows, train_rows = np.split(
        rng.permutation(n_rows), [int(n_rows * _CALIBRATION_SHARE)]
    )
    std = features[train_rows].std(axis=0)
    scale = np.where(std > 1e-6, std, 1) / feature_weights
    network = Network(features[train_rows].mean(axis=0), scale, weights)

    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, _STEPS + 1):
        batch_rows = rng.choice(train_rows, _BATCH_ROWS)
        inputs = (features[batch_rows] - network.centre) / network.scale
        grads = _gradients(weights, inputs, labels[batch_rows])
        for param, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            grad = grad + _DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= _RATE * (1 - step / _STEPS) * update
    temperature = fit_temperature(
        network.logits(features[calibration_rows]), labels[calibration_rows]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss (Guo et al., 2017), or 1 for empty input.

    Platt's label smoothing prevents overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(0, inputs @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden, logits = _forward(weights, inputs)
    d_logits = (_sigmoid(logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, weights[2]) * (hidden > 0)
    return [
        inputs.T @ d_hidden,
        d_hidden.sum(axis=0),
        hidden.T @ d_logits,
        d_logits.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
