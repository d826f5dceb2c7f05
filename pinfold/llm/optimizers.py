"""Optimizers for training in a few large steps, since each step is a Spark job. Weights are updated in place."""

import numpy as np

from pinfold.llm.gru import Weights


class Adam:
    """Adam (Kingma and Ba, 2015), with moment decay rates suited to runs of a few dozen steps."""

    def __init__(
        self, weights: Weights, mean_decay: float = 0.7, square_decay: float = 0.9
    ):
        self.weights = weights
        self.mean_decay = mean_decay
        self.square_decay = square_decay
        self.steps = 0
        self.means = dict.fromkeys(weights, 0.0)
        self.squares = dict.fromkeys(weights, 0.0)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        bias_correction = (1 - self.square_decay**self.steps) ** 0.5 / (
            1 - self.mean_decay**self.steps
        )
        for name, gradient in gradients.items():
            self.means[name] += (1 - self.mean_decay) * (gradient - self.means[name])
            self.squares[name] += (1 - self.square_decay) * (
                gradient * gradient - self.squares[name]
            )
            self.weights[name] -= (
                learning_rate
                * bias_correction
                * self.means[name]
                / (np.sqrt(self.squares[name]) + 1e-6)
            )


class DualAveraging:
    """Adaptive dual averaging with a group lasso penalty (Duchi, Hazan and Singer, 2011) for an embedding table.

    A row stays zero until the norm of its accumulated gradient exceeds ``threshold`` times the expected noise, then
    grows with the excess. Each row has a prior of ``prior_rows`` times the median noise. This keeps rare words from
    overfitting their training texts, while informative features gain weight immediately.
    """

    def __init__(
        self,
        table: np.ndarray,
        learning_rate: float = 0.02,
        threshold: float = 2.0,
        prior_rows: float = 10.0,
    ):
        self.table = table
        self.rate = learning_rate
        self.threshold = threshold
        self.prior_rows = prior_rows
        self.gradient = np.zeros(table.shape)
        self.noise = np.zeros((len(table), 1))

    def step(self, gradient: np.ndarray, noise: np.ndarray) -> None:
        self.gradient += gradient
        self.noise[:, 0] += noise
        noise_std = np.sqrt(
            self.noise + self.prior_rows * np.median(self.noise[self.noise > 0])
        )
        signal_to_noise = (
            np.linalg.norm(self.gradient, axis=1, keepdims=True) / noise_std
        )
        shrinkage_factor = 1 - self.threshold / np.maximum(
            signal_to_noise, self.threshold
        )
        self.table[:] = -self.rate * shrinkage_factor * self.gradient / noise_std
