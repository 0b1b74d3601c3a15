"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-coordinate learning rates and elastic net.

    The state holds two accumulators per feature and class: the sum of adjusted gradients and the
    sum of squared gradients. A weight is exactly zero unless the first exceeds ``l1`` in magnitude.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05

    @staticmethod
    def initial_state(num_features: int, num_classes: int) -> np.ndarray:
        return np.zeros((num_features, 2, num_classes), np.float32)

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sum = state[:, 0]
        squared_grad_sum = state[:, 1]
        thresholded = np.maximum(np.abs(grad_sum) - self.l1, 0)
        denominator = (self.beta + np.sqrt(squared_grad_sum)) / self.alpha + self.l2
        return -np.sign(grad_sum) * thresholded / denominator

    def stepped(
        self, state: np.ndarray, examples: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the updated state of a feature subset after one batch that uses only those features."""
        weights = self.weights(state)
        errors = np.exp(log_softmax(examples @ weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = examples.T @ errors
        squared_grad_sum = state[:, 1] + gradient**2
        sigma = (np.sqrt(squared_grad_sum) - np.sqrt(state[:, 1])) / self.alpha
        return np.stack(
            [state[:, 0] + gradient - sigma * weights, squared_grad_sum], axis=1
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
