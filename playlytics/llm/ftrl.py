"""Follow-the-regularised-leader (FTRL-proximal) logistic regression over hashed features."""

import numpy as np


class FtrlProximal:
    """Logistic regression, binary with one output and multinomial with more.

    Every coordinate has its own learning rate, which falls as its gradients
    add up. ``l1`` keeps the weight of a coordinate at exactly zero until its
    evidence outweighs it, so few weights remain; ``l2`` shrinks those.
    """

    def __init__(self, size: int, outputs: int = 1, rate: float = 0.1, l1: float = 1.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums = np.zeros((size, outputs))
        self.squares = np.zeros((size, outputs))

    def weights(self, index=slice(None)) -> np.ndarray:
        """The current weights of the features at ``index``, one column for each output."""
        sums, squares = self.sums[index], self.squares[index]
        scale = (1.0 + np.sqrt(squares)) / self.rate + self.l2
        return np.where(np.abs(sums) > self.l1, (np.sign(sums) * self.l1 - sums) / scale, 0.0)

    def learn(self, index: np.ndarray, values: np.ndarray, target) -> None:
        """One step on an example with distinct features ``index``; ``target`` is 0 or 1 for each output."""
        weights = self.weights(index)
        error = probabilities(values @ weights) - target
        gradient = np.outer(values, error)
        squares = self.squares[index]
        grown = squares + gradient**2
        self.sums[index] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[index] = grown


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Sigmoid of a single output, softmax over the last axis of more."""
    if logits.shape[-1] == 1:
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -40, 40)))
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)
