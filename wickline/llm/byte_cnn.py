"""A byte-level CNN classifier with multiple kernel widths, max pooling and a softmax output."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

PADDING = ord(" ")

_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


class ByteCnn:
    """Classifies byte windows, one per row. Bytes are one-hot, so convolution sums kernel rows."""

    def __init__(
        self, classes: int, widths: Sequence[int], filters: int, seed: int = 0
    ) -> None:
        self._random = np.random.default_rng(seed)
        n_features = filters * len(widths)
        self.kernels = [self._noise(width, 256, filters) for width in widths]
        self.kernel_bias = np.zeros(n_features, np.float32)
        self.dense = self._noise(n_features, classes)
        self.dense_bias = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.kernel_bias, self.dense, self.dense_bias]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's class probabilities, computed in batches that fit the CPU cache."""
        pooled = np.empty((len(windows), len(self.dense)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = np.hstack(
                [maps.max(axis=0) for maps in self._convolve(windows[batch])]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each of the `parameters`."""
        feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(
            np.hstack([maps.max(axis=0) for maps in feature_maps])
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.dense.T) * (hidden > 0)
        grad_kernels = [np.zeros_like(kernel) for kernel in self.kernels]
        for grad_kernel, maps, grad_output in zip(
            grad_kernels, feature_maps, np.hsplit(grad_pooled, len(grad_kernels))
        ):
            # Max pooling backpropagates only to the bytes under each filter's maximum activation.
            max_positions = maps.argmax(axis=0)
            filter_indices = np.arange(grad_output.shape[1])
            for offset, grad_slice in enumerate(grad_kernel):
                np.add.at(
                    grad_slice,
                    (
                        np.take_along_axis(windows, max_positions + offset, 1),
                        filter_indices,
                    ),
                    grad_output,
                )
        return [
            *grad_kernels,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train with Adam, oversampling rare classes and randomly truncating some windows."""
        cum_weights = np.cumsum(np.bincount(labels)[labels] ** -0.5)
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        window_size = windows.shape[1]
        for step in range(1, steps + 1):
            batch_indices = np.searchsorted(
                cum_weights, self._random.random(_WINDOWS_PER_BATCH) * cum_weights[-1]
            )
            lengths = self._random.integers(
                window_size // 16, 2 * window_size, (len(batch_indices), 1)
            )
            batch = np.where(
                np.arange(window_size) < lengths, windows[batch_indices], PADDING
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            updates = zip(
                self.parameters, self.gradients(batch, labels[batch_indices]), moments
            )
            for param, grad, (first_moment, second_moment) in updates:
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
                param -= learning_rate * first_moment / (1 - 0.9**step) / denominator

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return feature maps of shape (positions, windows, filters) for each kernel width."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.kernels:
            n_positions = len(by_position) - len(kernel) + 1
            maps = kernel[0].take(by_position[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                maps += kernel[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
            feature_maps.append(maps)
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.kernel_bias, 0)
        logits = hidden @ self.dense + self.dense_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _noise(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)
