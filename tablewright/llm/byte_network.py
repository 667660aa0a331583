"""A small convolutional classifier for byte windows, implemented in NumPy.

Filters of several widths are convolved over one-hot bytes and max-pooled over the window, then a
softmax layer produces class probabilities (Kim, "Convolutional neural networks for sentence
classification", EMNLP 2014). Batches are arrays with one column per window.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from tablewright.llm.batches import concat_ranges

WINDOW_SIZE = 128
BATCH_SIZE = 64
_KERNEL_WIDTHS = (2, 3, 4)
# Adjacent windows overlap just enough for every filter to cover every position in a text.
STRIDE = WINDOW_SIZE - max(_KERNEL_WIDTHS) + 1
_LEARNING_RATE = 0.02


class Windows:
    """Fixed-length sliding windows over texts. Each text's last window is padded with spaces."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        window_counts = -(-np.diff(offsets) // STRIDE)
        self.text = np.repeat(np.arange(len(window_counts)), window_counts)
        self._starts = offsets[self.text] + concat_ranges(0, window_counts) * STRIDE
        self._ends = offsets[self.text + 1]
        self._data = np.append(data, np.uint8(ord(" ")))
        self.weight = np.minimum(self._ends - self._starts, STRIDE)

    def __len__(self) -> int:
        return len(self.text)

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        positions = self._starts[index] + np.arange(WINDOW_SIZE)[:, None]
        return self._data[
            np.where(positions < self._ends[index], positions, -1)
        ].astype(np.intp)


class ByteNetwork:
    """Byte-level CNN classifier with randomly initialized weights."""

    def __init__(self, classes: int, filters: int, random: np.random.Generator) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype(np.float32)

        self.kernels = [init_weights(width, 256, filters) for width in _KERNEL_WIDTHS]
        self.dense = init_weights(filters * len(_KERNEL_WIDTHS), classes)
        self.bias = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weight arrays, in the same order as `gradients`."""
        return [*self.kernels, self.dense, self.bias]

    def _responses(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature map per kernel width, indexed by position, window and filter.

        Multiplying by a one-hot byte selects a row, so the convolution is a sum of lookups.
        """
        for kernel in self.kernels:
            num_positions = WINDOW_SIZE - len(kernel) + 1
            feature_map = kernel[0].take(batch[:num_positions], axis=0)
            for shift in range(1, len(kernel)):
                feature_map += kernel[shift].take(
                    batch[shift : shift + num_positions], axis=0
                )
            yield feature_map

    def _classify(
        self, feature_maps: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        return self._classify(self._responses(batch))[1]

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to `parameters`."""
        feature_maps = list(self._responses(batch))
        features, logit_grad = self._classify(feature_maps)
        windows = np.arange(len(labels))
        logit_grad[windows, labels] -= 1
        logit_grad /= len(labels)
        feature_grads = np.hsplit(
            logit_grad @ self.dense.T * (features > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, feature_grad in zip(
            kernel_grads, feature_maps, feature_grads
        ):
            max_pos = feature_map.argmax(axis=0)
            filters = np.arange(feature_grad.shape[1])
            for shift, table in enumerate(kernel_grad):
                np.add.at(
                    table,
                    (batch[max_pos + shift, windows[:, None]], filters),
                    feature_grad,
                )
        return [*kernel_grads, features.T @ logit_grad, logit_grad.sum(axis=0)]

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
        """Train with Adam on (windows, labels, progress) batches, with progress from 0 to 1."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step, (batch, labels, progress) in enumerate(batches, 1):
            grads = self.gradients(batch, labels)
            learning_rate = _LEARNING_RATE * (1 - progress)
            learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, (first_moment, second_moment) in zip(
                self.parameters, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
