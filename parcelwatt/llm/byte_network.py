"""A small convolutional classifier for byte windows, implemented in NumPy.

Bytes are one-hot encoded, so convolution reduces to a sum of table lookups, one per byte in the
receptive field. Filters of several widths are max-pooled over the window, passed through a ReLU and
fed to a softmax layer.
"""

from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 64
KERNEL_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16

# Small enough for a batch's feature maps to fit in the CPU cache.
_BATCH_SIZE = 128


def split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-size byte windows, returning the window matrix and each window's text index.

    ASCII letters are lowercased, each text is wrapped in spaces, and its last window is zero-padded.
    """
    counts = [-(-(len(text) + 2) // WINDOW_BYTES) for text in texts]
    padded = (
        (b" %b " % text).ljust(n * WINDOW_BYTES, b"\0")
        for text, n in zip(texts, counts, strict=True)
    )
    windows = np.frombuffer(b"".join(padded).lower(), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    return windows, np.repeat(np.arange(len(texts)), counts)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level convolutional classifier.

    ``kernels[i][offset, byte, filter]`` holds the filters of one width. ``weights`` and ``biases``
    parameterize the softmax layer.
    """

    kernels: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(
        cls,
        n_classes: int,
        rng: np.random.Generator,
        widths: tuple[int, ...],
        n_filters: int,
    ) -> "ByteNetwork":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        kernels = [init_weights(width, 256, n_filters) for width in widths]
        return cls(
            kernels,
            init_weights(len(widths) * n_filters, n_classes),
            np.zeros(n_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.weights, self.biases]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per window."""
        pooled = [
            np.hstack(
                [
                    fmap.max(axis=0)
                    for fmap in self._responses(windows[start : start + _BATCH_SIZE])
                ]
            )
            for start in range(0, len(windows), _BATCH_SIZE)
        ]
        return np.maximum(np.vstack(pooled), 0) @ self.weights + self.biases

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of ``parameters``."""
        feature_maps = self._responses(windows)
        hidden = np.maximum(np.hstack([fmap.max(axis=0) for fmap in feature_maps]), 0)
        logit_grads = softmax(hidden @ self.weights + self.biases)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (hidden > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, fmap, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads, strict=True
        ):
            max_positions = fmap.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    pooled_grad,
                )
        return [*kernel_grads, hidden.T @ logit_grads, logit_grads.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, indexed by position, window and filter."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.kernels:
            n_positions = len(bytes_by_position) - len(kernel) + 1
            fmap = kernel[0].take(bytes_by_position[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                fmap += kernel[offset].take(
                    bytes_by_position[offset : offset + n_positions], axis=0
                )
            feature_maps.append(fmap)
        return feature_maps


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
    widths: tuple[int, ...] = KERNEL_WIDTHS,
    n_filters: int = FILTERS_PER_WIDTH,
) -> ByteNetwork:
    """Train a network with Adam and class-balanced sampling. ``labels`` are zero-based class indices."""
    rng = np.random.default_rng(seed)
    label_order = np.argsort(labels, kind="stable")
    class_sizes = np.bincount(labels)
    network = ByteNetwork.random(len(class_sizes), rng, widths, n_filters)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
    ]
    for step in range(1, steps + 1):
        classes = rng.integers(len(class_sizes), size=_BATCH_SIZE)
        sample_idx = label_order[
            (np.cumsum(class_sizes) - class_sizes)[classes]
            + rng.integers(class_sizes[classes])
        ]
        # Randomly truncate windows so that the network also learns from single words.
        lengths = np.rint(WINDOW_BYTES ** rng.uniform(0.35, 1.2, (_BATCH_SIZE, 1)))
        grads = network.gradients(
            windows[sample_idx] * (np.arange(WINDOW_BYTES) < lengths), classes
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters, grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
