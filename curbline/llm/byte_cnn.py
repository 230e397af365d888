"""A small convolutional network that classifies fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return windows that cover each text in full, and the index of each window's source text.

    Windows overlap by the maximum filter width minus one, so every filter is applied at every
    position. The last window of each text is zero-padded.
    """
    window_counts = [len(text) // _STRIDE + 1 for text in texts]
    # Pad each text with an extra stride so that its last window does not overlap the next text.
    buffer = b"".join(
        (b" " + text + b" ").ljust((count + 1) * _STRIDE, b"\0")
        for text, count in zip(texts, window_counts, strict=True)
    )
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    starts = (np.arange(len(text_idx)) + text_idx) * _STRIDE
    return (
        sliding_window_view(np.frombuffer(buffer, np.uint8), WINDOW_BYTES)[starts],
        text_idx,
    )


@dataclass(frozen=True)
class ByteCNN:
    """Byte embeddings, filters of several widths, max pooling, ReLU and a softmax layer.

    All filters are zero-padded to the maximum width, so that the whole convolution is a single
    matrix multiplication.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> ByteCNN:
        """Create a network with randomly initialized weights."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        mask = _build_width_mask()
        num_features = mask.shape[1]
        return cls(
            init_weights(0.3, 256, _EMBEDDING_SIZE),
            init_weights(0.2, *mask.shape) * mask,
            init_weights(0, num_features),
            init_weights(0.1, num_features, num_classes),
            init_weights(0, num_classes),
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """All trainable arrays."""
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, computed in batches that fit in CPU cache."""
        pooled = [
            (
                self._patches(windows[start : start + _WINDOWS_PER_BATCH])
                @ self.filters
            ).max(axis=0)
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss for each of the :attr:`weights`."""
        patches = self._patches(windows)
        conv_output = patches @ self.filters
        features, grad_logits = self._classify(conv_output.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        # Max pooling propagates the gradient only to the argmax position.
        max_pos = conv_output.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        patch_bytes = windows[
            window_idx[..., None], max_pos[..., None] + np.arange(_MAX_FILTER_WIDTH)
        ]
        grad_patches = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [np.bincount(patch_bytes.ravel(), grad, 256) for grad in grad_patches.T],
            axis=1,
        )
        grad_filters = np.einsum(
            "wfp,wf->pf", patches[max_pos, window_idx], grad_pooled
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in each receptive field, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_SIZE, axis=1
        )
        return np.ascontiguousarray(patches[:, ::_EMBEDDING_SIZE].swapaxes(0, 1))

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int) -> ByteCNN:
    """Train a network on texts with zero-based labels, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    windows, text_idx = split_into_windows(texts)
    network = ByteCNN.random(labels.max() + 1, rng)
    mask = _build_width_mask()
    adam_state = [
        (param, np.zeros_like(param), np.zeros_like(param)) for param in network.weights
    ]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(windows), size=_WINDOWS_PER_BATCH)
        # Randomly truncate about half of the windows so that the network handles very short texts.
        length_mask = np.arange(WINDOW_BYTES) < rng.integers(
            8, 2 * WINDOW_BYTES, (len(batch_idx), 1)
        )
        gradients = network.gradients(
            windows[batch_idx] * length_mask, labels[text_idx[batch_idx]]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for (weight, first_moment, second_moment), gradient in zip(
            adam_state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.filters[~mask] = 0
    return network


def _build_width_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_SIZE)[:, None] < widths
