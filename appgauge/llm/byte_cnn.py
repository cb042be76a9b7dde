"""A small convolutional classifier for fixed-length byte windows, implemented in NumPy.

The network consists of a byte embedding, 1D convolutions with several kernel widths, global max
pooling and a softmax output layer.
"""

from dataclasses import dataclass

import numpy as np

from appgauge.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_PADDING = 256
_WINDOWS_PER_BATCH = 64
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. Use more filters and steps for many languages."""

    window: int = 64
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch: int = 96
    learning_rate: float = 0.02
    seed: int = 0


class ByteCnn:
    def __init__(self, num_classes: int, settings: CnnSettings):
        self.settings = settings
        self._reach = max(settings.widths)
        # Zero-pad narrow filters to the maximum width so that one matmul applies them all.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._in_use = (
            np.repeat(np.arange(self._reach), settings.embedding)[:, None] < widths
        )
        normal = np.random.default_rng(settings.seed).normal
        initial_weights = {
            "embedding": normal(size=(_PADDING + 1, settings.embedding)),
            "filters": normal(0, self._in_use / np.sqrt(widths * settings.embedding)),
            "filter_bias": np.zeros(len(widths)),
            "output": normal(0, 0.01, (len(widths), num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def fit(self, texts: list[bytes], labels: np.ndarray) -> None:
        """Train on randomly sampled windows, truncating some to mimic the end of a text."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        data, starts, lengths = _concat_bytes(texts)
        sample_probs = 1 / np.bincount(labels)[labels] / len(set(labels))
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        batches = rng.choice(
            len(texts), (settings.steps, settings.batch), p=sample_probs
        )
        for step, batch in enumerate(batches, start=1):
            sampled_sizes = rng.integers(
                settings.window // 4, 2 * settings.window, len(batch)
            )
            sizes = np.minimum(
                np.minimum(sampled_sizes, settings.window), lengths[batch]
            )
            window_starts = starts[batch] + rng.integers(0, lengths[batch] - sizes + 1)
            lr = settings.learning_rate * min(1, 2 * (1 - (step - 1) / settings.steps))
            lr *= (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
            gradients = self.gradients(
                self._windows(data, window_starts, sizes), labels[batch]
            )
            for name, gradient in gradients.items():
                first_moments[name] += (1 - _DECAY) * (gradient - first_moments[name])
                second_moments[name] += (1 - _SQUARE_DECAY) * (
                    gradient**2 - second_moments[name]
                )
                self.weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return class probabilities from the length-weighted mean logits of a text's windows."""
        data, starts, lengths = _concat_bytes(texts)
        width = self.settings.window
        window_counts = -(-lengths // width)
        text_idx = lengths_to_parent_indices(window_counts)
        offsets = concat_ranges(0, window_counts) * width
        window_starts = starts[text_idx] + offsets
        sizes = np.minimum(width, lengths[text_idx] - offsets)
        logits = np.zeros((len(texts), len(self.weights["output_bias"])))
        for start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            _, feature_maps = self._convolve(
                self._windows(data, window_starts[batch], sizes[batch])
            )
            _, window_logits = self._classify(feature_maps.max(axis=0))
            np.add.at(
                logits,
                text_idx[batch],
                window_logits * (sizes[batch] / lengths[text_idx[batch]])[:, None],
            )
        return _softmax(logits)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy. ``windows`` has one column per window."""
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0, keepdims=True)
        hidden, logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )
        grad_logits = _softmax(logits)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_hidden = grad_logits @ self.weights["output"].T * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_hidden[None], axis=0)
        grad_feature_maps = grad_feature_maps.reshape(len(patches), -1)
        grad_patches = (grad_feature_maps @ self.weights["filters"].T).reshape(
            -1, self.settings.embedding
        )
        byte_ids = self._patch_bytes(windows).ravel()
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids, grad, _PADDING + 1) for grad in grad_patches.T],
                1,
            ),
            "filters": patches.T @ grad_feature_maps * self._in_use,
            "filter_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Build one column per window, padded so that every filter can start at any byte."""
        positions = np.arange(self.settings.window + self._reach - 1)[:, None]
        return np.where(
            positions < sizes,
            data.take(starts + positions, mode="clip"),
            np.intp(_PADDING),
        )

    def _patch_bytes(self, windows: np.ndarray) -> np.ndarray:
        shifted = [
            windows[offset : offset + self.settings.window]
            for offset in range(self._reach)
        ]
        return np.stack(shifted, axis=-1)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps of shape (position, window, filter)."""
        patches = self.weights["embedding"].take(self._patch_bytes(windows), axis=0)
        patches = patches.reshape(-1, len(self._in_use))
        feature_maps = patches @ self.weights["filters"]
        return patches, feature_maps.reshape(self.settings.window, windows.shape[1], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def _concat_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
